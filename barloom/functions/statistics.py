"""Statistics over groups, windows and arrays."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from barloom.functions.columns import ColumnOrName


def array_median(values: ColumnOrName) -> Column:
    """Return the median of an array without nulls, averaging the middle pair for even lengths."""
    sorted_values = F.sort_array(values)
    count = F.size(values)
    lower, upper = (
        F.get(sorted_values, (n / 2).cast("int")) for n in (count - 1, count)
    )
    return (lower + upper) / 2


class LinearFit:
    """Least-squares regression of ``y`` on ``x``, as aggregate columns. Neither may be null.

    ``corr`` raises on a constant series in ANSI mode, and a computed variance is rarely exactly
    zero, so constant series are detected by comparing min and max. Undefined statistics are null.
    """

    def __init__(
        self, x: ColumnOrName, y: ColumnOrName, window: WindowSpec | None = None
    ):
        def apply_window(aggregate: Column) -> Column:
            return aggregate if window is None else aggregate.over(window)

        x_stddev = apply_window(F.stddev_pop(x))
        y_stddev = apply_window(F.stddev_pop(y))
        covariance = apply_window(F.covar_pop(x, y))

        self.count = apply_window(F.count(x))
        self.x_varies = apply_window(F.min(x)) < apply_window(F.max(x))
        self.both_vary = self.x_varies & (
            apply_window(F.min(y)) < apply_window(F.max(y))
        )
        self.slope = F.when(
            self.x_varies, F.try_divide(covariance, x_stddev * x_stddev)
        )
        self.intercept = apply_window(F.avg(y)) - self.slope * apply_window(F.avg(x))
        self.correlation = F.when(
            self.both_vary, F.try_divide(covariance, x_stddev * y_stddev)
        )
        self.spread_ratio = F.when(self.x_varies, F.try_divide(y_stddev, x_stddev))

    def supported_by(self, min_count: int) -> Column:
        """Check that there are at least ``min_count`` points and neither series is constant."""
        return (self.count >= min_count) & self.both_vary
