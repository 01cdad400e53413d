"""Replay historical rows as batches of files for a streaming file source."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.sources.landing import COMPRESSED_JSON
from barloom.storage import StoragePath, scratch_folder


def land_in_batches(
    df: DataFrame,
    arrival_order: Column,
    landing_dir: StoragePath,
    num_batches: int = 3,
    file_format: str = "parquet",
) -> Iterator[int]:
    """Split all rows into batches by the numeric ``arrival_order``, and land one per iteration.

    Each batch is moved into ``landing_dir`` with a rename, so readers never see a partial file.
    """
    quantiles = [batch_index / num_batches for batch_index in range(1, num_batches + 1)]
    bounds = df.agg(F.percentile_approx(arrival_order, quantiles, 100)).first()[0] or []
    batch_column = sum(
        ((arrival_order > bound).cast("int") for bound in bounds[:-1]), F.lit(0)
    )
    staging_dir = scratch_folder(df.sparkSession, "waves") / "rows"
    writer = df.withColumn("wave", batch_column).write.partitionBy("wave")
    options = COMPRESSED_JSON if file_format == "json" else {}
    writer.options(**options).format(file_format).save(str(staging_dir))

    landing_dir.make_folder()
    for batch_index in range(num_batches):
        batch_dir = staging_dir / f"wave={batch_index}"
        if batch_dir.exists():
            batch_dir.move_to(landing_dir / f"wave-{batch_index}")
        yield batch_index
