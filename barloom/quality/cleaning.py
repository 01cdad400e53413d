"""Build a gap-filled hourly series for each market, for use in charts and models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.clock import epoch_hour
from barloom.operators.bars import OHLCV, PRICE_COLUMNS
from barloom.operators.sieve import split_by_bloom_filter
from barloom.operators.versions import BAR_KEY, current_bars
from barloom.quality.bars import broken_rules, price_spikes
from barloom.sources.tables import ASSET_HOURLY, Table, double_columns
from barloom.sources.warehouse import Warehouse
from barloom.storage import materialize

UNUSABLE_BARS = Table(
    "quarantine", "unusable_bars", {**ASSET_HOURLY.columns, "reason": "string"}
)

# Filled hours can far outnumber the bars, so write them in generated order, without a shuffle.
CLEAN_HOURLY = Table(
    "marts",
    "clean_hourly",
    {
        "symbol": "string",
        "hour_start": "timestamp",
        **double_columns(OHLCV),
        "trades": "bigint",
        "origin": "string",
        "age_hours": "bigint",
    },
    spread_by=None,
)


def publish_clean_series(asset_hourly: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Quarantine current bars with rule violations or price spikes; publish the rest gap-filled."""
    spikes = materialize(price_spikes(asset_hourly).select(*BAR_KEY), "spikes")
    # Prefilter so that full rows are shuffled only for bars with a failed check in some version.
    invalid_bars = asset_hourly.filter(F.greatest(*broken_rules(asset_hourly).values()))
    candidates = split_by_bloom_filter(
        asset_hourly, invalid_bars.select(*BAR_KEY).union(spikes), BAR_KEY
    ).candidates
    warehouse.replace(
        UNUSABLE_BARS,
        _with_rejection_reason(candidates, spikes).filter(F.col("reason").isNotNull()),
    )
    return warehouse.replace(
        CLEAN_HOURLY, fill_missing_hours(_with_rejection_reason(asset_hourly, spikes))
    )


def fill_missing_hours(checked_bars: DataFrame) -> DataFrame:
    """Return one row per UTC hour from each market's first to last valid bar (null ``reason``).

    An hour with valid bars takes the latest one and has ``origin`` 'bar'. Any other hour is
    'rejected' or 'missing', has zero volume and trades, and is forward-filled with the last valid
    close, which is ``age_hours`` old. Each market's rows are produced by one task, in time order.
    """
    valid_bar = F.when(
        F.col("reason").isNull(), F.struct("open_time_utc", *OHLCV, "trades")
    )
    hourly = checked_bars.groupBy(
        "symbol", epoch_hour("open_time_utc").alias("present")
    ).agg(F.max(valid_bar).alias("bar"))
    bar_hour = F.col("present")
    symbol_window = Window.partitionBy("symbol")
    valid_point = F.when(F.col("bar").isNotNull(), F.struct(bar_hour, "bar.close"))
    spans = hourly.withColumns(
        {
            "last_good": F.max(valid_point).over(symbol_window.orderBy(bar_hour)),
            "end": F.max(valid_point["present"]).over(symbol_window),
            "next": F.lead(bar_hour).over(symbol_window.orderBy(bar_hour)),
        }
    ).filter(F.col("last_good").isNotNull() & (bar_hour <= F.col("end")))
    sorted_spans = spans.select(
        "symbol",
        bar_hour,
        "bar.*",
        F.col("last_good.present").alias("good_hour"),
        F.col("last_good.close").alias("good_close"),
        F.least(F.col("next") - 1, "end").alias("until"),
    ).sortWithinPartitions("symbol", bar_hour)

    age = F.col("hour") - F.col("good_hour")
    fill_values = {
        **dict.fromkeys(PRICE_COLUMNS, F.col("good_close")),
        "volume": 0,
        "trades": 0,
    }
    origin = (
        F.when(age == 0, "bar")
        .when(F.col("hour") == bar_hour, "rejected")
        .otherwise("missing")
    )
    return sorted_spans.withColumn(
        "hour", F.explode(F.sequence(bar_hour, "until"))
    ).select(
        "symbol",
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
        *[
            F.when(age == 0, F.col(name)).otherwise(fill_value).alias(name)
            for name, fill_value in fill_values.items()
        ],
        origin.alias("origin"),
        age.alias("age_hours"),
    )


def _with_rejection_reason(asset_hourly: DataFrame, spikes: DataFrame) -> DataFrame:
    """Return the current bars with a rejection ``reason``, which is null for valid bars."""
    rules = broken_rules(asset_hourly) | {"price_spike": F.col("is_spike")}
    reasons = F.concat_ws(
        ", ", *[F.when(is_violated, rule) for rule, is_violated in rules.items()]
    )
    return (
        current_bars(asset_hourly)
        .join(spikes.withColumn("is_spike", F.lit(True)), BAR_KEY, "left")
        .withColumn("reason", F.nullif(reasons, F.lit("")))
    )
