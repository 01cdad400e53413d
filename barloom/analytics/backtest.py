"""Backtest buying below and selling above the long-term moving average."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RULE_KEY = ["symbol", "buy_below", "sell_above"]


def ratio_rule_backtest(
    moving_averages: DataFrame,
    buy_below: Sequence[float] = (0.8, 0.9, 1.0),
    sell_above: Sequence[float] = (1.2, 1.5, 2.0),
    after_fee_multiplier: float = 0.999,
) -> DataFrame:
    """Compute the growth of one dollar per market and threshold pair, alongside buy-and-hold.

    A rule is either fully invested or in cash. It trades at each day's price using the previous
    day's ratio, so ``moving_averages`` must be point-in-time. The position is the latest signal,
    so the whole parameter grid needs only a few running aggregates and a single shuffle.
    """
    if max(buy_below) > min(sell_above):
        raise ValueError("no rule may buy at a ratio at which it also sells")
    symbol_window = Window.partitionBy("symbol").orderBy("date_local")
    price = F.col("price_usd")
    daily = moving_averages.filter(price > 0).withColumns(
        {
            "ratio": F.lag("price_to_avg_ratio").over(symbol_window),
            "move": price / F.lag(price).over(symbol_window),
        }
    )
    for name, thresholds in (("buy_below", buy_below), ("sell_above", sell_above)):
        daily = daily.withColumn(
            name, F.explode(F.lit([float(value) for value in thresholds]))
        )

    rule_window = Window.partitionBy(*_RULE_KEY).orderBy("date_local")
    ratio = F.col("ratio")
    signal = F.when(ratio < F.col("buy_below"), True).when(
        ratio > F.col("sell_above"), False
    )
    has_order = F.col("invested") != F.col("was_invested")
    gross_growth = F.when(F.col("was_invested"), F.col("move")).otherwise(1.0)
    net_growth = gross_growth * F.when(has_order, after_fee_multiplier).otherwise(1.0)
    return (
        daily.withColumn(
            "invested",
            F.last(signal, ignorenulls=True).over(rule_window).eqNullSafe(True),
        )
        .withColumn("was_invested", F.lag("invested", default=False).over(rule_window))
        .withColumn("wealth", F.product(net_growth).over(rule_window))
        .withColumn("peak", F.max("wealth").over(rule_window))
        .groupBy(*_RULE_KEY)
        .agg(
            F.count_if(has_order).alias("order_count"),
            F.count_if("invested").alias("days_invested"),
            F.max_by("wealth", "date_local").alias("final_wealth"),
            F.min(F.col("wealth") / F.col("peak")).alias("low_to_peak"),
            (F.max_by(price, "date_local") / F.min_by(price, "date_local")).alias(
                "hold_growth"
            ),
        )
    )
