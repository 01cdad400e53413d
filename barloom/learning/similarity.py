"""For each market, find the markets of other coins with the most similar daily returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.models.periods import daily_bars
from barloom.operators.neighbours import nearest_neighbours


def build_return_vectors(asset_hourly: DataFrame) -> DataFrame:
    """Build a sparse, L2-normalized vector of daily returns per market, labelled by its coins."""
    return_pct = F.col("daily_return_pct")
    entry = F.struct(F.unix_date("date_local").alias("day"), return_pct.alias("change"))
    return_series = (
        daily_bars(asset_hourly)
        .filter(return_pct != 0)
        .groupBy("symbol")
        .agg(
            F.collect_list(entry).alias("days"),
            F.sqrt(F.sum(return_pct * return_pct)).alias("length"),
        )
    )
    coin_labels = (
        asset_hourly.select("symbol", "coin")
        .distinct()
        .groupBy("symbol")
        .agg(F.collect_list("coin").alias("labels"))
    )
    return return_series.join(coin_labels, "symbol").select(
        F.col("symbol").alias("id"),
        "labels",
        F.col("days.day").alias("dimensions"),
        F.transform("days.change", lambda value: value / F.col("length")).alias(
            "values"
        ),
    )


def similar_markets(asset_hourly: DataFrame, k: int = 5) -> DataFrame:
    """Return each market's approximate nearest neighbours by cosine similarity of daily returns."""
    return nearest_neighbours(build_return_vectors(asset_hourly), k).rows.select(
        F.col("id").alias("symbol"),
        F.col("place").cast("long"),
        F.col("neighbour").alias("similar_symbol"),
        "similarity",
    )
