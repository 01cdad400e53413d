"""Split the instruments into groups whose pair marts can be refreshed independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.components import connected_components
from barloom.operators.conform import union_labelled
from barloom.operators.pairing import PAIR_KEY
from barloom.operators.skew import join_aggregate


def refresh_groups(symbol_pairs: DataFrame) -> DataFrame:
    """Assign each paired instrument to a group: its connected component in the pair graph.

    A group is named after its minimum asset symbol. Each equity is first contracted into its
    minimum paired asset, which leaves a much smaller, asset-only graph.
    """
    pairs = symbol_pairs.select(*PAIR_KEY).dropna()
    equity_nodes = pairs.groupBy("equity_symbol").agg(
        F.min("asset_symbol").alias("node")
    )
    components = connected_components(
        join_aggregate(pairs, equity_nodes, ["equity_symbol"]).select(
            "asset_symbol", "node"
        )
    )
    assets = pairs.select(F.col("asset_symbol").alias("symbol")).distinct()
    instruments = union_labelled(
        "kind",
        {
            "asset": assets.withColumn("node", F.col("symbol")),
            "equity": equity_nodes.withColumnRenamed("equity_symbol", "symbol"),
        },
    )
    members = instruments.join(components, "node", "left").select(
        "kind", "symbol", F.coalesce("root", "node").alias("group_name")
    )
    group_sizes = members.groupBy("group_name").agg(
        F.count_if(F.col("kind") == "asset").alias("assets"),
        F.count_if(F.col("kind") == "equity").alias("equities"),
    )
    members_with_sizes = join_aggregate(members, group_sizes, ["group_name"])
    return members_with_sizes.select(*members.columns, "assets", "equities")
