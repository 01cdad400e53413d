"""Apply allow and block rules to URLs, and propagate blocks to their aliases.

URLs connected by redirects or canonical links are aliases; the relation is symmetric and
transitive. A URL with no matching rule is blocked if a rule blocks any of its aliases, crawled or
not. An explicitly allowed URL stays allowed, but that verdict does not propagate, because any page
can claim to be an alias.

The implementation uses only joins and column expressions. Rules are a table matched by equi-join,
so neither millions of rules nor a skewed host with a third of the pages needs special handling.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.frames import checkpoint, with_lookup
from barloom.llm.urls import (
    extract_address,
    extract_alias_targets,
    extract_host,
    extract_path,
    normalize_address,
    resolve_url,
)
from barloom.operators.components import connected_components
from barloom.operators.skew import join_aggregate

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of ``(verdict, host, path)`` rules."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(typed_rules))


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return ``(source, target)`` edges to each page's ``html`` aliases and normalized address.

    To include HTTP redirects, union the result with the crawler's redirect log.
    """
    url = F.col("url")
    references = pages.select(
        url, F.explode(extract_alias_targets(F.col("html"))).alias("reference")
    )
    return (
        references.select(url, resolve_url(url, F.col("reference")))
        .union(pages.select(url, normalize_address(url)))
        .toDF("source", "target")
    )


def apply_url_rules(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for each row's ``url``.

    A rule (``verdict``, lower-case ``host``, ``path``) matches its host and all subdomains by
    path prefix. The longest match takes precedence, with ties resolved in favour of allow rules.
    An unmatched URL is allowed unless ``links`` connect it to a ``blocked_alias``.

    A URL that is null or has no host is allowed. Rules and links containing nulls are ignored.
    Duplicate rows are preserved. Existing columns with the five output names are overwritten.
    """
    components = connected_components(
        links.select(
            *(extract_address(F.col(name)).alias(name) for name in ("source", "target"))
        )
    )
    aliases = components.union(components.select("root", "root").distinct()).toDF(
        "address", "root"
    )
    page_address = extract_address(F.col("url"))
    addresses = (
        aliases.select("address").union(pages.select(page_address)).dropna().distinct()
    )
    rule_matches = checkpoint(_best_matching_rules(addresses, rules), "ruled")

    blocked_components = (
        aliases.join(rule_matches.filter(F.col("verdict") == BLOCK), "address")
        .groupBy("root")
        .agg(F.min("address").alias("culprit"))
    )
    propagated_blocks = join_aggregate(aliases, blocked_components, ["root"]).select(
        "address", "culprit"
    )

    def build_verdict_columns(decision: Column) -> dict[str, Column]:
        blocked_alias = F.when(decision["rule"].isNull(), decision["culprit"])
        alias_verdict = F.when(blocked_alias.isNull(), ALLOW).otherwise(BLOCK)
        return {
            "host": extract_host(F.col("url")),
            "path": extract_path(F.col("url")),
            "rule": decision["rule"],
            "verdict": F.coalesce(decision["verdict"], alias_verdict),
            "blocked_alias": F.regexp_replace(blocked_alias, "^://", ""),
        }

    decisions = checkpoint(
        rule_matches.join(propagated_blocks, "address", "full"), "decisions"
    )
    return with_lookup(
        pages, decisions, {"address": page_address}, build_verdict_columns
    )


def _best_matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``address``, ``rule`` and ``verdict`` for each address that matches a rule.

    To build the join keys, each address is expanded to its host and parent domains, and its path
    is truncated to each distinct path length among that domain's rules.
    """
    rules = rules.select("verdict", "host", "path").dropna().distinct()
    label_count = F.size(F.split("host", r"\."))
    max_depth = rules.agg(F.max(label_count)).first()[0] or 1
    path_lengths = rules.groupBy("host").agg(
        F.collect_set(F.length("path")).alias("lengths")
    )

    domains = (
        addresses.withColumn("host", extract_host(F.col("address")))
        .withColumn(
            "depth",
            F.explode(F.sequence(F.lit(1), F.least(label_count, F.lit(max_depth)))),
        )
        .select("address", F.expr("substring_index(host, '.', -depth)").alias("host"))
    )
    prefixes = (
        join_aggregate(domains, path_lengths, ["host"])
        .withColumn("length", F.explode("lengths"))
        .select(
            "address",
            "host",
            F.left(extract_path(F.col("address")), "length").alias("path"),
        )
    )
    rule = F.concat("host", "path")
    priority = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    return (
        prefixes.join(rules, ["host", "path"])
        .groupBy("address")
        .agg(F.max(priority).alias("winner"))
        .select("address", "winner.rule", "winner.verdict")
    )
