"""Connected components of a link table, and of the set-municipality graph.

Components are found by alternating two rewrites of the links until they no
longer change. In the first, every node hands its smallest neighbour to its
larger neighbours; in the second, to its smaller ones. Both keep the components
and shorten every path, so the number of rounds grows with the logarithm of the
longest chain, not with its length. Minima are combined before the shuffle and
the join that hands them out has one row per node on one side, so a node with a
third of all links is split like any skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwatch.worktables import WorkTable


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node linked to another one.

    ``component`` is the smallest node reachable. Links with a null end and links
    of a node to itself say nothing and are ignored; repeated links count once.
    Nodes may be of any type that Spark can order.
    """
    ends = (
        links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    table = WorkTable.write(ends, "component links")
    state = _fingerprint(table.df)
    while True:
        step = WorkTable.write(_to_smaller(_to_larger(table.df)), "component links")
        table.drop()
        table, before = step, state
        state = _fingerprint(table.df)
        if state == before:
            return table.df.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                table.df.select(F.col("low"), F.col("low")).distinct()
            )


def _to_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node next to it, itself included."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("next")).union(links.select("low", "high"))
    least = both.groupBy("node").agg(F.min("next").alias("least")).withColumn("least", F.least("node", "least"))
    return (
        both.where(F.col("next") > F.col("node"))
        .join(least, "node")
        .select(F.col("next").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    others = links.join(least, "high").where(F.col("low") != F.col("least"))
    return others.select(F.col("low").alias("high"), F.col("least").alias("low")).union(least).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def set_municipality_edges(crosswalk: DataFrame) -> DataFrame:
    """Distinct (set_id, municipality_code) links with both ends known."""
    return crosswalk.filter(F.col("set_id").isNotNull() & F.col("municipality_code").isNotNull()).select(
        "set_id", "municipality_code"
    ).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """(set_id, component): the smallest set id reachable through shared municipalities.

    Each municipality links its sets to the smallest of them, so a municipality
    with many sets gives one link per set and not one per pair.
    """
    hubs = edges.groupBy("municipality_code").agg(F.min("set_id").alias("hub"))
    linked = connected_components(edges.join(hubs, "municipality_code"), "set_id", "hub")
    return (
        edges.select("set_id")
        .distinct()
        .join(linked, F.col("set_id") == F.col("node"), "left")
        .select("set_id", F.coalesce("component", "set_id").alias("component"))
    )


def overlapping_components(crosswalk: DataFrame) -> DataFrame:
    """Per set: its component (smallest set id), the component's sets and municipalities."""
    edges = set_municipality_edges(crosswalk)
    labels = WorkTable.write(component_labels(edges), "component labels").df
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_sets"))
    munis = edges.join(labels, "set_id").groupBy("component").agg(
        F.count_distinct("municipality_code").alias("component_municipalities")
    )
    return labels.join(sizes, "component").join(munis, "component").select(
        "set_id",
        "component",
        F.col("component_sets").cast("bigint"),
        F.col("component_municipalities").cast("bigint"),
    )
