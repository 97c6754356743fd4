"""Identity clusters: registrations and tax ids linked through registry lines.

Connected components of the bipartite graph whose nodes are registrations
and strict tax ids and whose edges are registry lines holding both. The
label of a component is its least tax id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsbook.functions.tax_id import strict_tax_id
from claimsbook.functions.text import clean_text
from claimsbook.operators.components import connected_components


def _nodes_and_edges(*sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = None
    for s in sources:
        r = s.select(clean_text(F.col("registro_ans")).alias("reg"), strict_tax_id(F.col("cnpj")).alias("tax"))
        rows = r if rows is None else rows.unionByName(r)
    nodes = (
        rows.select(F.lit("reg_id").alias("kind"), F.col("reg").alias("value"))
        .unionByName(rows.select(F.lit("tax_id").alias("kind"), F.col("tax").alias("value")))
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    edges = rows.filter(F.col("reg").isNotNull() & F.col("tax").isNotNull()).distinct()
    return nodes, edges


def identity_components(*sources: DataFrame) -> DataFrame:
    """One row per node: kind, value, component (least tax id reachable, NULL if none) and size."""
    nodes, edges = _nodes_and_edges(*sources)
    # Tax ids sort before registrations, so the least node of a cluster is its least tax id.
    links = edges.select(F.concat(F.lit("a"), "tax").alias("a"), F.concat(F.lit("b"), "reg").alias("b"))
    labels = connected_components(links).select(
        F.when(F.col("node").startswith("a"), "tax_id").otherwise("reg_id").alias("kind"),
        F.substr("node", F.lit(2)).alias("value"),
        F.substr("component", F.lit(2)).alias("label"),
    )
    labelled = nodes.join(labels, ["kind", "value"], "left").withColumn(
        "component", F.when(F.col("kind") == "tax_id", F.coalesce(F.col("label"), F.col("value"))).otherwise(F.col("label"))
    )
    sizes = labelled.filter(F.col("component").isNotNull()).groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    out = labelled.join(sizes, "component", "left")
    return out.select("kind", "value", "component", F.coalesce(F.col("size"), F.lit(1)).cast("bigint").alias("size"))
