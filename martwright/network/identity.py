"""Cluster accounts that share a phone or tax number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from martwright.operators.graph import connected_components
from martwright.operators.joins import lookup
from martwright.plans.accounts import IDENTIFIER_COLUMNS, get_accounts, with_identifiers
from martwright.sources.extract import Extract
from martwright.staging import materialize


def linked_org_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each account to a cluster linked by shared identifiers, directly or transitively.

    Accounts that share an identifier are linked to one representative rather than pairwise, so
    even a number used by half the marketplace produces only one edge per account.
    """
    accounts = with_identifiers(get_accounts(Extract(spark, source_dir)))
    identifiers = materialize(
        accounts.unpivot("org_id", IDENTIFIER_COLUMNS, "kind", "value").dropna()
    )
    shared_identifiers = (
        identifiers.groupBy("kind", "value")
        .agg(F.min("org_id").alias("target"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = lookup(identifiers, shared_identifiers, ["kind", "value"], "inner").filter(
        "org_id <> target"
    )
    clusters = connected_components(
        materialize(edges.selectExpr("org_id AS source", "target"))
    )
    return accounts.join(
        clusters.withColumnRenamed("node", "org_id"), "org_id", "left"
    ).select(
        "org_id",
        coalesce("component", "org_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )
