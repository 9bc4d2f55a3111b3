"""Child and ancestor relationships in the organization hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.ids import hash_id
from rollbook.functions.links import link
from rollbook.functions.ordering import collect_sorted_list
from rollbook.operators.graphs import ancestors
from rollbook.operators.joins import lookup_join
from rollbook.sources.parquet import read_extract


def build_child_links(orgs: DataFrame) -> DataFrame:
    """Build links from each district to its schools and from each state to its districts."""
    parent_key = ["org_id", "org_type"]
    parents = orgs.filter("org_type IN ('district', 'state')").select(*parent_key)
    children = orgs.filter("org_type IN ('school', 'district')").select(
        hash_id("org_id").alias("child_id"),
        F.expr("if(org_type = 'school', district_id, state_id) AS org_id"),
        F.expr("if(org_type = 'school', 'district', 'state') AS org_type"),
    )
    return (
        lookup_join(children, parents, parent_key, "left_semi")
        .unionByName(parents, allowMissingColumns=True)
        .groupBy(*parent_key)
        .agg(collect_sorted_list("child_id").alias("child_ids"))
        .select(
            hash_id("org_id").alias("sourcedId"),
            F.col("org_type").alias("type"),
            F.transform("child_ids", lambda child_id: link("org", child_id)).alias(
                "children"
            ),
        )
    )


def build_ancestor_chains(orgs: DataFrame) -> DataFrame:
    """Return each organization's ancestors that exist in `orgs`, with the distance to each.

    A school's parent is its district. A district's is its parent district, or else its state.
    """
    parent_expr = (
        "CASE org_type WHEN 'school' THEN district_id "
        "WHEN 'district' THEN coalesce(parent_district_id, state_id) END"
    )
    ancestor_pairs = ancestors(
        orgs.selectExpr("org_id AS node", f"{parent_expr} AS parent")
    )
    known_orgs = orgs.selectExpr("org_id AS ancestor", "org_type AS ancestor_type")
    return lookup_join(ancestor_pairs, known_orgs, ["ancestor"]).selectExpr(
        "node AS org_id", "ancestor AS ancestor_id", "ancestor_type", "depth"
    )


def org_children(spark: SparkSession, source_dir: str) -> DataFrame:
    """Populate the child links that the organization entity leaves empty."""
    return build_child_links(read_extract(spark, source_dir)["education_orgs"])


def org_ancestors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve all ancestors of every organization, for access control and rollups."""
    return build_ancestor_chains(read_extract(spark, source_dir)["education_orgs"])
