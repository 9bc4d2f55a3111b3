"""Validate entity rows against the roster schema and quarantine the invalid ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollbook.concurrency import map_concurrently
from rollbook.entities.catalog import ENTITIES, Entity
from rollbook.entities.roster import Roster, open_roster
from rollbook.functions.documents import to_json_document
from rollbook.operators.grouping import union_by_name
from rollbook.operators.joins import bloom_count_duplicates
from rollbook.quality.format_rules import Rule, country_codes, schema_rules
from rollbook.sources.parquet import SchemaError
from rollbook.storage.scratch import materialize
from rollbook.storage.tables import TableStore, open_store


def findings(entity: Entity, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row that violates `rules`, with its `failed_fields` and number of `copies`.

    Valid rows are only counted, in one summary row flagged `sound` that has no document. A schema
    mismatch raises `SchemaError` for the whole entity.
    """
    if dict(df.dtypes) != entity.columns:
        raise SchemaError(
            f"{entity.name} should have {entity.columns} but has {df.dtypes}"
        )
    invalid_rows, valid_count = _materialize_invalid_rows(df, rules)
    documents = invalid_rows.select(
        "sourcedId",
        to_json_document(list(entity.columns)).alias("doc"),
        F.split("failed_fields", ",").alias("failed_fields"),
    )
    violations = bloom_count_duplicates(documents).withColumn("sound", F.lit(False))
    valid_summary = df.sparkSession.range(1, numPartitions=1).selectExpr(
        "array() AS failed_fields", f"{valid_count}L AS copies", "true AS sound"
    )
    return violations.unionByName(
        valid_summary.filter("copies > 0"), allowMissingColumns=True
    )


def audit_conformance(roster: Roster, store: TableStore) -> DataFrame:
    """Publish the failing rows in `quarantine/entities` and count the failures per rule."""
    rules = schema_rules(country_codes(store.folder.spark))

    def validate_entity(name: str) -> DataFrame:
        results = findings(ENTITIES[name], roster[name], rules[name])
        return results.selectExpr(f"'{name}' AS entity", "*")

    results = union_by_name(map_concurrently(validate_entity, ENTITIES).values())
    quarantine = store["quarantine/entities"].publish(
        results.filter("NOT sound").drop("sound")
    )
    checked = quarantine.read().unionByName(results.filter("sound").drop("sound"))
    return union_by_name(
        _count_failures_per_rule(name, checked, rules[name]) for name in ENTITIES
    )


def entity_conformance(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    published_dir: str | None = None,
) -> DataFrame:
    """Validate every entity row against the roster schema and quarantine those that fail."""
    roster = open_roster(spark, source_dir, published_dir)
    return audit_conformance(roster, open_store(spark, output_dir))


def _materialize_invalid_rows(
    df: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, int]:
    """Materialize the rows that violate `rules`, and count the valid rows in the same pass.

    The rows are stored in columnar form, which is much smaller than their JSON documents.
    """
    failed_fields = (
        F.expr(f"if(({rule.condition}) IS FALSE, '{rule.field}', NULL)")
        for rule in rules
    )
    is_invalid = F.col("failed_fields") != ""
    checked = df.withColumn("failed_fields", F.concat_ws(",", *failed_fields)).select(
        F.when(is_invalid, F.struct(*df.columns)).alias("failing"), "failed_fields"
    )
    observation = Observation()
    observed = checked.observe(observation, F.count_if(~is_invalid).alias("sound"))
    invalid_rows = materialize(
        observed.filter(is_invalid).select("failing.*", "failed_fields"), "findings"
    )
    return invalid_rows, observation.get["sound"]


def _count_failures_per_rule(
    entity: str, results: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    rule_structs = ", ".join(
        f"struct('{rule.field}' AS field, '{rule.kind}' AS rule, 'error' AS severity, "
        "zeroifnull(sum(copies)) AS checked_rows, "
        f"zeroifnull(sum(copies) FILTER (WHERE array_contains(failed_fields, '{rule.field}'))) "
        "AS failed_rows)"
        for rule in rules
    )
    entity_results = results.filter(F.col("entity") == entity)
    return entity_results.selectExpr(f"array({rule_structs}) AS results").selectExpr(
        f"'{entity}' AS entity", "inline(results)"
    )
