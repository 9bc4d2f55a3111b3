"""Report undeclared payload fields, at any depth, that clients post and loads silently drop.

A value's *path* is its sequence of keys joined by '.', with '[]' denoting an array element.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.ingest.associations import ASSOCIATION_FIELDS, ASSOCIATIONS
from rollbook.ingest.payloads import PayloadField, is_single_json_object
from rollbook.ingest.seeds import (
    DESCRIPTOR_FIELDS,
    DESCRIPTORS,
    MAPPING_FIELDS,
    MAPPINGS,
)
from rollbook.ingest.sessions import SESSION_FIELDS, SESSIONS
from rollbook.operators.grouping import union_by_name
from rollbook.operators.sizing import repartition_if_small
from rollbook.session import default_settings
from rollbook.sources.parquet import read_extract
from rollbook.storage.scratch import materialize_and_check_any

DECLARED_FIELDS = {
    DESCRIPTORS: DESCRIPTOR_FIELDS,
    MAPPINGS: MAPPING_FIELDS,
    SESSIONS: SESSION_FIELDS,
    ASSOCIATIONS: ASSOCIATION_FIELDS,
}

# Nesting levels flattened per pass. Only more deeply nested values are re-read in the next pass.
_LEVELS_PER_PASS = 6
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

_JSON_TYPE_EXPR = """CASE WHEN members IS NOT NULL THEN 'object' WHEN elements IS NOT NULL THEN 'array'
    ELSE decode(schema_of_variant(value), 'VOID', 'null', 'STRING', 'string', 'BOOLEAN', 'boolean',
                'number') END"""


def summarize_ignored_fields(calls: DataFrame) -> DataFrame:
    """Aggregate usage counts and first sent time by resource, ignored path and JSON type.

    Every write whose body is a single JSON object counts once, even if its load rejects it. A path
    is ignored unless the load reads it or one of its descendants.
    """
    writes = union_by_name(spec.calls(calls) for spec in DECLARED_FIELDS).drop(
        "http_method"
    )
    bodies = (
        repartition_if_small(writes, "call_id")
        .distinct()
        .filter(is_single_json_object())
    )
    is_declared = " OR ".join(
        f"resource_name = '{spec.resource}' AND path IN ({_declared_paths_sql(fields)})"
        for spec, fields in DECLARED_FIELDS.items()
    )
    group_keys = ["resource_name", "path", "json_type"]
    per_call = (
        _flatten_json(bodies, is_declared)
        .groupBy(*group_keys, "call_id", "client_key", "sent_at")
        .count()
    )
    return per_call.groupBy(*group_keys).agg(
        F.sum("count").alias("occurrences"),
        F.count("*").alias("calls"),
        F.count_distinct("client_key").alias("clients"),
        F.min("sent_at").alias("first_sent_at"),
    )


def ignored_payload_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the posted fields that no load reads, with their types and counts."""
    return summarize_ignored_fields(read_extract(spark, source_dir)["api_calls"])


def _declared_paths_sql(fields: Sequence[PayloadField]) -> str:
    prefixes_per_field = (
        accumulate(field.path.split("."), "{}.{}".format) for field in fields
    )
    return ", ".join(
        f"'{path}'" for prefixes in prefixes_per_field for path in prefixes
    )


def _flatten_json(bodies: DataFrame, exclude_condition: str) -> DataFrame:
    """Flatten each `body` to one row per nested value, adding its `path` and `json_type`.

    Other columns are preserved. Values that match `exclude_condition` are dropped.
    """
    pending = bodies.withColumn("path", F.lit(None).cast("string"))
    results = []
    while True:
        with default_settings(bodies.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
            node_columns = {
                "json_type": F.lit(None).cast("string"),
                "value": F.try_parse_json("body"),
            }
            nodes = (
                pending.withColumns(node_columns)
                .drop("body")
                .filter("value IS NOT NULL")
            )
            for _ in range(_LEVELS_PER_PASS):
                nodes = _expand_nodes(nodes)
            filtered = nodes.filter(
                f"value IS NOT NULL OR path IS NOT NULL AND NOT ({exclude_condition})"
            )
            serialized = filtered.withColumn("body", F.to_json("value")).drop("value")
            nodes, has_pending = materialize_and_check_any(
                serialized, "paths", "body IS NOT NULL"
            )
        results.append(nodes.filter("body IS NULL"))
        if not has_pending:
            return union_by_name(results)
        pending = nodes.filter("body IS NOT NULL")


def _expand_nodes(nodes: DataFrame) -> DataFrame:
    """Expand one level: replace each `value` with its `json_type` and add a row per child."""
    parent_sql = f"array(struct(path, coalesce(json_type, {_JSON_TYPE_EXPR}) AS json_type, NULL AS value))"
    members_sql = """transform(map_entries(members), member -> struct(
        concat_ws('.', path, member.key) AS path, NULL AS json_type, member.value AS value))"""
    elements_sql = """transform(elements, element -> struct(
        path || '[]' AS path, NULL AS json_type, element AS value))"""
    return nodes.selectExpr(
        "*",
        "try_variant_get(value, '$', 'map<string, variant>') AS members",
        "try_variant_get(value, '$', 'array<variant>') AS elements",
    ).selectExpr(
        *nodes.drop("path", "json_type", "value").columns,
        f"inline(concat({parent_sql}, coalesce({members_sql}, {elements_sql}, array())))",
    )
