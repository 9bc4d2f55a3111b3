"""Merge and diff operations for stored tables. Keys must be unique on each side unless noted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.ids import row_digest
from rollbook.operators.joins import bloom_lookup_join
from rollbook.storage.scratch import materialize


def insert_missing(
    target: DataFrame, source: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return all `target` rows plus the `source` rows with a new key, labeled by `origin`.

    `target` may contain duplicate keys.
    """
    inserts = source.join(target, list(key_cols), "left_anti")
    return target.withColumn("origin", F.lit("stored")).unionByName(
        inserts.select(*target.columns, F.lit("inserted").alias("origin"))
    )


def upsert(target: DataFrame, changes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge `changes`, which has the target's columns and a `deleted` flag, into `target`.

    The `change` column labels each remaining row as 'insert', 'update' or 'kept'. Identical target
    rows are deduplicated. The target is only ever filtered by the changed keys.
    """
    key_cols = list(key_cols)
    changes = materialize(changes, "writes")
    unchanged = (
        target.join(changes, key_cols, "left_anti")
        .distinct()
        .withColumn("change", F.lit("kept"))
    )
    matched = bloom_lookup_join(target, changes, key_cols, "left_semi")
    matched = matched.selectExpr(*key_cols, "'update' AS change")
    upserts = changes.filter("NOT deleted").join(matched.distinct(), key_cols, "left")
    columns = [*target.columns, "change"]
    return unchanged.select(columns).union(
        upserts.fillna({"change": "insert"}).select(columns)
    )


def diff_rows(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key on either side, with the `change` needed to sync `target`.

    'insert' and 'update' rows (any of `compare_cols` differs) have the source values. 'same' and
    'stale' rows (missing from the source) have the target values.
    """
    value_cols = [column for column in target.columns if column not in key_cols]
    is_unchanged = " AND ".join(
        f"old.`{column}` <=> new.`{column}`" for column in compare_cols
    )
    change_type = (
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'stale' "
        f"WHEN {is_unchanged} THEN 'same' ELSE 'update' END"
    )
    merged = (
        target.select(*key_cols, F.struct(*value_cols).alias("old"))
        .join(
            source.select(*key_cols, F.struct(*value_cols).alias("new")),
            list(key_cols),
            "full",
        )
        .withColumn("change", F.expr(change_type))
        .selectExpr(
            *key_cols, "if(change IN ('insert', 'update'), new, old) AS row", "change"
        )
    )
    return merged.select(*key_cols, "row.*", "change").select(*target.columns, "change")


def find_changed_keys(
    old: DataFrame, new: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return each key whose rows differ in content or duplicate count, with its `change`.

    `change` is 'insert', 'update' or 'delete'. Both sides may contain duplicate keys. Only keys and
    row hashes are shuffled.
    """

    def hash_rows(df: DataFrame, side: int) -> DataFrame:
        return df.select(
            *key_cols, row_digest(df).alias("digest"), F.lit(side).alias("side")
        )

    grouped = hash_rows(old, -1).union(hash_rows(new, 1)).groupBy(*key_cols, "digest")
    row_deltas = grouped.agg(
        F.min("side").alias("first"),
        F.max("side").alias("last"),
        F.sum("side").alias("balance"),
    )
    change_type = F.expr(
        """CASE WHEN min(first) > 0 THEN 'insert' WHEN max(last) < 0 THEN 'delete'
            WHEN any(balance != 0) THEN 'update' END AS change"""
    )
    return row_deltas.groupBy(*key_cols).agg(change_type).filter("change IS NOT NULL")
