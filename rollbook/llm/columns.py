"""Column expressions shared by the text operators. All of them run in the JVM."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def coalesce_empty_string(text: Column | str) -> Column:
    """Replace a null `text` with the empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split `text` into words, preserving order. Null gives an empty array."""
    return F.regexp_extract_all(
        coalesce_empty_string(text), F.lit(f"{WORD_CHARACTER}+"), 0
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if array lambdas reference it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as columns, overwriting existing columns with the same names.

    The struct passes through a generator, which stops Spark from inlining it into later filters.
    """
    temp_name = f"record_{uuid.uuid4().hex}"
    exploded_df = df.withColumn(temp_name, F.explode(F.array(struct_col)))
    fields = exploded_df.schema[temp_name].dataType.names
    return exploded_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold`. False if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
