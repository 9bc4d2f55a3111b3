"""Select documents by narrow keys and fetch full rows last, so texts are shuffled only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(docs: DataFrame) -> Column:
    """Build a join key that distinguishes rows even if their `doc_id` is null or duplicated.

    Identical rows share a key. Keys sort by their `doc_id` field, with nulls last.
    """
    metadata_cols = [name for name in docs.columns if name != "text"]
    metadata_json = F.to_json(
        F.struct(*(f"`{name.replace('`', '``')}`" for name in metadata_cols))
    )
    digest = F.xxhash64("text", F.isnull("text"), metadata_json)
    return F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", digest.alias("digest"))


def fetch_rows(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join each row of `keys_df` to the document matching its `key`, added as the struct `row`."""
    # The key types must match, including nullability, or the join would shuffle the texts again.
    key = row_key(docs).cast(keys_df.schema["key"].dataType)
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("row"))
    return keyed_docs.dropDuplicates(["key"]).join(keys_df, "key")
