"""Extract the main text of web pages by removing each host's template.

A block covered by long repeated substrings (see `boilerplate`) is part of the template if it occurs
on most pages, or if its slot occurs on most pages and holds mostly repeated text, as with rotating
ads. A passage quoted by a few articles meets neither condition and is kept. In blocks that mix
template and article text, runs found on most pages are removed and long unique runs are kept.

Repetition cannot detect boilerplate that appears only once on a host, such as user comments or the
template of a single-page host, so the unique runs are then filtered by markup (see `html_blocks`).
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rollbook.llm import boilerplate
from rollbook.llm.batches import apply_arrow_udf
from rollbook.llm.boilerplate import (
    FINGERPRINT_SCHEMA,
    BUCKET_MESSAGE_SCHEMA,
    SHARD_MESSAGE_SCHEMA,
    ShardText,
)
from rollbook.llm.columns import coalesce_empty_string
from rollbook.llm.html_blocks import select_main_texts, parse_pages
from rollbook.operators.joins import lookup_join
from rollbook.operators.sizing import get_parallelism
from rollbook.storage.scratch import materialize

_HOST_PATTERN = r"^(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)"
_SHARD_KEY = ["host", "shard"]
_SHARD_KEY_SCHEMA = "host bigint, shard bigint"
# Fixed per-row overhead in a shard, even for an empty page.
_ROW_BYTES = 256
_TASK_BYTES = 4 << 20


def extract_main_text(
    pages: DataFrame, repeat_tokens: int = 8, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Return the main `text` of each (page_id, url, html) row, with blank lines between blocks.

    `n_chars` is its length in code points and `template_chars` is the number removed as repeated.
    Null or blank HTML yields an empty text, and pages are parsed in full, however long or malformed.
    Pages whose URL has no host are treated as one host. Null ids and duplicate rows are preserved,
    other columns are ignored, and empty input yields empty output.

    A repeated substring must span at least `repeat_tokens` words and tags. A host with more than
    `shard_bytes` of HTML is split into shards of that size, which bounds task memory without
    affecting the result.
    """
    # All steps reuse the same shuffle, so the pages are parsed and shuffled only once.
    shards = _parse_and_shard(pages, shard_bytes).groupBy(*_SHARD_KEY)

    def apply_per_shard(func: Callable, messages: DataFrame) -> DataFrame:
        def apply(shard: pa.Table, shard_messages: pa.Table) -> pa.Table:
            return _with_group_key(
                func(ShardText(shard, repeat_tokens), shard_messages), shard, _SHARD_KEY
            )

        cogrouped = shards.cogroup(messages.groupBy(*_SHARD_KEY))
        return cogrouped.applyInArrow(
            apply, f"{BUCKET_MESSAGE_SCHEMA}, {_SHARD_KEY_SCHEMA}"
        )

    def sample_fingerprints(shard: pa.Table) -> pa.Table:
        # A single-shard host needs no cross-shard fingerprint exchange.
        if shard["shards"][0].as_py() == 1:
            return pa.table({})
        return _with_group_key(
            ShardText(shard, repeat_tokens).fingerprints(), shard, _SHARD_KEY
        )

    def extract_text(shard: pa.Table, totals: pa.Table) -> pa.Table:
        blocks, template_chars = ShardText(shard, repeat_tokens).without_template(
            totals
        )
        result = shard.select(["page_id", "url"]).append_column(
            "text", select_main_texts(blocks)
        )
        return result.append_column("template_chars", pa.array(template_chars))

    fingerprints = shards.applyInArrow(
        sample_fingerprints, f"{FINGERPRINT_SCHEMA}, {_SHARD_KEY_SCHEMA}"
    )
    cross_shard_matches = _apply_per_bucket(boilerplate.seen_elsewhere, fingerprints)
    marks = _apply_per_bucket(
        boilerplate.marked, apply_per_shard(ShardText.sightings, cross_shard_matches)
    )
    totals = _apply_per_bucket(
        boilerplate.summed, apply_per_shard(ShardText.tallies, marks)
    )
    schema = f"{pages.select('page_id', 'url').schema.toDDL()}, text string, template_chars bigint"
    extracted = shards.cogroup(totals.groupBy(*_SHARD_KEY)).applyInArrow(
        extract_text, schema
    )
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "template_chars")


def _parse_and_shard(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """Return each page's serialized `blocks` and HTML hash, partitioned by `host` and `shard`."""
    host = F.xxhash64(
        F.lower(F.regexp_extract(coalesce_empty_string("url"), _HOST_PATTERN, 1))
    )
    with_host = pages.select("page_id", "url", "html", host.alias("host"))
    host_bytes = F.sum(
        F.octet_length(coalesce_empty_string("html")) + _ROW_BYTES
    ).alias("weight")
    observation = Observation()
    host_sizes = (
        with_host.groupBy("host")
        .agg(host_bytes)
        .observe(observation, F.sum("weight").alias("total"))
    )
    shard_counts = host_sizes.select(
        "host", F.ceil(F.col("weight") / shard_bytes).alias("shards")
    )
    large_hosts = materialize(shard_counts.filter("shards > 1"), "large-hosts")
    num_partitions = max(
        get_parallelism(pages), (observation.get["total"] or 0) // _TASK_BYTES
    )

    # Parse before the shuffle because a page's compressed blocks are far smaller than its HTML.
    parsed = with_host.select(
        "page_id",
        "url",
        "host",
        F.xxhash64("html").alias("variant"),
        apply_arrow_udf(parse_pages, "binary", "html").alias("blocks"),
    )
    return (
        lookup_join(parsed, large_hosts, ["host"], "left")
        .withColumn("shards", F.coalesce("shards", F.lit(1)))
        .withColumn("shard", F.pmod(F.xxhash64("page_id", "url", "variant"), "shards"))
        .repartition(num_partitions, *_SHARD_KEY)
    )


def _apply_per_bucket(
    func: Callable[[pa.Table], pa.Table], messages: DataFrame
) -> DataFrame:
    def apply(bucket: pa.Table) -> pa.Table:
        return _with_group_key(func(bucket), bucket, ["host"])

    return messages.groupBy("host", "bucket").applyInArrow(
        apply, f"{SHARD_MESSAGE_SCHEMA}, host bigint"
    )


def _with_group_key(
    result: pa.Table, group: pa.Table, key_columns: list[str]
) -> pa.Table:
    for name in key_columns:
        result = result.append_column(name, pa.repeat(group[name][0], len(result)))
    return result
