"""Shared load logic: validate API calls, quarantine invalid payloads and apply valid ones."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.concurrency import run_concurrently
from rollbook.functions.ids import row_digest
from rollbook.ingest.payloads import filter_accepted, rejects
from rollbook.operators.grouping import union_by_name
from rollbook.operators.sizing import fits_broadcast, repartition_if_small
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract
from rollbook.sources.schemas import ROSTER_TABLES, TABLE_SCHEMAS
from rollbook.storage.scratch import materialize
from rollbook.storage.tables import TableStore, open_store

# Calls are applied in the order they were sent, not the order they arrived.
CALL_ORDER = ["sent_at", "call_id"]

# Loaded sessions may reference loaded descriptor ids, so they go stale when the descriptors do.
_EXTRA_DEPENDENCIES = {"school_sessions": ("descriptors",)}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadSpec:
    """Defines how writes to an API resource are loaded into a source table.

    `judge` parses and validates calls, returning payloads with a rejection `reason`. `apply` merges
    the accepted payloads into the stored table and returns the result; it must be idempotent.
    """

    resource: str
    table: str
    judge: Callable[[Extract, DataFrame], DataFrame]
    apply: Callable[[DataFrame, DataFrame], DataFrame]
    methods: tuple[str, ...] = ("POST",)

    @property
    def quarantine(self) -> str:
        """The name of the table that holds the rejected payloads."""
        return f"quarantine/{self.resource}"

    def calls(self, api_calls: DataFrame) -> DataFrame:
        """Filter `api_calls` to this load's resource and HTTP methods."""
        resource_calls = api_calls.filter(F.col("resource_name") == self.resource)
        return resource_calls.filter(F.col("http_method").isin(*self.methods)).select(
            *CALL_ORDER, "http_method", "resource_name", "client_key", "body"
        )

    def payloads(self, extract: Extract) -> DataFrame:
        """Parse the logged calls and validate them against the tables of `extract`."""
        return self.judge(
            extract, repartition_if_small(self.calls(extract["api_calls"]), "call_id")
        )

    def loaded(self, extract: Extract) -> DataFrame:
        """Return the table with the accepted payloads applied, without publishing it."""
        return self.apply(extract[self.table], filter_accepted(self.payloads(extract)))

    def preview(self, extract: Extract) -> Extract:
        """Return `extract` with the `loaded` table, materialized once to scratch if it is large."""
        loaded_df = self.loaded(extract)
        if not fits_broadcast(extract[self.table]):
            loaded_df = materialize(loaded_df, "loaded")
        return extract.replacing(**{self.table: loaded_df})

    def run(self, extract: Extract, store: TableStore) -> DataFrame:
        """Publish the loaded table and its quarantine to `store`, and return the loaded table."""
        payloads = self.payloads(extract).withColumn(
            "body", F.expr("if(reason IS NULL, NULL, body)")
        )
        payloads, source_digest = run_concurrently(
            lambda: materialize(payloads, "payloads"),
            lambda: _compute_source_digest(extract, self.table),
        )
        loaded_df = self.apply(extract[self.table], filter_accepted(payloads))
        version, _ = run_concurrently(
            lambda: store[self.table].publish(loaded_df, label=source_digest),
            lambda: store[self.quarantine].publish(rejects(payloads)),
        )
        return version.read()


def with_loaded_tables(extract: Extract, store: TableStore) -> Extract:
    """Return `extract` with each table replaced by its loaded version from `store`, if any.

    A loaded version is only valid for the source rows it was built from. If those have changed,
    the extract is assumed to be newer and is used instead, with a warning.
    """

    def read_table(table: str) -> DataFrame:
        version = store[table].current() if table in ROSTER_TABLES else None
        if version and version.label == _compute_source_digest(extract, table):
            return version.read().select(*TABLE_SCHEMAS[table])
        if version:
            logger.warning(
                "the extract's %s changed after the last load; load it again", table
            )
        return extract[table]

    return Extract(read_table, extract.original)


def run_load(
    spec: LoadSpec, spark: SparkSession, source_dir: str, output_dir: str | None
) -> DataFrame:
    """Run a load on the extract in `source_dir`, on top of earlier loads in `output_dir`."""
    store = open_store(spark, output_dir)
    return spec.run(with_loaded_tables(read_extract(spark, source_dir), store), store)


def _compute_source_digest(extract: Extract, table: str) -> str:
    """Compute an order-independent digest of the source rows of `table` and its dependencies."""
    source_dfs = (
        extract.original[name] for name in (table, *_EXTRA_DEPENDENCIES.get(table, ()))
    )
    digests = union_by_name(
        df.select(row_digest(df).alias("digest")) for df in source_dfs
    )
    return str(digests.agg(F.sum(F.col("digest").cast("decimal(38, 0)"))).first()[0])
