"""Client-facing report of the payloads rejected by any load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.ingest.associations import ASSOCIATIONS
from rollbook.ingest.payloads import rejects
from rollbook.ingest.seeds import DESCRIPTORS, MAPPINGS
from rollbook.ingest.sessions import SESSIONS
from rollbook.operators.grouping import union_by_name
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract
from rollbook.storage.tables import open_store

LOADS = {
    spec.resource: spec for spec in (DESCRIPTORS, MAPPINGS, SESSIONS, ASSOCIATIONS)
}


def get_rejected_payloads(extract: Extract) -> DataFrame:
    """Return every logged write that fails validation, with its first rejection reason."""
    return union_by_name(rejects(spec.payloads(extract)) for spec in LOADS.values())


def payload_rejects(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the rejected payloads of all resources so errors can be reported to clients."""
    rejected_df = get_rejected_payloads(read_extract(spark, source_dir))
    return (
        open_store(spark, output_dir)["quarantine/payloads"].publish(rejected_df).read()
    )
