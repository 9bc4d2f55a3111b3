"""Read and write extracts stored as `<table>.parquet` files or folders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from rollbook.concurrency import map_concurrently
from rollbook.sources.extract import Extract
from rollbook.sources.schemas import ROSTER_TABLES, TABLE_SCHEMAS, to_ddl

_STREAM_OPTIONS = {
    # Process a backlog in bounded micro-batches, so committed progress survives a restart.
    "maxBytesPerTrigger": str(256 << 30),
    # Pick up newly arrived files even if their modification time is old.
    "maxFileAge": "36500d",
}


class SchemaError(ValueError):
    """Raised when a source table does not match its declared schema."""


def read_extract(spark: SparkSession, source_dir: str) -> Extract:
    """Read the extract in `source_dir` using the declared schemas."""
    return Extract(
        lambda table: spark.read.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(
            _table_path(source_dir, table)
        )
    )


def write_extract(extract: Extract, source_dir: str) -> None:
    """Write all tables of `extract` to `source_dir`. Fails if a table already exists.

    Unioned tables are sorted by kind within each file to enable data skipping on that column.
    """
    for table in TABLE_SCHEMAS:
        df = extract[table]
        type_columns = [
            column for column in ("kind", "person_type") if column in df.columns
        ]
        clustered_df = (
            df.sortWithinPartitions(*type_columns, "usi") if type_columns else df
        )
        clustered_df.write.parquet(_table_path(source_dir, table))


def read_stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a table's files as a stream, in arrival order."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table])).options(
        **_STREAM_OPTIONS
    )
    # Spark requires a literal streaming path to be a folder; a glob can also match a single file.
    return reader.parquet(_table_path(source_dir, f"{{{table}}}"))


def check_schemas(
    spark: SparkSession, source_dir: str, tables: Iterable[str] = ROSTER_TABLES
) -> None:
    """Raise `SchemaError` if a declared column is missing or has the wrong type.

    Extra columns are allowed. Without this check, reading with a declared schema would silently
    fill missing columns with nulls.
    """

    def find_schema_errors(table: str) -> list[str]:
        actual_types = dict(spark.read.parquet(_table_path(source_dir, table)).dtypes)
        return [
            f"{table}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in TABLE_SCHEMAS[table].items()
            if actual_types.get(column) != expected_type
        ]

    errors_by_table = map_concurrently(find_schema_errors, tables)
    if any(errors_by_table.values()):
        raise SchemaError(
            "; ".join(error for errors in errors_by_table.values() for error in errors)
        )


def _table_path(source_dir: str, table: str) -> str:
    return f"{str(source_dir).rstrip('/')}/{table}.parquet"
