"""Read payloads delivered as JSON Lines files rather than through the gateway."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.ranking import add_row_numbers
from rollbook.sources.schemas import conform_to_schema


def read_payload_files(spark: SparkSession, path: str, resource: str) -> DataFrame:
    """Read the non-blank lines under `path` as POST calls to `resource`, ready for loading.

    The file's modification time is used as `sent_at` and its path as `client_key`. Lines with the
    same timestamp are ordered by file path, then by position within the file.
    """
    lines = spark.read.text(path).selectExpr(
        "value AS body",
        "_metadata.file_path AS client_key",
        "convert_timezone('UTC', _metadata.file_modification_time) AS sent_at",
        "_metadata.file_block_start AS block_start",
        "monotonically_increasing_id() AS line",
    )
    non_blank_lines = lines.filter(r"body RLIKE r'\S'")
    calls = add_row_numbers(
        non_blank_lines, ["client_key", "block_start", "line"]
    ).selectExpr(
        "*",
        "position AS call_id",
        "sent_at AS logged_at",
        "'POST' AS http_method",
        f"'{resource}' AS resource_name",
    )
    return conform_to_schema(calls, "api_calls")
