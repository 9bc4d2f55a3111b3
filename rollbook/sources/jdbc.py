"""Read the operational store's tables directly over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Integer partition columns for parallel reads, in order of preference.
_PARTITION_COLUMNS = ("studentusi", "staffusi", "contactusi", "schoolid")


@dataclass(frozen=True)
class Database:
    """Reader for one database schema. `properties` holds JDBC options, including credentials."""

    spark: SparkSession
    url: str
    schema: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(self, table: str) -> DataFrame:
        """Read a table, using up to `connections` partitions if it has a person or school key."""
        qualified_name = f"{self.schema}.{table}"
        unpartitioned_df = self._read(qualified_name)
        columns = [column.lower() for column in unpartitioned_df.columns]
        partition_column = next(
            (column for column in _PARTITION_COLUMNS if column in columns), None
        )
        if partition_column is None:
            return unpartitioned_df
        bounds_query = f"(SELECT min({partition_column}) AS low, max({partition_column}) AS high FROM {qualified_name}) bounds"
        min_value, max_value = self._read(bounds_query).first()
        if min_value is None:
            return unpartitioned_df
        return self._read(
            qualified_name,
            column=partition_column,
            lowerBound=min_value,
            upperBound=max_value + 1,
            numPartitions=self.connections,
        )

    def _read(self, table: str, **partition_options: str | int) -> DataFrame:
        # Without a fetch size, some databases return a task's entire result set at once.
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, table, properties=properties, **partition_options
        )
