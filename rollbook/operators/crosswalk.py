"""Map source system codes to the roster's vocabulary."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.sizing import broadcast_if_small

ROSTER_NAMESPACE = "uri://roster/"

# Descriptor types for which the roster defines a vocabulary.
MAPPED_DESCRIPTOR_TYPES = ("Calendar", "Position", "Race", "Sex", "StaffClass", "Term")

CODE_KEY = ["namespace", "code_value"]


@dataclass(frozen=True)
class Crosswalk:
    """Lookup tables keyed by descriptor id, with columns aliased for the caller's join.

    Source rows are heavily skewed toward a few ids, so the tables are broadcast when small enough.
    """

    descriptors: DataFrame
    mappings: DataFrame

    def codes(self, output_column: str, id_column: str = "descriptor_id") -> DataFrame:
        """Return each descriptor's source code value as `output_column`."""
        return broadcast_if_small(
            self.descriptors.selectExpr(
                f"descriptor_id AS {id_column}", f"code_value AS {output_column}"
            )
        )

    def values(
        self, descriptor_type: str, output_column: str, id_column: str = "descriptor_id"
    ) -> DataFrame:
        """Return one row per `descriptor_type` mapping, with the roster value as `output_column`."""
        mapped_df = self.descriptors.join(self._mappings_of(descriptor_type), CODE_KEY)
        return broadcast_if_small(
            mapped_df.selectExpr(
                f"descriptor_id AS {id_column}", f"mapped_value AS {output_column}"
            )
        )

    def meaning(
        self, descriptor_type: str, mapped_value: str, id_column: str = "descriptor_id"
    ) -> DataFrame:
        """Return the id and `code_value` of each descriptor that maps to `mapped_value`."""
        target_mappings_df = self._mappings_of(descriptor_type).filter(
            F.col("mapped_value") == mapped_value
        )
        matched_df = self.descriptors.join(target_mappings_df, CODE_KEY, "left_semi")
        return broadcast_if_small(
            matched_df.selectExpr(f"descriptor_id AS {id_column}", "code_value")
        )

    def _mappings_of(self, descriptor_type: str) -> DataFrame:
        roster_mappings_df = self.mappings.filter(
            F.col("mapped_namespace") == ROSTER_NAMESPACE + descriptor_type
        )
        return roster_mappings_df.select(*CODE_KEY, "mapped_value")
