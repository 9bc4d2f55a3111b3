"""The twelve tables of the source extract and the common views that most jobs use."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.crosswalk import Crosswalk
from rollbook.operators.joins import lookup_join
from rollbook.sources.schemas import TABLE_SCHEMAS


class Extract:
    """Source tables indexed by name, loaded lazily through `load` on first access."""

    def __init__(
        self, load: Callable[[str], DataFrame], original: Extract | None = None
    ) -> None:
        self._load = cache(load)
        self.original = original or self

    def __getitem__(self, table: str) -> DataFrame:
        return self._load(table)

    def replacing(self, **tables: DataFrame) -> Extract:
        """Return a copy with the given tables overridden, for example by the output of a load.

        The unmodified source tables remain available through `original`.
        """
        overrides = {
            name: df.select(*TABLE_SCHEMAS[name]) for name, df in tables.items()
        }
        return Extract(
            lambda name: overrides[name] if name in overrides else self[name],
            self.original,
        )

    @cached_property
    def crosswalk(self) -> Crosswalk:
        """The crosswalk built from the descriptors and their mappings."""
        return Crosswalk(self["descriptors"], self["descriptor_mappings"])

    @cached_property
    def schools(self) -> DataFrame:
        """The school_id and district_id of each school. The district may not be in the extract."""
        schools = self["education_orgs"].filter("org_type = 'school'")
        return schools.selectExpr("org_id AS school_id", "district_id")

    def at_known_schools(self, df: DataFrame) -> DataFrame:
        """Filter `df` to rows whose school_id matches a known school."""
        return lookup_join(df, self.schools, ["school_id"], "left_semi")

    def with_district(self, df: DataFrame) -> DataFrame:
        """Add district_id to `df`, dropping rows whose school_id matches no known school."""
        return lookup_join(df, self.schools, ["school_id"])

    def people(self, *person_types: str) -> DataFrame:
        """Return the people of the given types."""
        return self["people"].filter(F.col("person_type").isin(*person_types))

    def records(self, *kinds: str) -> DataFrame:
        """Return the person records of the given kinds."""
        return self["person_records"].filter(F.col("kind").isin(*kinds))

    def associations(self, *person_types: str) -> DataFrame:
        """Return the section associations for the given person types."""
        return self["section_associations"].filter(
            F.col("person_type").isin(*person_types)
        )
