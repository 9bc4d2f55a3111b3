"""All collections of a roster, either computed from the source or read from snapshots."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.concurrency import map_concurrently
from rollbook.entities.academic_sessions import build_academic_sessions
from rollbook.entities.catalog import COLLECTIONS, ENTITIES, SUBSETS, Entity
from rollbook.entities.classes import build_classes
from rollbook.entities.courses import build_courses
from rollbook.entities.demographics import build_demographics
from rollbook.entities.enrollments import build_enrollments, ordered_enrollments
from rollbook.entities.orgs import build_orgs
from rollbook.entities.users import build_users
from rollbook.operators.grouping import union_by_name
from rollbook.operators.id_order import sort_by_id
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract
from rollbook.storage.tables import TableStore, open_store

_BUILDERS = {
    "academicSessions": build_academic_sessions,
    "classes": build_classes,
    "courses": build_courses,
    "demographics": build_demographics,
    "enrollments": build_enrollments,
    "orgs": build_orgs,
    "users": build_users,
}

_DESCRIPTOR_TABLES = ("descriptors", "descriptor_mappings")

# The source tables that each entity is built from.
SOURCE_TABLES = {
    "academicSessions": (
        *_DESCRIPTOR_TABLES,
        "education_orgs",
        "school_sessions",
        "calendar_dates",
    ),
    "classes": ("education_orgs", "course_offerings", "sections"),
    "courses": ("education_orgs", "course_catalog", "course_offerings"),
    "demographics": (*_DESCRIPTOR_TABLES, "people", "person_records"),
    "enrollments": ("sections", "people", "section_associations"),
    "orgs": ("education_orgs",),
    "users": (
        *_DESCRIPTOR_TABLES,
        "education_orgs",
        "people",
        "person_records",
        "section_associations",
    ),
}

# Entities that contain dangling links unless `repair_links` is enabled.
REPAIRABLE_ENTITIES = ("classes", "enrollments", "orgs")


class Roster:
    """The twelve roster collections, indexed by name. Entities are loaded lazily with `load`.

    `load_ordered` optionally provides per-entity loaders that return rows in id order more cheaply
    than a sort of the full rows.
    """

    def __init__(
        self,
        load: Callable[[str], DataFrame],
        load_ordered: Mapping[str, Callable[[], DataFrame]] | None = None,
    ) -> None:
        self._load = cache(load)
        self._load_ordered = load_ordered or {}

    @classmethod
    def live(cls, extract: Extract, repair_links: bool = False) -> Roster:
        """Create a roster computed from the current source tables."""
        builders = dict(_BUILDERS)
        for name in REPAIRABLE_ENTITIES:
            builders[name] = partial(builders[name], repair_links=repair_links)
        ordered_loaders = {
            "enrollments": partial(ordered_enrollments, extract, repair_links)
        }
        return cls(lambda name: builders[name](extract), ordered_loaders)

    @classmethod
    def published(cls, store: TableStore, at: datetime | None = None) -> Roster:
        """Create a roster from the latest snapshots in `store`, or those current as of `at`."""

        def read_snapshot(name: str) -> DataFrame:
            version = (
                store[name].current_at(at) if at else store[name].require_current()
            )
            return version.read().select(*ENTITIES[name].columns)

        return cls(read_snapshot)

    def __getitem__(self, name: str) -> DataFrame:
        collection = COLLECTIONS[name]
        df = self._load(collection.entity.name)
        return df if name in ENTITIES else df.filter(collection.condition)

    def in_id_order(self, entity: str) -> DataFrame:
        """Return the rows of `entity` in `sort_by_id` order."""
        ordered_loader = self._load_ordered.get(entity)
        return ordered_loader() if ordered_loader else sort_by_id(self[entity])

    def create_views(self, names: Iterable[str] = COLLECTIONS) -> None:
        """Register each collection as a temporary view with the fields exposed in listings."""
        for name in names:
            fields = COLLECTIONS[name].entity.listed_fields
            self[name].select(*fields).createOrReplaceTempView(name)

    def across_entities(
        self, project: Callable[[Entity, DataFrame], DataFrame]
    ) -> DataFrame:
        """Union all entities, mapped to a common schema by `project`, with an `entity` column."""

        def project_entity(name: str) -> DataFrame:
            return project(ENTITIES[name], self[name]).selectExpr(
                f"'{name}' AS entity", "*"
            )

        return union_by_name(map_concurrently(project_entity, ENTITIES).values())

    def across_collections(self, *columns: str) -> DataFrame:
        """Union `columns` from all twelve collections, with a `collection` column."""
        union_df = self.across_entities(
            lambda entity, df: df.select(explode_collections(entity), *columns)
        )
        return union_df.drop("entity")


def build_live_roster(spark: SparkSession, source_dir: str) -> Roster:
    """Build a roster from the extract in `source_dir`."""
    return Roster.live(read_extract(spark, source_dir))


def open_roster(
    spark: SparkSession, source_dir: str, published_dir: str | None
) -> Roster:
    """Open the roster in `published_dir` if given, otherwise build it from the extract."""
    if published_dir:
        return Roster.published(open_store(spark, published_dir))
    return build_live_roster(spark, source_dir)


def explode_collections(entity: Entity) -> Column:
    """Return a `collection` column that emits a row once for each collection it belongs to.

    This avoids a second scan of the entity for its subsets, which are mutually exclusive.
    """
    when_clauses = [
        f"WHEN {subset.condition} THEN array('{entity.name}', '{subset.name}')"
        for subset in SUBSETS.values()
        if subset.entity is entity
    ]
    if not when_clauses:
        return F.lit(entity.name).alias("collection")
    names = F.expr(f"CASE {' '.join(when_clauses)} ELSE array('{entity.name}') END")
    return F.explode(names).alias("collection")
