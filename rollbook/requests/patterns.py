"""Batch execution of any number of pattern searches across collections.

Patterns are POSIX extended regular expressions (see `functions.posix`) and are handled as data:
they are joined to the distinct values of their field, and the matches are joined back to the rows.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.entities.catalog import COLLECTIONS, ENTITIES
from rollbook.entities.roster import Roster, explode_collections
from rollbook.operators.grouping import union_by_name
from rollbook.operators.joins import salted_join
from rollbook.operators.pattern_join import matching_pairs, with_translation
from rollbook.requests import log, syntax
from rollbook.storage.scratch import materialize

SEARCH_KEY = ["resource_name", "field", "pattern"]

_FIELD_KEY = SEARCH_KEY[:2]
_FIELD_VALUE_COLUMNS = ["resource_name", "sourcedId", "field", "value"]


def get_logged_searches(calls: DataFrame) -> DataFrame:
    """Return the distinct `~` clauses on searchable fields, ignoring the rest of each request."""
    requests = calls.filter("http_method = 'GET' AND contains(q_filter, '~')")
    clauses = requests.select("resource_name", F.inline(log.clauses()))
    searches = clauses.filter((F.col("operator") == "~") & _is_searchable())
    return searches.select(*_FIELD_KEY, F.col("value").alias("pattern")).distinct()


def run_pattern_searches(roster: Roster, searches: DataFrame) -> DataFrame:
    """Return each matching sourcedId and its `matching_rows` count per distinct `SEARCH_KEY`.

    A search with no matches yields one row with a null id and a count of 0. An invalid search (an
    unusable pattern, or no such text field in the collection) yields one row with both null.
    """
    translated = with_translation(searches.select(*SEARCH_KEY).distinct())
    is_valid = F.isnotnull("regex") & _is_searchable()
    field_values = materialize(
        _unpivot_searched_fields(roster, translated.filter(is_valid)), "cells"
    )
    distinct_values = materialize(
        field_values.select(*_FIELD_KEY, "value").distinct(), "values"
    )
    matches = materialize(
        matching_pairs(translated.filter(is_valid), distinct_values, _FIELD_KEY),
        "matches",
    )

    matched_rows = salted_join(
        field_values, matches, [*_FIELD_KEY, "value"], spread_by=["sourcedId"]
    )
    counts = matched_rows.groupBy(*SEARCH_KEY, "sourcedId").agg(
        F.count("*").alias("matching_rows")
    )
    unmatched = translated.join(
        matches.select(*SEARCH_KEY).distinct(), SEARCH_KEY, "left_anti"
    )
    return counts.union(unmatched.select(*SEARCH_KEY, F.lit(None), F.when(is_valid, 0)))


def _is_searchable() -> Column:
    fields = log.of_collection(lambda entity: entity.filter_fields)
    return F.array_contains(fields, F.col("field")) & (
        F.col("field") != syntax.TIME_FIELD
    )


def _unpivot_searched_fields(roster: Roster, searches: DataFrame) -> DataFrame:
    """Unpivot non-null searched fields to `_FIELD_VALUE_COLUMNS`, reading only searched entities."""
    fields_by_entity = defaultdict(list)
    # Valid searches only reference schema fields, so the collected result is small.
    for collection, field in searches.select(*_FIELD_KEY).distinct().collect():
        fields_by_entity[COLLECTIONS[collection].entity.name].append(
            (collection, field)
        )

    def unpivot_entity(entity_name: str) -> DataFrame:
        fields = sorted({field for _, field in fields_by_entity[entity_name]})
        id_cols = (
            explode_collections(ENTITIES[entity_name]),
            F.col("sourcedId").alias("id"),
        )
        df = roster[entity_name].select(*id_cols, *fields)
        melted = df.unpivot(["collection", "id"], fields, "field", "value").dropna(
            subset="value"
        )
        qualified_fields = [".".join(pair) for pair in fields_by_entity[entity_name]]
        return melted.filter(
            F.concat_ws(".", "collection", "field").isin(qualified_fields)
        ).toDF(*_FIELD_VALUE_COLUMNS)

    empty_df = searches.select(
        *(F.lit("").alias(name) for name in _FIELD_VALUE_COLUMNS)
    ).limit(0)
    return union_by_name([empty_df, *map(unpivot_entity, fields_by_entity)])
