"""Execution of a single collection request: filtering, sorting, field selection and pagination."""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.entities.catalog import COLLECTIONS, FULL_SCOPE, Entity
from rollbook.entities.roster import Roster
from rollbook.functions.locales import resolve_collation
from rollbook.functions.text import DATE_PATTERN, TIMESTAMP_PATTERN
from rollbook.operators.ranking import add_row_numbers
from rollbook.requests import syntax

# Maximum pagination depth served by a top-k query, which collects all its rows in a single task.
MAX_TOP_K_ROWS = 50_000

_COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
}


class RequestError(ValueError):
    """Raised when a request is rejected. `code` is the error code to return to the client."""

    def __init__(self, code: str, detail: str) -> None:
        super().__init__(f"{code}: {detail}")
        self.code = code


@dataclass(frozen=True)
class Request:
    """A read request for a collection, with its parameters as a client would send them.

    `filter` holds clauses like `familyName='Ng'`, joined either by AND or by OR. The operators
    are = != > >= < <= and ~ (POSIX regular expression). `fields` and `sort` are comma-separated.
    `scopes` lists the client's authorization scopes, separated by spaces.

    With a `locale` such as en or sv-SE, filtering and sorting use that locale's collation.
    Otherwise text is compared by code point, as ids and patterns always are.
    """

    collection: str
    filter: str = ""
    fields: str = syntax.ALL_FIELDS
    sort: str = ""
    order_by: str = "asc"
    limit: int | str = syntax.DEFAULT_LIMIT
    offset: int | str = 0
    scopes: str = FULL_SCOPE
    locale: str = ""


def get_one(
    roster: Roster, collection: str, sourced_id: str, scopes: str = FULL_SCOPE
) -> DataFrame:
    """Return one row matching `sourced_id`, with all columns, or an empty DataFrame if none."""
    _resolve_entity(collection, scopes)
    return roster[collection].filter(F.col("sourcedId") == sourced_id).limit(1)


def build_date_pushdown_filter(
    request: Request, date_columns: Mapping[str, str]
) -> Column:
    """Derive a predicate on the source date columns from the request's filter.

    `date_columns` maps published fields to source columns. Entities expose dates as strings, and
    predicates on those strings cannot be pushed down to the source files.
    """

    def translate_date_clause(field: str, comparison: str, value: str) -> Column:
        is_date = re.fullmatch(DATE_PATTERN, value) and _is_instant(value)
        if field not in date_columns or comparison == "~" or not is_date:
            return F.lit(True)
        return _COMPARISONS[comparison](
            F.col(date_columns[field]), F.lit(value).cast("date")
        )

    return _translate_filter(
        _resolve_entity(request.collection, request.scopes),
        request.filter,
        translate_date_clause,
    )


def _resolve_entity(collection: str, scopes: str) -> Entity:
    if collection not in COLLECTIONS:
        raise RequestError(syntax.NOT_FOUND, f"there is no collection {collection!r}")
    entity = COLLECTIONS[collection].entity
    if not {FULL_SCOPE, entity.scope} & set(scopes.split(" ")):
        raise RequestError(
            syntax.FORBIDDEN, f"{collection} needs {FULL_SCOPE} or {entity.scope}"
        )
    return entity


def _translate_filter(
    entity: Entity, filter_expr: str, translate: Callable[[str, str, str], Column]
) -> Column:
    """Translate each (field, operator, value) clause and combine the results with AND or OR."""
    if not filter_expr:
        return F.lit(True)
    if syntax.AND in filter_expr and syntax.OR in filter_expr:
        raise RequestError(syntax.INVALID_FILTER_FIELD, "AND and OR cannot be mixed")
    separator = syntax.OR if syntax.OR in filter_expr else syntax.AND
    combine = operator.or_ if separator == syntax.OR else operator.and_
    clauses = [
        _parse_clause(entity, raw_clause) for raw_clause in filter_expr.split(separator)
    ]
    return reduce(combine, (translate(*clause) for clause in clauses))


def _parse_clause(entity: Entity, clause: str) -> tuple[str, str, str]:
    match = re.match(syntax.CLAUSE_PATTERN, clause)
    if match is None:
        raise RequestError(syntax.INVALID_FILTER_FIELD, f"{clause!r} has no operator")
    field, comparison, value = (part.strip(" ") for part in match.groups())
    if field not in entity.filter_fields:
        raise RequestError(
            syntax.INVALID_FILTER_FIELD, f"{entity.name} has no filter {field!r}"
        )
    for quote in "\"'":
        if len(value) > 1 and value[0] == value[-1] == quote:
            value = value[1:-1]
    return field, comparison, value


def _is_instant(text: str) -> bool:
    try:
        datetime.fromisoformat(text)
    except ValueError:
        return False
    return re.fullmatch(TIMESTAMP_PATTERN, text) is not None


def _parse_field_selection(entity: Entity, selection: str) -> list[str]:
    if selection == syntax.ALL_FIELDS:
        return entity.listed_fields
    fields = _split_field_names(selection)
    unknown_fields = [field for field in fields if field not in entity.listed_fields]
    if unknown_fields:
        raise RequestError(
            syntax.INVALID_SELECTION_FIELD, f"{entity.name} has no {unknown_fields}"
        )
    return fields


def _split_field_names(text: str) -> list[str]:
    return list(dict.fromkeys(name.strip(" ") for name in text.split(",")))


def _parse_count(value: int | str) -> int:
    if not re.fullmatch(syntax.COUNT_PATTERN, str(value)):
        raise RequestError(syntax.INVALID_PAGING, f"{value!r} is not a number of rows")
    return int(value)
