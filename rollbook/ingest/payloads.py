"""Strict parsing of JSON payloads against a declared list of fields.

Spark's JSON reader is too permissive for validation: it coerces numbers to strings and ignores
trailing content after the first value. Declared leaf fields are therefore read as variants, which
preserve their JSON type. Undeclared fields are skipped, and duplicate keys use the last value.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import parse_strict_date

# Rejection reasons, in the order they are checked.
MALFORMED = "malformed"
BAD_FIELD = "bad_field"
PLACEHOLDER = "placeholder"
UNKNOWN_REFERENCE = "unknown_reference"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class PayloadField:
    """Maps a payload leaf field to a column. The 'remark' type casts any JSON value to a string."""

    path: str
    column: str
    type: Literal["string", "int", "bigint", "date", "remark"] = "string"
    required: bool = True

    def value(self) -> Column:
        """Return the parsed value, or null if it is missing, empty or of the wrong type."""
        text = F.expr(self._get("string"))
        if self.type == "remark":
            return text
        if self.type in ("int", "bigint"):
            return F.when(self._is("BIGINT"), F.expr(self._get(self.type)))
        parsed = (
            parse_strict_date(text)
            if self.type == "date"
            else F.nullif(text, F.lit(""))
        )
        return F.when(self._is("STRING"), parsed)

    def is_acceptable(self) -> Column:
        """Check that the field parsed to a value, or is optional and was missing or null."""
        has_value = F.col(self.column).isNotNull()
        return (
            has_value
            if self.required
            else has_value | F.isnull(F.expr(self._get("string")))
        )

    def _get(self, data_type: str) -> str:
        return f"try_variant_get(payload.{self.path}, '$', '{data_type}')"

    def _is(self, json_type: str) -> Column:
        return F.expr(f"schema_of_variant({self._get('variant')}) = '{json_type}'")


def parse_payloads(calls: DataFrame, fields: Sequence[PayloadField]) -> DataFrame:
    """Add a column per field and a rejection `reason`, which is null if parsing succeeds."""
    field_checks = F.array(*(field.is_acceptable() for field in fields))
    reason = F.when(F.isnull("payload"), MALFORMED).when(
        ~F.array_min(field_checks), BAD_FIELD
    )
    return (
        _with_payload(calls, fields)
        .withColumns({field.column: field.value() for field in fields})
        .withColumn("reason", _prevent_inlining(reason))
        .drop("payload")
    )


def reject_where(payloads: DataFrame, condition: str, reason: str) -> DataFrame:
    """Set `reason` on payloads that match `condition` and are not already rejected."""
    return payloads.withColumn(
        "reason", F.coalesce("reason", F.when(F.expr(condition), reason))
    )


def filter_accepted(payloads: DataFrame) -> DataFrame:
    """Return the payloads that passed every check."""
    return payloads.filter("reason IS NULL")


def rejects(payloads: DataFrame) -> DataFrame:
    """Return the distinct rejected calls, with the columns a client needs to find and fix them."""
    rejected_df = payloads.filter("reason IS NOT NULL")
    return rejected_df.select(
        "call_id", "resource_name", "client_key", "reason", "body"
    ).distinct()


def is_single_json_object() -> Column:
    """Check whether `body` is exactly one JSON object.

    The body is wrapped in a JSON array, followed by its own hash as a sentinel. The sentinel only
    parses as the second element if the body is a single complete value.
    """
    sentinel = F.xxhash64("body").cast("string")
    elements = F.from_json(
        F.format_string("[%s,%s]", "body", sentinel),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.col("body").rlike(r"^\s*\{") & (F.get(elements, 1) == sentinel)


def _with_payload(calls: DataFrame, fields: Sequence[PayloadField]) -> DataFrame:
    """Add a `payload` struct of the declared `fields`; null unless the body is one JSON object."""
    payload = F.from_json(
        "body",
        _build_variant_schema([field.path for field in fields]),
        _STRICT_JSON_OPTIONS,
    )
    return calls.withColumn(
        "payload", _prevent_inlining(F.when(is_single_json_object(), payload))
    )


def _build_variant_schema(paths: Sequence[str]) -> str:
    """Build a DDL schema with a variant leaf at each of the dotted `paths`."""
    if not any(paths):
        return "variant"
    children = defaultdict(list)
    for name, _, subpath in (path.partition(".") for path in paths):
        children[name].append(subpath)
    return f"struct<{', '.join(f'{name}: {_build_variant_schema(subpaths)}' for name, subpaths in children.items())}>"


def _prevent_inlining(column: Column) -> Column:
    """Wrap `column` in a generator so the optimizer cannot inline it into downstream filters."""
    return F.explode(F.array(column))
