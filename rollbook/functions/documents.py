"""JSON serialization for roster output: provenance metadata and whole-row documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}


def provenance_json(
    resource: str, natural_key: Mapping[str, str], **extra_fields: str
) -> Column:
    """Build a JSON string that identifies the source row of an entity row.

    `natural_key` and `extra_fields` map JSON keys to column names. The result is a string rather
    than a struct because the key schema differs between the unioned branches of an entity.
    """
    key_sql = ", ".join(f"'{name}', `{column}`" for name, column in natural_key.items())
    extra_sql = "".join(
        f", '{name}', `{column}`" for name, column in extra_fields.items()
    )
    source_sql = f"named_struct('resource', '{resource}', 'naturalKey', named_struct({key_sql}){extra_sql})"
    return F.to_json(F.expr(f"named_struct('source', {source_sql})"), JSON_OPTIONS)


def to_json_document(fields: Sequence[str]) -> Column:
    """Serialize the `fields` of an entity row as single-line JSON, preserving nulls.

    The metadata column is already JSON, so it replaces a null placeholder to avoid double
    encoding. Quotes inside values are escaped, so the placeholder can only match the key itself.
    """
    fields_sql = ", ".join(
        "cast(NULL AS string) AS metadata" if field == "metadata" else f"`{field}`"
        for field in fields
    )
    document = F.to_json(F.expr(f"struct({fields_sql})"), JSON_OPTIONS)
    if "metadata" not in fields:
        return document
    metadata_entry = F.concat(
        F.lit('"metadata":'), F.coalesce("metadata", F.lit("null"))
    )
    return F.replace(document, F.lit('"metadata":null'), metadata_entry)
