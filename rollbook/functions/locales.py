"""Resolve locales to Spark's ICU collations for locale-aware sorting.

Strings are compared by base letters, then by accents, then by case with lowercase first.
Spaces and punctuation are significant and sort before digits and letters.
"""

from __future__ import annotations

import re
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# A language code with an optional script and country, e.g. en, fr-CA or sr_Cyrl_RS.
_LANGUAGE_TAG_PATTERN = re.compile(
    r"([a-z]{2,3})(?:[-_]([a-z]{4}))?(?:[-_]([a-z]{2}))?", re.ASCII | re.IGNORECASE
)


def resolve_collation(locale: str) -> str | None:
    """Return the most specific collation for a language tag, or None if the language is unknown.

    Falls back to the language's collation if the script or country has none of its own.
    """
    match = _LANGUAGE_TAG_PATTERN.fullmatch(locale)
    if not match:
        return None
    language = match[1].lower()
    script = (match[2] or "").title()
    country = _to_iso3_country(match[3] or "")
    suffixes = ((script, country), (script,), (country,), ())
    candidates = ("_".join([language, *filter(None, parts)]) for parts in suffixes)
    return next(
        (name for name in candidates if name in _get_supported_collations()), None
    )


def _to_iso3_country(country: str) -> str:
    try:
        return SparkSession.active()._jvm.java.util.Locale("", country).getISO3Country()
    except Py4JJavaError:
        return ""


@cache
def _get_supported_collations() -> frozenset[str]:
    """Return the collation names that Spark supports (about a thousand)."""
    collations = SparkSession.active().tvf.collations().select("name")
    return frozenset(name for (name,) in collations.collect())
