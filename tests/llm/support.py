"""Test data and helpers for the text operators. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.results import get_physical_plan

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Edge cases for word and line splitting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\tWORDS \n",
    "ÉCOLE école İß 𝒳𝒳 😀",
    "no\u00a0break\u2003here\x85or\x1chere\x00",
    "line\r\nline\nline\n\n \n \nline",
]

_SYLLABLES = "ba de fi go ku lam mer nis por sut tra ven".split()


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(spark, texts):
    """Create a documents DataFrame with a single source and sequential IDs starting at 0."""
    return create_df(
        spark,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_clashing_columns(df, *column_names):
    """Add dummy columns named `column_names`, plus columns with edge-case names and types."""
    edge_case_columns = {
        "a.b": F.lit(1),
        "back`tick": F.create_map(F.lit("k"), F.lit(2)),
    }
    return df.withColumns(
        dict.fromkeys(column_names, F.lit("clash")) | edge_case_columns
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").encode().lower().decode())


def generate_text(seed, num_words):
    """Generate `num_words` random words in sentences and lines, with no repeated passages."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=num_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def uses_python_udf(df):
    return re.search("Python|Pandas|Arrow", get_physical_plan(df)) is not None
