"""Handing texts to Python tasks as Arrow batches of a bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# The arrays made from a batch are some twenty times its size, too much for Spark's 64 MB.
_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Ask for small Arrow batches, unless the session has a size of its own."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)


def apply_arrow_udf(
    compute: Callable[[pa.Array], pa.Array], returns: str, values: Column | str
) -> Column:
    """The column of type `returns` that `compute` makes of `values`, one batch at a time."""

    def each(batch: pa.Array) -> pa.Array:
        return compute(batch)

    limit_arrow_batch_size(SparkSession.active())
    each.__name__ = compute.__name__
    return F.arrow_udf(each, returns)(values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all `texts` in order, and how many each text has. A null text has none."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return lists.flatten(), list_sizes(lists)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each of `texts`, the same in every task. None of them may be null."""
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(texts))


def list_sizes(lists: pa.ListArray) -> np.ndarray:
    """The length of each list; 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs with these `sizes` starts, and then where the last ends."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each item of consecutive runs with these `sizes`, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_bytes(texts: pa.Array, separator: bytes = b"") -> bytes:
    """The bytes of all `texts`, none of which may be null."""
    as_one_list = pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary()))
    return pc.binary_join(as_one_list, separator)[0].as_py()
