"""Scratch storage under the cluster's shared checkpoint directory, `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollbook.session import eager_shuffle_cleanup
from rollbook.storage.folder import Folder, OwnedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# IDs are hex strings, which Zstandard compresses by half and Snappy does not compress at all.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_CURRENT_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Create a temporary folder accessible to all executors.

    It is deleted when the enclosing `scratch_scope` exits, or otherwise at application exit.
    """
    name = f"rollbook-{purpose}-{uuid.uuid4().hex}"
    folder = (Folder(spark, _checkpoint_root(spark)) / name).create()
    folder.remove_at_exit()
    if scope := _CURRENT_SCOPE.get():
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this block on exit. They must not be read afterwards."""
    with ExitStack() as scope:
        scope.callback(_CURRENT_SCOPE.reset, _CURRENT_SCOPE.set(scope))
        yield


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to scratch storage and read it back.

    The result is computed once, survives executor loss, and has truncated lineage and accurate
    size statistics.
    """
    return materialize_in(create_scratch_folder(df.sparkSession, purpose), df)


def materialize_in(folder: Folder, df: DataFrame) -> DataFrame:
    """Materialize `df` in an empty `folder`, which may outlive the current `scratch_scope`."""
    path = (folder / "rows").path
    with eager_shuffle_cleanup(df.sparkSession):
        df.write.options(**COMPRESSION_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_sum(
    df: DataFrame, purpose: str, amount: str
) -> tuple[DataFrame, int]:
    """Materialize `df` and sum the SQL expression `amount` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.sum(F.expr(amount)).alias("total")), purpose
    )
    return materialized_df, observation.get["total"] or 0


def materialize_and_check_any(
    df: DataFrame, purpose: str, condition: str
) -> tuple[DataFrame, bool]:
    """Materialize `df` and check in the same pass whether any row satisfies `condition`."""
    materialized_df, match_count = materialize_and_sum(df, purpose, f"int({condition})")
    return materialized_df, match_count > 0


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return sc.getCheckpointDir()
