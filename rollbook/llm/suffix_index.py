"""An incremental, LSM-style suffix index made of suffix arrays of geometrically decreasing size.

Each new batch of texts gets its own suffix array, which is merge-joined with every existing level.
It then becomes the smallest level, and levels of similar size are compacted. Both the number of
levels and the number of times a suffix is rewritten are therefore logarithmic.

A level is a table of sampled suffixes (see `sampled_suffixes`), bucketed and sorted by prefix
(`head`). All levels use the same bucketing, so lookups and compactions are shuffle-free sort-merge
joins. Suffixes with the same head are reported and then deduplicated, so a frequently repeated
passage cannot skew a bucket.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.batches import limit_arrow_batch_size
from rollbook.llm.sampled_suffixes import RUN_SCHEMA, SamplingConfig
from rollbook.operators.grouping import union_by_name
from rollbook.session import default_settings
from rollbook.storage.folder import OwnedFolder
from rollbook.storage.scratch import materialize_in, create_scratch_folder

# A level is merged with the next smaller one unless their size ratio exceeds this factor.
LEVEL_GROWTH_FACTOR = 1.5

_LEVEL_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}
# A batch's shuffle files are as large as its level and would otherwise remain until the next driver GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Level:
    """A suffix array stored as a bucketed table, with `size` distinct heads."""

    folder: OwnedFolder
    table: str
    size: int

    @classmethod
    def write(cls, suffixes_df: DataFrame, folder: OwnedFolder, buckets: int) -> Level:
        """Write a level from rows of `head`, `run`, `is_first` (for that head) and `is_shared`."""
        table = f"suffix_level_{uuid.uuid4().hex}"
        observation = Observation()
        observed_df = suffixes_df.observe(
            observation, F.count_if("is_first").alias("size")
        )
        writer = (
            observed_df.write.bucketBy(buckets, "head")
            .sortBy("head")
            .options(**_LEVEL_OPTIONS)
        )
        writer.saveAsTable(table, "parquet", path=(folder / "suffixes").qualified())
        return cls(folder, table, observation.get["size"])

    def heads(self) -> DataFrame:
        """Return each distinct `head` with its `run`, or null if it is shared within this level."""
        distinct_df = self.folder.spark.table(self.table).filter("is_first")
        return distinct_df.selectExpr("head", "if(is_shared, NULL, run) AS run").hint(
            "merge"
        )

    def shared_runs(self) -> DataFrame:
        """Return the runs that share their head with another suffix in this level."""
        return self.folder.spark.table(self.table).filter("is_shared").select("run")

    def drop(self) -> None:
        """Drop the level's table and delete its files."""
        self.folder.spark.sql(f"DROP TABLE {self.table}")
        self.folder.remove()


class SuffixIndex:
    """A suffix index of all batches added so far. Use as a context manager to drop its levels on exit.

    Choose `buckets` so that each bucket covers at most a few hundred megabytes of text in total.
    """

    def __init__(
        self, spark: SparkSession, sampling: SamplingConfig, buckets: int
    ) -> None:
        self.levels: list[Level] = []
        self._spark = spark
        self._sampling = sampling
        self._buckets = buckets

    def __enter__(self) -> SuffixIndex:
        return self

    def __exit__(self, *_: object) -> None:
        while self.levels:
            self.levels.pop().drop()

    def add(self, texts_df: DataFrame) -> DataFrame:
        """Index a batch of (id, digest, data) rows and return the newly matched runs, materialized.

        These are the new runs that share their head with any other run, plus the existing runs
        whose head was unique before this batch. The result may contain duplicates.
        """
        matches_folder = create_scratch_folder(self._spark, "matched-runs")
        new_level = self._suffix_array(texts_df)
        level_match_dfs = (
            _merge_join_levels(new_level, old_level, "inner").selectExpr(
                "explode(array(left, right)) AS run"
            )
            for old_level in self.levels
        )
        runs_df = (
            union_by_name([new_level.shared_runs(), *level_match_dfs])
            .filter("run IS NOT NULL")
            .select("run.*")
        )
        matches_df = materialize_in(matches_folder, runs_df)

        self.levels.append(new_level)
        while (
            len(self.levels) > 1
            and self.levels[-2].size <= LEVEL_GROWTH_FACTOR * self.levels[-1].size
        ):
            self._merge_smallest()
        return matches_df

    def _suffix_array(self, texts_df: DataFrame) -> Level:
        """Build a level by sorting each block's suffixes map-side and merging them in a shuffle."""
        sampling = self._sampling

        def sort_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from sampling.suffixes(batch)

        limit_arrow_batch_size(self._spark)
        folder = create_scratch_folder(self._spark, "suffix-level")
        # Runs already matched within their block get a short synthetic head, only to avoid skew.
        is_matched = F.isnull("head")
        synthetic_head = F.unhex(F.hex(F.xxhash64("run")))
        block_suffixes_df = texts_df.mapInArrow(
            sort_blocks, f"head binary, run struct<{RUN_SCHEMA}>"
        ).select(
            F.coalesce("head", synthetic_head).alias("head"),
            "run",
            is_matched.alias("is_matched"),
        )
        head_window = Window.partitionBy("head", "is_matched").orderBy("head")
        is_first = ~F.col("is_matched") & F.isnull(
            F.lag("is_matched").over(head_window)
        )
        is_last = F.isnull(F.lead("is_matched").over(head_window))
        suffixes_df = block_suffixes_df.repartition(self._buckets, "head").select(
            "head",
            "run",
            is_first.alias("is_first"),
            (~(is_first & is_last)).alias("is_shared"),
        )
        with default_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            return Level.write(suffixes_df, folder, self._buckets)

    def _merge_smallest(self) -> None:
        smallest_levels = self.levels[-2:]
        suffixes_df = _merge_join_levels(*smallest_levels, "full").selectExpr(
            "head",
            "if(in_left AND in_right, NULL, coalesce(left, right)) AS run",
            "true AS is_first",
            "false AS is_shared",
        )
        folder = create_scratch_folder(self._spark, "suffix-level")
        self.levels[-2:] = [Level.write(suffixes_df, folder, self._buckets)]
        for level in smallest_levels:
            level.drop()


def _merge_join_levels(left: Level, right: Level, how: str) -> DataFrame:
    """Sort-merge join two levels on `head` in a single pass."""

    def prepare_side(level: Level, alias: str) -> DataFrame:
        return level.heads().selectExpr(
            "head", f"run AS {alias}", f"true AS in_{alias}"
        )

    return prepare_side(left, "left").join(prepare_side(right, "right"), "head", how)
