"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled for every epoch. A document's virtual finish time
is its source's cumulative word count up to and including that document, divided by the source's
target. Sorting by finish time interleaves the queues so that every prefix of the stream has the
target proportions. The stream is then truncated at the word budget.

Only sizes and keys are sorted, always with range partitioning, so neither a very large source nor
a very large number of sources ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import words
from rollbook.llm.prefix_sums import with_prefix_sums
from rollbook.llm.rows import fetch_rows, row_key
from rollbook.operators.joins import lookup_join
from rollbook.storage.scratch import materialize


@dataclass(frozen=True)
class Mix:
    """A mixing plan for `docs`. `schedule` lists each use of a row and its `offset` in words."""

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame
    budget: float

    def account(self) -> DataFrame:
        """Report each input row's `size`, its source's size and `target`, and the words `taken`."""
        usage = self.schedule.groupBy("row_no").agg(
            F.sum("size").alias("taken"), F.min("offset").alias("first_offset")
        )
        return lookup_join(
            self.sizes.join(usage, "row_no", "left"), self.targets, ["queue"]
        ).select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "queue.source",
            "first_offset",
        )

    def documents(self) -> DataFrame:
        """Return the selected rows with all their columns, once per use.

        Each partition is a random subset of the stream, sorted in stream order, so every output
        file is well mixed on its own and the texts are shuffled only once.
        """
        return self._fetched().sortWithinPartitions("offset").select("row.*")

    def stream(self, num_partitions: int) -> DataFrame:
        """Return the selected rows in exact stream order, at the cost of a second text shuffle.

        Partition n holds the n-th of `num_partitions` ranges of equal word count, so a trainer
        that reads the files sequentially sees the target proportions wherever it stops.
        """
        partition_id = (F.col("offset") / self.budget * num_partitions).cast("int")
        partitioned = self._fetched().repartitionById(num_partitions, partition_id)
        return partitioned.sortWithinPartitions("offset").select("row.*")

    def _fetched(self) -> DataFrame:
        return fetch_rows(self.docs, self.schedule.select("key", "offset"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> Mix:
    """Plan a stream of at most `budget_share` times the total word count of `text` in `docs`.

    `weights` is either a (source, weight) DataFrame or a sequence that is cycled over the `source`
    values in code point order. Each source's target is capped at `max_epochs` times its size, and
    the excess is redistributed to the other sources by weight. Documents are never truncated.

    A null source is treated as a regular source and sorts last. Sources without a positive weight
    and null or blank texts are excluded. Rows with null ids and duplicate rows count as separate
    documents. The result is deterministic for the same rows and `seed`, regardless of partitioning.
    Other columns may have any name and only affect the random order. Empty input gives an empty
    mix.
    """
    doc_sizes = docs.select(
        row_key(docs).alias("key"),
        F.monotonically_increasing_id().alias("row_no"),
        _null_safe_source_key(),
        F.size(words("text")).cast("bigint").alias("size"),
    )
    sizes = materialize(doc_sizes, "document-sizes")
    sources = sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    budget = budget_share * (sizes.agg(F.sum("size")).first()[0] or 0)
    targets = _allocate_targets(_with_weights(sources, weights), budget, max_epochs)

    finish_times = _compute_finish_times(sizes, targets, seed)
    stream = with_prefix_sums(finish_times, ["finish", "queue"], offset=F.col("size"))
    schedule = stream.filter(F.col("offset") + F.col("size") <= budget)
    return Mix(docs, sizes, targets, schedule, budget)


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct so that null sources match in joins."""
    return F.struct("source").alias("queue")


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    """Add a non-negative `weight` to `sources`. Duplicate entries for a source are summed."""
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(_null_safe_source_key()).agg(
            F.sum("weight").alias("weight")
        )
        weighted = sources.join(source_weights, "queue", "left")
    else:
        order_by = [F.asc_nulls_last("queue.source")]
        ranked = with_prefix_sums(sources, order_by, place=F.lit(1).cast("bigint"))
        weight_index = (F.col("place") % len(weights)).cast("int")
        weighted = ranked.withColumn("weight", F.lit(list(weights))[weight_index])
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    return weighted.select("queue", "source_size", weight.alias("weight"))


def _allocate_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Compute each source's `target` by water-filling: min(capacity, weight * common level).

    Sources are sorted by descending capacity-to-weight ratio. Assuming that all sources after a
    given one are at capacity yields a candidate level that exhausts the budget. The highest
    candidate is the correct level.
    """
    weight = F.col("weight")
    capacity = max_epochs * F.col("source_size")
    cumulative = with_prefix_sums(
        sources.filter(weight > 0),
        [F.desc(capacity / weight), "queue"],
        capacity_before=capacity,
        weight_before=weight,
    )
    total_capacity = cumulative.agg(F.sum(capacity)).first()[0] or 0
    remaining = budget - (total_capacity - F.col("capacity_before") - capacity)
    level = (
        cumulative.agg(F.max(remaining / (F.col("weight_before") + weight))).first()[0]
        or 0.0
    )
    target = F.least(capacity, level * weight).alias("target")
    return materialize(sources.select("queue", "source_size", target), "source-targets")


def _compute_finish_times(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Compute each document's `finish` time in every epoch needed to meet its source's target."""
    last_epoch = F.ceil(F.col("target") / F.col("source_size")) - 1
    candidates = (
        lookup_join(sizes.filter("size > 0"), targets.filter("target > 0"), ["queue"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("draw", F.xxhash64("key", "epoch", F.lit(seed)))
    )
    queued = with_prefix_sums(
        candidates, ["queue", "epoch", "draw", "row_no"], ahead=F.col("size")
    )
    queue_starts = queued.groupBy("queue").agg(F.min("ahead").alias("start"))
    cumulative_words = F.col("ahead") - F.col("start") + F.col("size")
    return lookup_join(
        queued, materialize(queue_starts, "queue-starts"), ["queue"]
    ).select(
        "key",
        "row_no",
        "queue",
        "size",
        (cumulative_words / F.col("target")).alias("finish"),
    )
