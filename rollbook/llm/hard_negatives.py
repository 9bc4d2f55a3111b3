"""Mine hard negatives: rows of another label that score almost as high as an anchor's positive.

The search is exact. Anchors and candidates are both partitioned into blocks of bounded size, and
each block pair is one unit of work, so nothing is broadcast and no label or vector causes task
skew. Each block pair returns only its top-k rows per query, and Spark then selects the global
top-k. Positives are searched within their label. Negatives are searched along a spanning tree of
each block's anchors (see `anchor_tree`), which prunes more scoring when the anchors are close.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from rollbook.llm.anchor_tree import build_spanning_tree, traverse_anchors
from rollbook.llm.batches import list_sizes
from rollbook.operators.grouping import first_per_key
from rollbook.operators.joins import lookup_join
from rollbook.operators.ranking import add_row_numbers
from rollbook.operators.sizing import get_parallelism
from rollbook.storage.scratch import materialize

_POSITIVE_COLUMNS = ["anchor_id", "positive_id", "positive_score"]
_NEGATIVE_COLUMNS = [*_POSITIVE_COLUMNS, "negative_id", "negative_score"]

# Below this squared norm, all scores fit in a bigint.
_MAX_SQUARED_NORM = float(1 << 62)
_ANCHORS_PER_MATMUL = 128


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings, including the number of `positives` per anchor and `negatives` per positive.

    A negative must score between `min_percent` and `max_percent` of its positive's score. Vector
    components are multiplied by `scale` and rounded down. Block sizes do not affect the results.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256
    anchor_block: int = 2048
    candidate_block: int = 8192

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive score range for negatives, which is empty if `positive_score` < 0."""
        low = self.min_percent * positive_score
        high = self.max_percent * positive_score
        return -(-low // 100), high // 100


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine triplets from (vec_id, embedding, label) rows, with the negative's `rank` and both scores.

    A score is the integer inner product with the anchor. Rows are ranked by descending score, with
    ties broken by the smaller id. Positives are the top-ranked other rows with the anchor's label.
    Negatives are the top-ranked rows with a different label within a positive's score window.

    A row is dropped if its id, label or vector is null, if a component is null or not finite, or if
    the vector is so large that its scores could overflow. Rows are deduplicated by id, keeping the
    first by label and vector. Vectors may have any length; shorter ones are zero-padded. Other
    columns are ignored, and empty input gives empty output.
    """
    observation = Observation()
    quantized_df = _quantize(vectors, is_anchor, config.scale)
    deduplicated_df = first_per_key(quantized_df, ["id"], ["label", "vector"])
    df = materialize(
        deduplicated_df.observe(observation, F.count("*").alias("rows")), "vectors"
    )
    num_blocks = -(-observation.get["rows"] // config.candidate_block)
    triplets = _find_negatives(
        df, _find_positives(df, config), max(num_blocks, 1), config
    )
    return triplets.select(
        *_NEGATIVE_COLUMNS[:2],
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _quantize(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    # A null or non-finite component makes this null, infinite or NaN (the largest double in Spark).
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return (
        vectors.filter(squared_norm < _MAX_SQUARED_NORM)
        .select(
            F.col("vec_id").cast("bigint").alias("id"),
            "label",
            F.transform(scaled, lambda component: F.floor(component)).alias("vector"),
            is_anchor.alias("is_anchor"),
        )
        .dropna(subset=["id", "label"])
    )


def _find_positives(df: DataFrame, config: MiningConfig) -> DataFrame:
    """Return each anchor `id` with its `positives` as (id, score) structs, omitting anchors with none."""

    def search(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates, results = candidates.sort_by("id"), []
        queries, candidate_matrix = _to_matrices(anchors, candidates)
        anchor_ids = anchors["id"].to_numpy()
        candidate_ids = candidates["id"].to_numpy()
        for start in range(0, len(anchors), _ANCHORS_PER_MATMUL):
            batch = slice(start, start + _ANCHORS_PER_MATMUL)
            for anchor_id, scores in zip(
                anchor_ids[batch], queries[batch] @ candidate_matrix.T
            ):
                top_indices = _top_k_indices(scores, config.positives + 1)
                results += [
                    (anchor_id, candidate_ids[i], int(scores[i])) for i in top_indices
                ]
        return _to_arrow_table(results, _POSITIVE_COLUMNS)

    block_counts = df.groupBy("label").agg(
        F.ceil(F.count_if("is_anchor") / config.anchor_block).alias("anchor_blocks"),
        F.ceil(F.count("*") / config.candidate_block).alias("candidate_blocks"),
    )
    candidates_df = lookup_join(
        df,
        materialize(block_counts.filter("anchor_blocks > 0"), "label-grids"),
        ["label"],
    )
    anchors_df = candidates_df.filter("is_anchor").withColumn(
        "anchor_block", _hash_bucket("anchor_blocks")
    )
    pairs = _search_block_pairs(
        anchors_df, candidates_df, ["label"], search, _POSITIVE_COLUMNS
    )
    non_self_pairs = pairs.filter("anchor_id != positive_id")
    top_pairs = _top_k_per_group(
        non_self_pairs, ["anchor_id"], "positive", config.positives
    )
    positives_list = F.collect_list(
        F.expr("struct(positive_id AS id, positive_score AS score)")
    )
    return top_pairs.groupBy(F.col("anchor_id").alias("id")).agg(
        positives_list.alias("positives")
    )


def _find_negatives(
    df: DataFrame, positives: DataFrame, num_candidate_blocks: int, config: MiningConfig
) -> DataFrame:
    """Return the top negatives for each (anchor, positive) pair as `_NEGATIVE_COLUMNS` plus `rank`."""

    def build_anchor_tree(anchors: pa.Table) -> pa.Table:
        anchors = anchors.sort_by("id")
        order, parents = build_spanning_tree(*_to_matrices(anchors))
        ordered_anchors = anchors.take(order).append_column(
            "visit", pa.array(np.arange(len(order)))
        )
        return ordered_anchors.append_column("parent", pa.array(parents))

    def search(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        return _find_negatives_in_block_pair(
            anchors.sort_by("visit"), candidates.sort_by("id"), config
        )

    # Anchors with the same label tend to be close together, so assign them to the same blocks.
    anchors_df = df.filter("is_anchor").join(positives, "id")
    numbered_df = add_row_numbers(materialize(anchors_df, "anchors"), ["label", "id"])
    num_anchor_blocks = max(-(-numbered_df.count() // config.anchor_block), 1)
    blocked_df = numbered_df.withColumn(
        "anchor_block", F.expr(f"position DIV {config.anchor_block}")
    )
    tree_schema = f"{blocked_df.schema.toDDL()}, visit bigint, parent bigint"
    trees = blocked_df.groupBy("anchor_block").applyInArrow(
        build_anchor_tree, tree_schema
    )
    block_counts = {
        "anchor_blocks": F.lit(num_anchor_blocks).cast("bigint"),
        "candidate_blocks": F.lit(num_candidate_blocks).cast("bigint"),
    }
    triplets = _search_block_pairs(
        trees.withColumns(block_counts),
        df.withColumns(block_counts),
        [],
        search,
        _NEGATIVE_COLUMNS,
    )
    return _top_k_per_group(
        triplets, ["anchor_id", "positive_id"], "negative", config.negatives
    )


def _find_negatives_in_block_pair(
    anchors: pa.Table, candidates: pa.Table, config: MiningConfig
) -> pa.Table:
    if not len(anchors):
        return _to_arrow_table([], _NEGATIVE_COLUMNS)
    positives = anchors["positives"].to_pylist()
    results = []
    windows = [
        [config.window(positive["score"]) for positive in anchor_positives]
        for anchor_positives in positives
    ]
    all_labels = pa.chunked_array(
        [*anchors["label"].chunks, *candidates["label"].chunks]
    )
    label_codes = all_labels.combine_chunks().dictionary_encode().indices.to_numpy()
    anchor_ids = anchors["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()

    def needs_rescoring(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        overlaps_window = np.zeros(len(candidate_ids), bool)
        for min_score, max_score in windows[anchor]:
            if min_score <= max_score:
                overlaps_window |= (low <= max_score) & (high >= min_score)
        return overlaps_window & (label_codes[len(anchors) :] != label_codes[anchor])

    queries, candidate_matrix = _to_matrices(anchors, candidates)
    traversal = traverse_anchors(
        queries, anchors["parent"].to_numpy(), candidate_matrix, needs_rescoring
    )
    for anchor, (rescored, scores) in enumerate(traversal):
        for positive, (min_score, max_score) in zip(positives[anchor], windows[anchor]):
            in_window = np.flatnonzero((scores >= min_score) & (scores <= max_score))
            top_indices = in_window[_top_k_indices(scores[in_window], config.negatives)]
            pair = anchor_ids[anchor], positive["id"], positive["score"]
            results += [
                (*pair, candidate_ids[rescored[i]], scores[i]) for i in top_indices
            ]
    return _to_arrow_table(results, _NEGATIVE_COLUMNS)


def _search_block_pairs(
    anchors: DataFrame,
    candidates: DataFrame,
    group_keys: Sequence[str],
    search: Callable[[pa.Table, pa.Table], pa.Table],
    columns: Sequence[str],
) -> DataFrame:
    """Apply `search` to every (anchor block, candidate block) pair with matching `group_keys`."""

    def replicate(df: DataFrame, block_col: str) -> DataFrame:
        # Both sides derive from one table, so re-alias the columns to avoid self-join ambiguity.
        aliased_df = df.toDF(*df.columns)
        return aliased_df.withColumn(
            block_col, F.expr(f"explode(sequence(0, {block_col}s - 1))")
        )

    cogroup_keys = [*group_keys, "anchor_block", "candidate_block"]
    bucketed_candidates = candidates.withColumn(
        "candidate_block", _hash_bucket("candidate_blocks")
    )
    # Block pairs are compute-heavy for their size, so Spark must not coalesce the partitions.
    left, right = (
        df.repartition(get_parallelism(df), *cogroup_keys).groupBy(*cogroup_keys)
        for df in (
            replicate(anchors, "candidate_block"),
            replicate(bucketed_candidates, "anchor_block"),
        )
    )
    return left.cogroup(right).applyInArrow(
        search, ", ".join(f"{name} bigint" for name in columns)
    )


def _hash_bucket(num_buckets_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), num_buckets_col)


def _top_k_per_group(
    df: DataFrame, group_keys: Sequence[str], prefix: str, k: int
) -> DataFrame:
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc(f"{prefix}_score"), f"{prefix}_id"
    )
    return df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _to_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Zero-pad each table's vectors to a common width. Use float64 for speed if exact, else int64."""
    vector_arrays = [table["vector"].combine_chunks() for table in tables]
    sizes = np.concatenate([list_sizes(vectors) for vectors in vector_arrays])
    matrix = np.zeros((len(sizes), sizes.max(initial=0)))
    value_mask = np.arange(matrix.shape[1]) < sizes[:, None]
    matrix[value_mask] = np.concatenate(
        [vectors.flatten().to_numpy() for vectors in vector_arrays]
    )
    if np.einsum("ij,ij->i", matrix, matrix).max(initial=0) >= 1 << 52:
        matrix = matrix.astype(np.int64)
    return np.split(
        matrix,
        np.cumsum([len(vectors) for vectors in vector_arrays[:-1]], dtype=np.int64),
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, breaking ties by the lower index."""
    indices = np.arange(len(scores))
    if len(scores) > k:
        indices = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]


def _to_arrow_table(rows: Sequence[tuple], columns: Sequence[str]) -> pa.Table:
    return pa.table(
        [*np.array(rows, np.int64).reshape(-1, len(columns)).T], names=columns
    )
