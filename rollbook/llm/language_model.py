"""Train a hashed maximum-entropy language model on the corpus and score texts with it.

A token's probability is the product of the probabilities of its output (see `vocabulary`) and of
each branch from there to its leaf (see `word_tree`), conditioned on the preceding words (see
`maxent`). Rare tokens that hash to the same leaf share its probability in proportion to their
smoothed counts.

Training is synchronous. Documents are hash-partitioned across a few passes; each pass sums the
tasks' sparse gradients in a shuffle and applies one weight update, so the model is independent of
the number of tasks. Tasks hold only the frequent tokens in memory. All other counts stay in a table
that is joined during scoring, so counts are exact for any vocabulary size and a frequent token is
never a join key.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.batches import (
    apply_arrow_udf,
    sizes_to_offsets,
    sizes_to_parent_indices,
    hash_texts,
)
from rollbook.llm.maxent import (
    TreePathFn,
    Gradient,
    MaxEnt,
    hash_context_features,
    compute_weight_delta,
)
from rollbook.llm.vocabulary import (
    SMOOTHING,
    TokenizedBatch,
    Vocabulary,
    build_vocabulary,
    count_tokens,
    tokenize,
)
from rollbook.llm.word_tree import WordTree, build_word_tree
from rollbook.operators.joins import lookup_join
from rollbook.operators.sizing import cores
from rollbook.session import eager_shuffle_cleanup
from rollbook.storage.scratch import materialize

# Number of row blocks that gradients are split into for the shuffle.
_NUM_BLOCKS = 256
# Even a small task updates, and so shuffles, most rows, so tasks are coalesced up to this size.
_TOKENS_PER_TASK = 1 << 22
_GRADIENT_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "touched": pa.binary(),
        "observed": pa.binary(),
        "expected": pa.binary(),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` has `distinct_tokens` rows whose counts sum to `train_tokens`."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    vocabulary: Vocabulary
    tree: WordTree
    maxent: MaxEnt


def train_language_model(
    docs: DataFrame,
    classes: int = 16,
    hash_bits: int = 18,
    passes: int = 4,
    max_frequent: int = 1 << 18,
) -> LanguageModel:
    """Train on the `text` column of `docs`, using each document in exactly one of the `passes`.

    `classes` must be even and is also the number of members per class. The model has
    2 ** `hash_bits` (at least 2 ** 10) weight rows. Tasks hold at most `max_frequent` tokens. A null
    text is treated as empty, i.e. just an end token, and duplicate rows are each counted. With empty
    input, all tokens are unseen.
    """
    counts = count_tokens(docs)
    train_tokens, distinct_tokens = counts.agg(F.sum("count"), F.count("*")).first()
    vocabulary = build_vocabulary(counts, classes * classes, max_frequent)
    maxent = MaxEnt.untrained(vocabulary.masses.reshape(classes, classes), hash_bits)
    tree = build_word_tree(vocabulary, classes)
    num_partitions = max(
        cores(docs), (train_tokens or 0) // (max(passes, 1) * _TOKENS_PER_TASK)
    )
    for pass_index in range(passes):
        pass_texts = docs.select("text").where(
            F.pmod(F.xxhash64("text"), F.lit(passes)) == pass_index
        )
        gradients = _compute_gradients(
            pass_texts.coalesce(num_partitions), vocabulary, tree, maxent
        )
        with eager_shuffle_cleanup(docs.sparkSession):
            maxent = maxent.moved(
                _compute_weight_update(gradients, maxent.weights.shape, pass_index + 1)
            )
    return LanguageModel(
        counts, train_tokens or 0, distinct_tokens, vocabulary, tree, maxent
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every row of `docs`, including rows with a null or duplicate `doc_id`.

    `n_tokens` counts the words plus the end token, and `n_known` those seen in training. `score` is
    the log10 probability of the whole `text` under the model, and `base_score` under a smoothed
    unigram baseline. A null text is scored as empty. Other columns are ignored, and empty input
    yields empty output.
    """
    row_id = F.monotonically_increasing_id().alias("row_no")
    sums = _sums_without_rare_counts(model.vocabulary, model.tree, model.maxent).alias(
        "sums"
    )
    partial_scores = materialize(
        docs.select("doc_id", sums).select("doc_id", row_id, "sums.*"), "partial-scores"
    )
    rare_tokens = partial_scores.select("row_no", F.inline("rare"))
    count = F.try_element_at("counts", "token")
    prob_in_leaf = (F.zeroifnull(count) + SMOOTHING) / F.col("mass")
    corrections = (
        lookup_join(
            rare_tokens,
            _aggregate_rare_leaves(model.counts, model.vocabulary, model.tree),
            ["leaf"],
        )
        .groupBy("row_no")
        .agg(
            F.count(count).alias("rare_known"),
            F.sum(F.log10(count / SMOOTHING + 1)).alias("rare_gain"),
            F.sum(F.log10(prob_in_leaf)).alias("log_shares"),
        )
    )
    log_counts = F.col("log_counts") + F.zeroifnull("rare_gain")
    total_mass = model.train_tokens + SMOOTHING * (model.distinct_tokens + 1)
    score = F.col("log_leaves") + F.zeroifnull("log_shares")
    return partial_scores.join(corrections, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.zeroifnull("rare_known")).alias("n_known"),
        (log_counts - F.col("n_tokens") * math.log10(total_mass)).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _aggregate_rare_leaves(
    counts: DataFrame, vocabulary: Vocabulary, tree: WordTree
) -> DataFrame:
    """Aggregate rare token `counts` by `leaf`. The smoothed `mass` includes one unseen token."""

    def assign_leaves(tokens: pa.Array) -> pa.Array:
        hashes = hash_texts(tokens)
        ranks = vocabulary.ranks(tokens, hashes)
        return pa.array(tree.leaves(ranks, vocabulary.outputs(tokens, ranks), hashes))

    leaf_counts = counts.groupBy(
        apply_arrow_udf(assign_leaves, "bigint", "token").alias("leaf")
    ).agg(
        F.map_from_entries(F.collect_list(F.struct("token", "count"))).alias("counts"),
        (F.sum(F.col("count") + SMOOTHING) + SMOOTHING).alias("mass"),
    )
    return materialize(leaf_counts, "token-cells").where(
        F.col("leaf") >= len(vocabulary.frequent)
    )


def _build_examples(
    tokens: TokenizedBatch, vocabulary: Vocabulary, tree: WordTree
) -> tuple[np.ndarray, np.ndarray, np.ndarray, TreePathFn]:
    """Return the features, output and leaf of each token in a batch, and the tree path function."""
    hashes = hash_texts(tokens.distinct)
    ranks = vocabulary.ranks(tokens.distinct, hashes)
    outputs_by_code = vocabulary.outputs(tokens.distinct, ranks)
    outputs = outputs_by_code[tokens.codes]
    leaves = tree.leaves(ranks, outputs_by_code, hashes)[tokens.codes]
    positions = np.arange(len(tokens.codes)) - np.repeat(
        sizes_to_offsets(tokens.sizes)[:-1], tokens.sizes
    )
    features = hash_context_features(hashes[tokens.codes], positions)
    return (
        features,
        outputs,
        leaves,
        lambda indices: tree.choices(outputs[indices], leaves[indices]),
    )


def _compute_gradients(
    texts: DataFrame, vocabulary: Vocabulary, tree: WordTree, model: MaxEnt
) -> DataFrame:
    """Compute a sparse `Gradient` per task and `block`: a `touched` row mask and those rows."""

    def accumulate_gradient(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gradient = Gradient(model)
        for batch in batches:
            features, outputs, _, path_fn = _build_examples(
                tokenize(batch["text"]), vocabulary, tree
            )
            gradient.add(features, outputs, path_fn)
        blocked_shape = (_NUM_BLOCKS, -1, len(model.prior))
        blocks = zip(
            gradient.observed.reshape(blocked_shape),
            gradient.expected.reshape(blocked_shape),
        )
        for block, (observed, expected) in enumerate(blocks):
            if (touched := observed.any(axis=1)).any():
                compressed = (
                    [_compress_counts(counts[touched])]
                    for counts in (observed, expected)
                )
                yield pa.record_batch(
                    [[block], [touched.tobytes()], *compressed], _GRADIENT_SCHEMA
                )

    return texts.mapInArrow(accumulate_gradient, from_arrow_schema(_GRADIENT_SCHEMA))


def _compute_weight_update(
    gradients: DataFrame, shape: tuple[int, ...], step_no: int
) -> np.ndarray:
    """Sum the per-task `gradients` and return the resulting delta for all weights."""
    delta = np.zeros(shape, np.int16).reshape(_NUM_BLOCKS, -1, shape[-1])
    block_shape = delta.shape[1:]

    def reduce_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros((2, *block_shape), np.uint64))
        for record in (record for batch in batches for record in batch.to_pylist()):
            rows = np.flatnonzero(np.frombuffer(record["touched"], bool))
            for total, name in zip(sums[record["block"]], ("observed", "expected")):
                total[rows] += _decompress_counts(record[name], (len(rows), shape[-1]))
        for block, totals in sums.items():
            block_delta = compute_weight_delta(*totals, step_no)
            yield pa.record_batch({"block": [block], "change": [block_delta.tobytes()]})

    block_deltas = gradients.repartition("block").mapInArrow(
        reduce_gradients, "block bigint, change binary"
    )
    for block, delta_bytes in block_deltas.collect():
        delta[block] = np.frombuffer(delta_bytes, np.int16).reshape(block_shape)
    return delta.reshape(shape)


def _compress_counts(counts: np.ndarray) -> bytes:
    """Compress `counts` as byte planes, least significant first, dropping all-zero high planes.

    Compression happens here because the shuffle codec gains little on small, irregular numbers.
    """
    width = -(-int(counts.max()).bit_length() // 8)
    planes = counts.view(np.uint8).reshape(counts.size, -1)[:, :width].T.tobytes()
    return bytes([width]) + pa.compress(planes, "zstd", asbytes=True)


def _decompress_counts(data: bytes, shape: tuple[int, int]) -> np.ndarray:
    decompressed = pa.decompress(data[1:], data[0] * math.prod(shape), "zstd")
    planes = np.frombuffer(decompressed, np.uint8).reshape(-1, *shape)
    return sum(
        plane.astype(np.uint64) << 8 * byte_index
        for byte_index, plane in enumerate(planes)
    )


def _sums_without_rare_counts(
    vocabulary: Vocabulary, tree: WordTree, maxent: MaxEnt
) -> Column:
    """Compute partial sums for each `text`, treating rare tokens as unseen.

    `rare` lists those tokens, and `log_leaves` is the log probability of all the tokens' leaves.
    """
    log_counts = np.log10(np.r_[vocabulary.counts, 0] + SMOOTHING)

    def score_batch(texts: pa.Array) -> pa.Array:
        tokens = tokenize(texts)
        features, outputs, leaves, path_fn = _build_examples(tokens, vocabulary, tree)
        leaf_log_probs = maxent.log10_probabilities(features, outputs, path_fn)
        ranks = np.minimum(leaves, len(vocabulary.frequent))
        text_indices = sizes_to_parent_indices(tokens.sizes)
        is_rare = ranks == len(vocabulary.frequent)
        n_rare = np.bincount(text_indices[is_rare], minlength=len(texts))
        rare_tokens = tokens.distinct.take(tokens.codes[is_rare])
        rare_entries = pa.StructArray.from_arrays(
            [rare_tokens, leaves[is_rare]], ["token", "leaf"]
        )
        sums = {
            "n_tokens": tokens.sizes,
            "n_frequent": tokens.sizes - n_rare,
            "log_counts": np.bincount(text_indices, log_counts[ranks]),
            "log_leaves": np.bincount(text_indices, leaf_log_probs),
            "rare": pa.ListArray.from_arrays(sizes_to_offsets(n_rare), rare_entries),
        }
        return pa.record_batch(sums).to_struct_array()

    fields = "n_tokens bigint, n_frequent bigint, log_counts double, log_leaves double"
    return apply_arrow_udf(
        score_batch,
        f"{fields}, rare array<struct<token: string, leaf: bigint>>",
        "text",
    )
