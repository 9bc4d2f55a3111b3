"""Document quality classifier based on an additive model over text features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.additive_model import AdditiveModel, fit_additive_model
from rollbook.llm.batches import apply_arrow_udf
from rollbook.llm.text_features import FEATURE_NAMES, extract_text_features

KEEP_THRESHOLD = 0.7


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    cycles: int = 40,
    pairs: int = 6,
) -> AdditiveModel:
    """Train a model to predict `quality` (0 or 1) from `text`, joining the inputs on `doc_id`.

    At most `max_examples` labelled ids are sampled by hash. This bounds the data that is broadcast
    and collected, and no text is shuffled. Labels that are null, have a null id, match no document
    or conflict with each other are ignored. Examples are deduplicated by id, and texts are never
    truncated. Other columns in either table are ignored, even if their names collide. With no
    training examples, every score is 0.5.
    """
    sampled_labels = F.broadcast(_sample_labels(labels, max_examples))
    features = apply_arrow_udf(_feature_lists, "array<float>", "text")
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("doc_id", "quality", features.alias("features"))
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    flat_features = examples["features"].combine_chunks().flatten().to_numpy()
    targets = examples["quality"].to_numpy()
    return fit_additive_model(
        flat_features.reshape(-1, len(FEATURE_NAMES)), targets, cycles, pairs
    )


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Return the probability that the full `text` is high quality. Null is scored as empty text."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return apply_arrow_udf(score_batch, "double", text)


def filter_by_classifier(
    docs: DataFrame, model: AdditiveModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` whose `text` scores at least `threshold`, keeping all columns."""
    return docs.filter(quality_score("text", model) >= threshold)


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Return the `sample_size` unambiguous labels with the lowest hash, prefiltering to limit the sort."""
    valid_df = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
    )
    hash_fraction = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates_df = valid_df.filter(
        hash_fraction * valid_df.count() <= 1.1 * sample_size + 100
    )
    return candidates_df.orderBy(hash_fraction, "doc_id").limit(sample_size)


def _feature_lists(texts: pa.Array) -> pa.Array:
    offsets = np.arange(len(texts) + 1) * len(FEATURE_NAMES)
    return pa.ListArray.from_arrays(offsets, extract_text_features(texts).ravel())
