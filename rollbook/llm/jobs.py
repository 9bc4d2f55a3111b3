"""Jobs that run the text operators over a corpus directory with production settings.

The directory holds `documents` (doc_id, text, source), `labels` (doc_id, quality), `pages`
(page_id, url, html), `conversations` (conv_id, turn, role, text) and `embeddings` (vec_id,
embedding, label), each as `<table>.parquet`.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.additive_model import AdditiveModel
from rollbook.llm.batches import apply_arrow_udf
from rollbook.llm.bpe import decode, encode, load_vocabulary
from rollbook.llm.chat import format_conversations
from rollbook.llm.classifier import KEEP_THRESHOLD, quality_score, train_classifier
from rollbook.llm.columns import in_fold
from rollbook.llm.conversation_repair import repair_conversations
from rollbook.llm.hard_negatives import mine_hard_negatives
from rollbook.llm.html_text import extract_main_text
from rollbook.llm.language_model import score_texts, train_language_model
from rollbook.llm.mixing import Mix, plan_mix
from rollbook.llm.rules import (
    BASE_POLICY,
    ablate_rules,
    apply_policy,
    build_quality_metrics,
)
from rollbook.llm.simhash import find_near_duplicate_groups
from rollbook.llm.sketches import distinct_shingles, sketch
from rollbook.llm.substring_dedup import remove_duplicate_substrings
from rollbook.storage.scratch import materialize


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{table}.parquet")


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus, with 20% `held_out`."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(1, 5)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, corpus_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Materialize the quality metrics and add the results of the base and current policies."""
    metrics = materialize(
        build_quality_metrics(read_table(spark, corpus_dir, "documents")), "rule-ledger"
    )
    evaluated = apply_policy(metrics).withColumn(
        "base_failed", ~BASE_POLICY.keeps(F.col("failures"))
    )
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_columns = ["doc_id", *base_columns, "base_failed", "kept"]
    return evaluated.select(
        *leading_columns,
        *(name for name in evaluated.columns if name not in leading_columns),
    )


def rule_ablation(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the documents each rule rejects, and those rejected by that rule alone."""
    return ablate_rules(rule_verdicts(spark, corpus_dir))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document with the quality classifier, with 25% of the labels `held_out`."""
    score = quality_score("text", train_corpus_classifier(spark, corpus_dir))
    return (
        read_table(spark, corpus_dir, "documents")
        .select("doc_id", _label_is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= KEEP_THRESHOLD).cast("int"))
    )


def token_digests(
    spark: SparkSession, corpus_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Compute checksums of each document's token ids and decoded text, to audit tokenization."""
    vocabulary = load_vocabulary(tokenizer)
    docs = read_table(spark, corpus_dir, "documents")
    return docs.select("doc_id", encode("text", vocabulary).alias("ids")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        apply_arrow_udf(_ids_sha256, "string", "ids").alias("ids_sha256"),
        F.sha2(decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words the standard mix samples per document, with its source's target."""
    return plan_standard_mix(read_table(spark, corpus_dir, "documents")).account()


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, corpus_dir, "pages"))


def document_sketches(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's bottom-k sketch and estimated number of distinct shingles."""
    docs = read_table(spark, corpus_dir, "documents")
    sketches = docs.select("doc_id", sketch("text").alias("sketch"))
    return sketches.withColumn("distinct_shingles", distinct_shingles("sketch"))


def chat_records(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Format each conversation as a training record with its loss spans."""
    return format_conversations(read_table(spark, corpus_dir, "conversations"))


def repeat_removal(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes, returning per-document stats and a checksum."""
    return remove_duplicate_substrings(
        read_table(spark, corpus_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repaired_conversations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each conversation's defects and repair it so that its turns alternate."""
    return repair_conversations(read_table(spark, corpus_dir, "conversations"))


def training_triples(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Mine hard negatives for the top positives of every embedding whose id is divisible by 50."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)


JOBS = (
    page_texts,
    rule_verdicts,
    rule_ablation,
    quality_scores,
    language_model_scores,
    simhash_groups,
    repeat_removal,
    document_sketches,
    source_mix,
    repaired_conversations,
    chat_records,
    token_digests,
    training_triples,
)


def train_corpus_classifier(spark: SparkSession, corpus_dir: str) -> AdditiveModel:
    """Train the corpus quality classifier on the labels that are not held out."""
    labels = read_table(spark, corpus_dir, "labels").filter(~_label_is_held_out())
    return train_classifier(read_table(spark, corpus_dir, "documents"), labels)


def plan_standard_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 1.5 times the word count of `docs`, with at most two epochs per source."""
    return plan_mix(docs, weights=(3, 1, 2), budget_share=1.5, max_epochs=2)


def _label_is_held_out() -> Column:
    return in_fold(2, 4)


def _ids_sha256(lists: pa.Array) -> pa.Array:
    packed = (ids.values.to_numpy().astype("<u4") for ids in lists)
    return pa.array([hashlib.sha256(ids).hexdigest() for ids in packed], pa.string())
