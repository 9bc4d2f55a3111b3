"""Tests for language model token counts, probability normalization and held-out likelihood."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from rollbook.llm import language_model
from rollbook.llm.jobs import language_model_scores, read_table
from rollbook.llm.language_model import score_texts, train_language_model
from rollbook.llm.maxent import (
    FEATURE_OFFSETS,
    Gradient,
    MaxEnt,
    hash_context_features,
    compute_weight_delta,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    split_lowercase_words,
    generate_text,
    with_clashing_columns,
)
from tests.support.results import collect_by_key, collect_dicts, only, values


def reference_tokenize(text):
    return [*split_lowercase_words(text), None]


def reference_unigram_stats(text, counts):
    """Return the expected (n_tokens, n_known, base_score) under a smoothed unigram model."""
    tokens = reference_tokenize(text)
    mass = counts.total() + 0.5 * (len(counts) + 1)
    score = sum(math.log10((counts[token] + 0.5) / mass) for token in tokens)
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(score, abs=1e-6),
    )


def agreeing_sentences(seed, agree=True):
    """Generate "subject filler verb" clauses; if `agree` is true, the subject determines the verb."""
    rng = random.Random(seed)
    subjects = [rng.randrange(6) for _ in range(40)]
    verbs = subjects if agree else subjects[::-1]
    return " ".join(f"s{s} f{rng.randrange(30)} v{v}" for s, v in zip(subjects, verbs))


@pytest.mark.parametrize("max_frequent", [0, 20, 1 << 18])
@pytest.mark.usefixtures("as_on_a_cluster", "small_batches")
def test_counts_are_exact_for_any_frequent_token_limit(spark, max_frequent):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 80) for seed in range(20)),
        "x" * 5000,
        "one",
        "one",
    ]
    eval_texts = [*train_texts, "unseen words only", generate_text(99, 30_000)]
    docs_df = documents(spark, train_texts)
    model = train_language_model(docs_df, hash_bits=12, max_frequent=max_frequent)
    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )

    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert len(model.vocabulary.frequent) <= max_frequent
    scores_df = score_texts(documents(spark, eval_texts), model)
    assert values(scores_df, "doc_id", "n_tokens", "n_known", "base_score") == [
        (doc_id, *reference_unigram_stats(text, counts))
        for doc_id, text in enumerate(eval_texts)
    ]
    assert all(-math.inf < score < 0 for score in values(scores_df, "score"))

    # Within each output, the probabilities of the seen tokens plus one unseen token sum to 1.
    token_counts = model.counts.toArrow()
    vocabulary = model.vocabulary
    tokens = token_counts["token"].combine_chunks()
    outputs = vocabulary.outputs(tokens, vocabulary.ranks(tokens))
    masses = np.bincount(
        outputs, token_counts["count"].to_numpy() + 0.5, len(vocabulary.masses)
    )
    masses[vocabulary.own_outputs :] += 0.5
    assert masses.tolist() == vocabulary.masses.tolist()


def test_output_probabilities_sum_to_one_for_any_context():
    rng = np.random.default_rng(1)
    model = MaxEnt.untrained(rng.random((4, 4)) + 0.1, hash_bits=10)
    outputs = rng.integers(0, 16, 5000)
    features = hash_context_features(outputs, np.arange(len(outputs)))
    gradient = Gradient(model)
    gradient.add(features, outputs)
    model = model.moved(
        compute_weight_delta(gradient.observed, gradient.expected, step_no=1)
    )
    assert model.weights.any()
    for context in features.T[:5]:
        log_probs = model.log10_probabilities(
            np.tile(context[:, None], 16), np.arange(16)
        )
        assert (10**log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_context_features_do_not_cross_document_boundaries():
    positions = np.array([0, 1, 2, 0, 1, 2])
    features_a, features_b = (
        hash_context_features(np.array([n, n, n, 7, 8, 9]), positions) for n in (1, 2)
    )
    assert (features_a[:, 3:] == features_b[:, 3:]).all()
    assert (features_a[0, 1:3] != features_b[0, 1:3]).all()


def test_distributed_training_learns_skip_gram_dependency(spark):
    train_df = documents(spark, map(agreeing_sentences, range(400))).repartition(4)
    model = train_language_model(train_df)
    eval_df = documents(
        spark, [agreeing_sentences(1000), agreeing_sentences(1000, agree=False)]
    )
    scores_df = score_texts(eval_df, model)
    scores = collect_by_key(scores_df, "doc_id", "score")
    base = collect_by_key(scores_df, "doc_id", "base_score")
    assert base[0] == pytest.approx(base[1])
    assert scores[0] > scores[1] + 20
    assert scores[0] > base[0] + 50


@pytest.mark.parametrize("max_frequent", [0, 1 << 18])
def test_rare_word_predicts_another_with_the_same_suffix(spark, max_frequent):
    # Synthetic pairs of equally frequent words that share a suffix and rank below 1,100 other words.
    def make_pairs(shift):
        return [f"a{n}ing b{(n + shift) % 40}ing" for n in range(40)]

    frequent_text = " ".join(f"w{n}" for n in range(1100))
    train_df = documents(spark, make_pairs(0) * 50 + [frequent_text] * 60)
    model = train_language_model(train_df, max_frequent=max_frequent)
    scores_df = score_texts(documents(spark, make_pairs(0) + make_pairs(7)), model)
    matched, mismatched = np.reshape(
        [score for _, score in values(scores_df, "doc_id", "score")], (2, -1)
    )
    assert matched.mean() > mismatched.mean() + 0.5


def test_leaf_probabilities_sum_to_one_for_any_context(spark):
    docs_df = documents(spark, [generate_text(seed, 500) for seed in range(20)])
    model = train_language_model(docs_df, classes=4, hash_bits=12, max_frequent=300)
    vocabulary, tree = model.vocabulary, model.tree
    frequent_outputs = vocabulary.outputs(
        vocabulary.frequent, np.arange(len(vocabulary.frequent))
    )
    outputs = np.r_[
        frequent_outputs, np.repeat(np.arange(16), np.diff(tree.first_cells))
    ]
    assert len(outputs) >= model.distinct_tokens
    # An output dedicated to a single token contains no rare tokens.
    leaves = np.arange(len(outputs))
    leaves = leaves[
        (leaves < len(frequent_outputs)) | (outputs >= vocabulary.own_outputs)
    ]
    outputs = outputs[leaves]
    for context in hash_context_features(np.arange(3), np.arange(3)).T:
        log_probs = model.maxent.log10_probabilities(
            np.tile(context[:, None], len(leaves)),
            outputs,
            lambda batch: tree.choices(outputs[batch], leaves[batch]),
        )
        assert (10**log_probs).sum() == pytest.approx(1, abs=1e-5)


def reference_score(text, model, counts):
    """Compute the log10 probability of `text` one token and one weight at a time."""
    vocabulary = model.vocabulary
    tree = model.tree
    maxent = model.maxent
    width = len(maxent.prior)
    ranks = {t: n for n, t in enumerate(vocabulary.frequent.to_pylist())}
    bucket_offsets = tree.first_cells.tolist()
    golden_ratio = 0x9E3779B97F4A7C15

    def mix_hash(value):
        product = value * golden_ratio % 2**64
        return product ^ product >> 32

    def locate_token(token):
        """Return the token's output and its hash bucket within it (None unless the token is rare)."""
        if ranks.get(token, math.inf) < vocabulary.own_outputs:
            return ranks[token], None
        output = int(
            vocabulary.output_by_ending[int.from_bytes(f"  {token}".encode()[-2:])]
        )
        signed_hash = int.from_bytes(xxhash.xxh3_64_digest(token.encode()), signed=True)
        bucket = signed_hash % (bucket_offsets[output + 1] - bucket_offsets[output])
        return output, None if token in ranks else bucket

    def iter_decisions(token):
        output, bucket = locate_token(token)
        yield 0, maxent.prior.sum(axis=1), output // width
        yield 1 + output // width, maxent.prior[output // width], output % width
        position = tree.places[ranks.get(token, len(ranks) + output)]
        while position >= 0:
            node, branch = divmod(int(position), width)
            yield mix_hash(node + golden_ratio), np.exp(tree.log_priors[node]), branch
            position = tree.places[node - len(tree.log_priors)]
        num_buckets, span = bucket_offsets[output + 1] - bucket_offsets[output], 1
        while bucket is not None and span < num_buckets:
            start = bucket - bucket % (span * width)
            node = -((bucket_offsets[output] + start) * 64 + span.bit_length())
            subtree_sizes = [
                min(max(num_buckets - start - span * branch, 0), span)
                for branch in range(width)
            ]
            yield mix_hash(node + golden_ratio), subtree_sizes, (bucket - start) // span
            span *= width

    tokens = [token or "" for token in reference_tokenize(text)]
    log_prob = 0
    ids = [xxhash.xxh3_64_intdigest(token.encode()) + 1 for token in tokens]
    for pos, token in enumerate(tokens):
        features = list(range(1, len(FEATURE_OFFSETS) + 1))
        for i, offsets in enumerate(FEATURE_OFFSETS):
            for offset in offsets:
                features[i] = mix_hash(features[i]) + (
                    offset <= pos and ids[pos - offset]
                )
        for shift, priors, branch in iter_decisions(token):
            rows = [
                w[(mix_hash(f) + shift) % len(w)]
                for w, f in zip(maxent.weights, features)
            ]
            odds = [
                prior * math.exp(weight / 1024)
                for prior, weight in zip(priors, sum(rows))
            ]
            log_prob += math.log10(odds[branch] / sum(odds))
        if token not in ranks:
            bucket_counts = [
                n + 0.5
                for other, n in counts.items()
                if locate_token(other) == locate_token(token)
            ]
            log_prob += math.log10((counts[token] + 0.5) / (sum(bucket_counts) + 0.5))
    return log_prob


def test_scores_match_reference_for_any_task_count(spark, monkeypatch):
    train_texts = [generate_text(seed, 150) for seed in range(64)]
    eval_texts = [*EDGE_CASE_TEXTS, train_texts[0], generate_text(99, 100)]
    models = []
    for num_tasks in (1, 4, 32):
        monkeypatch.setattr(
            language_model, "cores", lambda _, num_tasks=num_tasks: num_tasks
        )
        docs_df = documents(spark, train_texts).repartition(num_tasks)
        models.append(
            train_language_model(docs_df, 4, hash_bits=12, passes=2, max_frequent=300)
        )
    assert models[0].maxent.weights.any()
    assert all(
        (model.maxent.weights == models[0].maxent.weights).all() for model in models
    )

    counts = Counter(
        token or "" for text in train_texts for token in reference_tokenize(text)
    )
    assert values(
        score_texts(documents(spark, eval_texts), models[2]), "doc_id", "score"
    ) == [
        (doc_id, pytest.approx(reference_score(text, models[0], counts), abs=1e-3))
        for doc_id, text in enumerate(eval_texts)
    ]


def test_gradient_step_matches_hand_computed_example():
    gradient = Gradient(MaxEnt.untrained(np.ones((2, 2)), hash_bits=10))
    gradient.add(np.zeros((len(FEATURE_OFFSETS), 4), np.int64), np.array([0, 0, 0, 0]))
    delta = compute_weight_delta(gradient.observed, gradient.expected, step_no=1)
    # The observed branch counts are 4 and 0; the expected count is 2 for each.
    expected_delta = [round(1024 * 0.5 * 2 / (3 + 5)), round(1024 * 0.5 * -2 / (1 + 5))]
    assert delta[:, :2].tolist() == [[expected_delta, expected_delta]] * len(
        FEATURE_OFFSETS
    )
    assert not delta[:, 2:].any()


def test_null_ids_and_duplicate_rows_are_each_scored(spark):
    rows = [(None, "a b", None), (1, "a b", None), (1, "a b", None), (1, "rare", None)]
    docs_df = with_clashing_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "score", "row_no", "sums", "token"
    )
    scores_df = score_texts(
        docs_df, train_language_model(docs_df, hash_bits=10, max_frequent=1)
    )
    assert values(scores_df, "doc_id", "n_known") == [(None, 3), (1, 2), (1, 3), (1, 3)]


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_language_model(documents(spark, []), hash_bits=10)
    assert score_texts(documents(spark, []), model).isEmpty()
    row = only(score_texts(documents(spark, ["a b"]), model))
    assert (row["n_known"], row["base_score"]) == (0, pytest.approx(0))
    assert row["perplexity"] == pytest.approx(256, rel=1e-4)


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    texts = collect_by_key(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for n in texts.keys() - held_out_ids
        for token in reference_tokenize(texts[n])
    )
    rows = collect_dicts(language_model_scores(spark, sample_dir))
    for row in rows:
        assert (row["held_out"], row["train_tokens"]) == (
            row["doc_id"] in held_out_ids,
            counts.total(),
        )
        stats = row["n_tokens"], row["n_known"], row["base_score"]
        assert stats == reference_unigram_stats(texts[row["doc_id"]], counts)
    held_out_rows = [row for row in rows if row["held_out"]]
    gains = [
        (row["score"] - row["base_score"]) / row["n_tokens"] for row in held_out_rows
    ]
    assert np.mean(gains) > 0.1
