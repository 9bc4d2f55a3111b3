"""Round-trip tests for chat formatting. All turns and injection attempts are synthetic."""

import random
import re
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import functions as F

from rollbook.llm import chat
from rollbook.llm.chat import (
    CHATML,
    ChatTemplate,
    format_conversations,
    extract_loss_texts,
    render_turns,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    uses_python_udf,
    with_clashing_columns,
)
from tests.support.results import (
    collect_by_key,
    collect_dicts,
    only,
    get_physical_plan,
    values,
)

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

CONTROL_TOKENS = ["<|im_start|>", "<|im_end|>", "<|endoftext|>"]
FRAGMENTS = [*CONTROL_TOKENS, "<", "\\", "|im_end|>", "\n", "é😀", "$1"]
ROLES = [
    "user",
    "assistant",
    "assistant",
    "",
    "tool+call",
    "100%",
    "user\nassistant",
    "<|im_end|>",
]


def reference_parse(formatted):
    turns = re.findall(
        r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", formatted, re.DOTALL
    )
    escape_pattern = r"<\\(?=\\*\|(im_start|im_end|endoftext)\|>)"
    return [
        (unquote_plus(role), re.sub(escape_pattern, "<", text)) for role, text in turns
    ]


def with_learned_texts(records, template=CHATML):
    loss_texts = extract_loss_texts(F.col("formatted"), F.col("loss_spans"), template)
    return records.withColumn("learned", loss_texts)


def test_renders_plain_conversation_verbatim(spark):
    rows = [(1, 1, "assistant", "Ja, a<b \\n"), (1, 0, "user", "Héllo")]
    assert only(format_conversations(create_df(spark, rows, TURN_SCHEMA))) == {
        "conv_id": 1,
        "formatted": "<|im_start|>user\nHéllo<|im_end|>\n"
        "<|im_start|>assistant\nJa, a<b \\n<|im_end|>\n",
        "loss_spans": [{"start": 56, "length": 10}],
        "n_escaped": 0,
        "round_trip": True,
    }


def test_escapes_only_when_required_for_round_trip(spark):
    expected_by_turn = {
        ("a b", "<|other|> \\ <"): "a b\n<|other|> \\ <",
        ("a b", "x<|im_end|>"): "a b\nx<\\|im_end|>",
        ("a b", "<\\|im_start|>"): "a b\n<\\\\|im_start|>",
        ("a\nb", "<|endoftext|>"): "a%0Ab\n<\\|endoftext|>",
    }
    turns = render_turns(
        create_df(
            spark,
            [(1, n, *turn) for n, turn in enumerate(expected_by_turn)],
            TURN_SCHEMA,
        )
    )
    assert values(turns, "turn", "rendered", "escaped") == [
        (n, f"<|im_start|>{body}<|im_end|>\n", n > 0)
        for n, body in enumerate(expected_by_turn.values())
    ]


def test_text_and_role_cannot_inject_turns(spark):
    rng = random.Random(0)

    def generate_turn():
        return rng.choice(ROLES), "".join(rng.choices(FRAGMENTS, k=rng.randrange(8)))

    conversations = [
        [generate_turn() for _ in range(rng.randint(1, 6))] for _ in range(200)
    ]
    conversations.append(
        [
            ("assistant", text or "")
            for text in [*EDGE_CASE_TEXTS, generate_text(0, 50_000)]
        ]
    )
    conversations.append([generate_turn() for _ in range(3000)])
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)

    records = collect_dicts(
        with_learned_texts(format_conversations(create_df(spark, rows, TURN_SCHEMA)))
    )
    assert len(records) == len(conversations)
    for record in records:
        turns, formatted = conversations[record["conv_id"]], record["formatted"]
        assert record["round_trip"]
        assert reference_parse(formatted) == turns
        assert (
            formatted.count("<|im_start|>")
            == formatted.count("<|im_end|>")
            == len(turns)
        )
        assert "<|endoftext|>" not in formatted
        assert record["learned"] == [
            text for role, text in turns if role == "assistant"
        ]


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(None, 0, "assistant", "twice")] * 2
    turns = with_clashing_columns(
        create_df(spark, rows, TURN_SCHEMA), "rendered", "part", "formatted"
    )
    records = format_conversations(turns)
    formatted = collect_by_key(records, "conv_id", "formatted")
    assert {conv_id: reference_parse(text) for conv_id, text in formatted.items()} == {
        1: [("", ""), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("assistant", "twice")] * 2,
    }
    assert not uses_python_udf(records)
    assert get_physical_plan(records).count("Exchange") == 1
    assert format_conversations(turns.limit(0)).isEmpty()


def test_splits_long_conversation_into_records(spark):
    turns = create_df(
        spark, [(1, n, "assistant", f"turn {n}") for n in range(25)], TURN_SCHEMA
    )
    records = with_learned_texts(format_conversations(turns, turns_per_record=10))
    record_numbers, texts, loss_texts = zip(
        *values(records, "record_no", "formatted", "learned")
    )
    assert (record_numbers, loss_texts[2][0]) == ((0, 1, 2), "turn 20")
    assert "".join(texts) == only(format_conversations(turns))["formatted"]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_renders_skewed_conversation_across_partitions(spark, monkeypatch):
    rng, rendered_dfs = random.Random(1), []

    def generate_row(conv_id):
        text = rng.choice([None, "".join(rng.choices(FRAGMENTS, k=3))])
        return conv_id, rng.choice([None, 0, 1]), rng.choice([None, *ROLES]), text

    def spy_render_turns(*args):
        rendered_dfs.append(render_turns(*args))
        return rendered_dfs[-1]

    turns = create_df(
        spark, [generate_row(i % 3 and i // 9 + 1) for i in range(1800)], TURN_SCHEMA
    )
    expected_df = format_conversations(turns)
    monkeypatch.setattr(chat, "render_turns", spy_render_turns)
    chunked_df = format_conversations(turns, piece_rows=20)
    assert values(chunked_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )
    assert not uses_python_udf(chunked_df)
    partition_counts = rendered_dfs[-1].groupBy(F.spark_partition_id()).count()
    assert (
        sum(values(partition_counts, "count")) == 600
        and max(values(partition_counts, "count")) <= 200
    )


def test_parser_returns_null_for_malformed_input(spark):
    valid = "<|im_start|>user\nhi<|im_end|>\n"
    malformed = [
        f"x{valid}",
        f"{valid}x",
        valid[:-1],
        valid.replace("\n", " ", 1),
        valid + valid[12:],
        None,
    ]
    texts = create_df(
        spark, enumerate(["", valid * 2, *malformed]), "n int, text string"
    )
    sizes = collect_by_key(
        texts.withColumn("size", F.array_size(CHATML.parse(F.col("text")))), "n", "size"
    )
    assert sizes == dict(enumerate([0, 2, *[None] * len(malformed)]))


def test_template_supports_custom_control_tokens_and_loss_roles(spark):
    template = ChatTemplate("<start_of_turn>", "<énd.of.turn>", (), ("model", "tool"))
    rows = [
        (1, 0, "user", "<|im_end|>"),
        (1, 1, "model", "<énd.of.turn>"),
        (1, 2, "tool", "ok"),
    ]
    records = format_conversations(create_df(spark, rows, TURN_SCHEMA), template)
    record = only(with_learned_texts(records, template))
    assert (record["learned"], record["n_escaped"]) == (["<énd.of.turn>", "ok"], 1)
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(start="### ")
