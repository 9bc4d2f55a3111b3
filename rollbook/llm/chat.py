r"""Render conversations with a chat template so that they parse back to the same turns.

    conversation = turn*
    turn         = START role "\n" text END "\n"

A control token inside a text could inject or hide a turn. Each turn is therefore rendered, parsed
and compared with its source, and is escaped only if the round trip fails: first its text, then its
role as well. Text is escaped by inserting a backslash after the first character of each control
token; a sequence that already has backslashes there gets one more. Roles are percent-encoded.
Everything runs in the JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.columns import bind_once, coalesce_empty_string, with_struct_fields
from rollbook.llm.pieces import split_long_groups

_TURN_FIELDS = ("role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, other `reserved` tokens, and the roles included in the training loss."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        # This format ensures control tokens cannot overlap or be completed by adjacent text.
        for control in self._controls:
            if not re.fullmatch(r"<[^<>\\\n]+>", control):
                raise ValueError(
                    f"a control string must look like <name>, unlike {control!r}"
                )

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn. `role` and `text` must already be escaped where necessary."""
        return F.concat(
            F.lit(self.start), role, F.lit("\n"), text, F.lit(f"{self.end}\n")
        )

    def parse(self, formatted: Column) -> Column:
        """Return the unescaped (role, text) of every turn, or null if the input is malformed."""
        segments = F.split(formatted, re.escape(self.start))

        def parse_segments(parts: Column) -> Column:
            parsed = F.transform(F.slice(parts, 2, F.size(parts)), self._parse_turn)
            return F.when(parts[0] == "", parsed)

        return bind_once(
            bind_once(segments, parse_segments),
            lambda turns: F.when(F.forall(turns, F.isnotnull), turns),
        )

    def escape(self, text: Column) -> Column:
        """`text` without any control string."""
        return F.regexp_replace(text, rf"<(?=\\*{self._control_tail})", r"<\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`."""
        return F.regexp_replace(text, rf"<\\(?=\\*{self._control_tail})", "<")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.end, *self.reserved

    @property
    def _control_tail(self) -> str:
        return f"(?:{'|'.join(re.escape(control[1:]) for control in self._controls)})"

    def _parse_turn(self, piece: Column) -> Column:
        """Parse the segment following a start token into a turn, or null if it is malformed."""
        suffix = f"{self.end}\n"

        def parse_content(content: Column) -> Column:
            header = F.substring_index(content, "\n", 1)
            role = F.try_url_decode(header)
            text = self.unescape(F.substr(content, F.length(header) + 2))
            is_valid = content.contains("\n") & role.isNotNull()
            for control in self._controls:
                is_valid &= ~content.contains(control)
            return F.when(is_valid, _turn_struct(role, text))

        content = F.left(piece, F.length(piece) - len(suffix))
        return F.when(piece.endswith(suffix), bind_once(content, parse_content))


CHATML = ChatTemplate()


def render_turns(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Render each row's `role` and `text` with the minimal escaping that survives a round trip.

    Adds `rendered`, `text_bytes` (the byte length of the text as rendered) and `escaped` (whether
    any escaping was needed), overwriting existing columns with those names. A null role or text
    becomes an empty string.
    """
    filled_df = turns.withColumns(
        {name: coalesce_empty_string(name) for name in _TURN_FIELDS}
    )
    role, text = map(F.col, _TURN_FIELDS)

    def try_render(candidate: Column) -> Column:
        rendered = template.render(candidate["role"], candidate["text"])
        result = F.struct(
            rendered.alias("rendered"),
            F.octet_length(candidate["text"]).alias("text_bytes"),
            (candidate != _turn_struct(role, text)).alias("escaped"),
        )
        return F.when(
            template.parse(rendered) == F.array(_turn_struct(role, text)), result
        )

    candidates = (
        _turn_struct(role, text),
        _turn_struct(role, template.escape(text)),
        _turn_struct(F.url_encode(role), template.escape(text)),
    )
    return with_struct_fields(
        filled_df,
        F.coalesce(*(bind_once(candidate, try_render) for candidate in candidates)),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_record: int | None = None,
    piece_rows: int = 1024,
) -> DataFrame:
    """Build one training record per `conv_id`. Rows with a null id form a single conversation.

    `formatted` concatenates the rows ordered by `turn` (nulls last), then by role and text.
    Duplicate rows are kept. `loss_spans` holds the zero-based (start, length), in UTF-8 bytes, of
    each text included in the loss. `round_trip` indicates whether the record parses back to its
    source. Texts are never truncated, other columns are ignored, and empty input gives empty output.

    A record with more than `piece_rows` rows is rendered and validated in parallel chunks, which
    are then concatenated. Like any document, it must still fit in one row. If `turns_per_record` is
    set, each conversation is split by turn number into multiple records, identified by `record_no`.
    """
    key = ["conv_id"]
    if turns_per_record:
        key.append(F.floor(F.col("turn") / turns_per_record).alias("record_no"))
    keyed_df = turns.select(F.struct(*key).alias("record"), "turn", *_TURN_FIELDS)
    keyed_df = keyed_df.withColumns(
        {name: coalesce_empty_string(name) for name in _TURN_FIELDS}
    )
    split = split_long_groups(keyed_df, "record", _turn_order(), piece_rows)
    records = _format_records(split.short, ["record"], template)
    if split.long is not None:
        records = records.union(
            _concat_chunks(_format_records(split.long, ["record", "piece"], template))
        )
    return records.select("record.*", *records.columns[1:])


def _format_records(
    turns: DataFrame, key: list[str], template: ChatTemplate
) -> DataFrame:
    """Build one record per `key`. Each key must have a bounded number of `turns`."""
    turn_window = Window.partitionBy(*key).orderBy(*_turn_order())
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    text_end = F.sum(F.octet_length("rendered")).over(cumulative_window) - len(
        f"{template.end}\n".encode()
    )
    span = F.struct(
        (text_end - F.col("text_bytes")).cast("int").alias("start"),
        F.col("text_bytes").alias("length"),
    )
    part = F.struct(
        F.row_number().over(turn_window).alias("place"),
        F.xxhash64(_turn_struct(*map(F.col, _TURN_FIELDS))).alias("source"),
        "rendered",
        F.when(F.col("role").isin(*template.loss_roles), span).alias("span"),
    )
    # Render after the shuffle, because rendering doubles the row size.
    aggregated_df = (
        render_turns(turns.repartition(*key), template)
        .withColumn("part", part)
        .groupBy(*key)
        .agg(
            F.sort_array(F.collect_list("part")).alias("parts"),
            F.count_if("escaped").alias("n_escaped"),
        )
    )
    parsed_hashes = F.transform(
        template.parse(F.col("formatted")), lambda turn: F.xxhash64(turn)
    )
    return aggregated_df.withColumn(
        "formatted", F.concat_ws("", "parts.rendered")
    ).select(
        *key,
        "formatted",
        F.array_compact("parts.span").alias("loss_spans"),
        "n_escaped",
        parsed_hashes.eqNullSafe(F.col("parts.source")).alias("round_trip"),
    )


def _concat_chunks(pieces: DataFrame) -> DataFrame:
    """Concatenate chunks into records. Chunks hold whole turns, so a record parses if they all do."""
    chunk_bytes = F.octet_length("formatted")
    offset = (
        F.sum(chunk_bytes).over(Window.partitionBy("record").orderBy("piece"))
        - chunk_bytes
    )

    def shift_span(span: Column) -> Column:
        return span.withField("start", (span["start"] + F.col("before")).cast("int"))

    part = F.struct(
        "piece", "formatted", F.transform("loss_spans", shift_span).alias("spans")
    )
    return (
        pieces.withColumn("before", offset)
        .groupBy("record")
        .agg(
            F.sort_array(F.collect_list(part)).alias("parts"),
            F.sum("n_escaped").alias("n_escaped"),
            F.bool_and("round_trip").alias("round_trip"),
        )
        .select(
            "record",
            F.concat_ws("", "parts.formatted").alias("formatted"),
            F.flatten("parts.spans").alias("loss_spans"),
            "n_escaped",
            "round_trip",
        )
    )


def extract_loss_texts(
    formatted: Column, spans: Column, template: ChatTemplate = CHATML
) -> Column:
    """Return the unescaped texts covered by a record's `spans`."""

    def extract_spans(record_bytes: Column) -> Column:
        def slice_text(span: Column) -> Column:
            return F.substr(record_bytes, span["start"] + 1, span["length"]).cast(
                "string"
            )

        return F.transform(spans, lambda span: template.unescape(slice_text(span)))

    return bind_once(formatted.cast("binary"), extract_spans)


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _turn_order() -> list[Column | str]:
    return [F.asc_nulls_last("turn"), *_TURN_FIELDS]
