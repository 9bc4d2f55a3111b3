"""Detect structural faults in conversations and repair them with minimum-cost edits.

Conversations are processed in chunks (the `piece` column) with a bounded number of rows; nearly all
fit in a single chunk. Spark detects the faults and applies the edits, while the search (see
`edit_search`) receives each row encoded as one character. The chunks of a long conversation are
searched in parallel. Their best moves are merged bottom-up in a tree and then selected top-down,
which gives the same edits as a single search over all rows.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from rollbook.llm import edit_search as search
from rollbook.llm.batches import apply_arrow_udf
from rollbook.llm.columns import coalesce_empty_string
from rollbook.llm.pieces import split_long_groups
from rollbook.storage.scratch import materialize

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_CHUNK_KEY = ["conversation", "piece"]
_TURN_COLUMNS = ["turn", "role", "text"]
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_MOVES_TYPE = pa.list_(
    pa.struct(
        {
            "audit": pa.string(),
            "source": pa.int8(),
            "target": pa.int8(),
            "cost": pa.int64(),
        }
    )
)


def repair_conversations(turns: DataFrame, piece_rows: int = 256) -> DataFrame:
    """Return the repaired `turns`, `COUNT_COLUMNS` and `audit` for each chunk of each `conv_id`.

    `piece` is the chunk index and `pieces` the chunk count. Rows are ordered by `turn` (nulls
    first), then by role and text. A row's fault is the first that applies of `blank`, `duplicate`
    (same role and text as an earlier row) and `truncated` (not ending in . ! or ?). `gaps` counts
    skipped turn numbers, and `illegal` counts invalid role transitions between adjacent rows. Blank
    and duplicate rows are deleted. Summing the counts and concatenating the audits of a
    conversation's chunks gives the same result for any `piece_rows` (2 or more).

    A null role or text is treated as empty, and all null ids form one conversation. Repeated rows
    count as duplicates, and texts are compared in full regardless of length. Other columns are
    ignored, and empty input gives empty output.
    """
    normalized_df = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("bigint"),
        *(coalesce_empty_string(name).alias(name) for name in ("role", "text")),
    )
    split = split_long_groups(normalized_df, "conversation", _TURN_COLUMNS, piece_rows)
    chunks = _solve_short_conversations(split.short)
    if split.long is not None:
        long_chunks = _solve_long_conversations(split.long)
        candidate_moves = long_chunks.select(*_CHUNK_KEY, _best_moves().alias("moves"))
        selected_moves = _select_moves(candidate_moves, split.most_pieces, piece_rows)
        chunks = chunks.unionByName(long_chunks.join(selected_moves, _CHUNK_KEY))
    return chunks.select(
        "conversation.conv_id",
        "piece",
        "pieces",
        *(total.cast("bigint").alias(name) for name, total in _issue_counts().items()),
        "move.cost",
        F.upper("move.audit").alias("audit"),
        _apply_edits().alias("turns"),
    )


def build_repair_reports(chunks: DataFrame) -> DataFrame:
    """Report each conversation's `COUNT_COLUMNS`, `audit` and SHA-256 of its repaired `role:text` lines.

    The digest must be computed sequentially, so the chunks of a long conversation are streamed
    through a single task in order.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    serialized_df = chunks.withColumn("turns", F.concat_ws("\n", lines))
    single_chunk_reports = serialized_df.where("pieces = 1").select(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        F.sha2("turns", 256).alias("repaired_sha256"),
    )
    schema = to_arrow_schema(single_chunk_reports.schema)

    def aggregate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_chunks in groupby(rows, itemgetter("conv_id")):
            totals = Counter()
            audits = []
            digest = hashlib.sha256()
            separator = ""
            for chunk in conv_chunks:
                totals.update({name: chunk[name] for name in COUNT_COLUMNS})
                audits.append(chunk["audit"])
                if chunk["turns"]:
                    digest.update((separator + chunk["turns"]).encode())
                    separator = "\n"
            summary = {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **totals, **summary}], schema
            )

    multi_chunk_df = serialized_df.where("pieces > 1").repartition("conv_id")
    multi_chunk_df = multi_chunk_df.sortWithinPartitions("conv_id", "piece")
    return single_chunk_reports.union(
        multi_chunk_df.mapInArrow(aggregate_chunks, single_chunk_reports.schema)
    )


def _solve_short_conversations(turns: DataFrame) -> DataFrame:
    """Collect each short conversation into a single chunk and compute its best `move`."""

    def flag_fault(row: Column, index: Column) -> Column:
        first_position = F.array_position(F.col("said"), F.col("said")[index])
        return _with_fault(row, first_position <= index)

    return (
        turns.groupBy("conversation")
        .agg(F.sort_array(F.collect_list(F.struct(*_TURN_COLUMNS))).alias("rows"))
        .withColumn("said", F.explode(F.array(F.arrays_zip("rows.role", "rows.text"))))
        .select(
            "conversation",
            F.lit(0).cast("bigint").alias("piece"),
            F.lit(1).cast("bigint").alias("pieces"),
            F.transform("rows", flag_fault).alias("rows"),
            F.lit(None).cast("struct<turn: bigint, role: string>").alias("before"),
        )
        .withColumn("move", _best_moves()[0])
    )


def _solve_long_conversations(chunked_turns: DataFrame) -> DataFrame:
    """Materialize long conversations as chunks with faults flagged and the preceding row in `before`."""
    by_content = chunked_turns.groupBy("conversation", "role", F.sha2("text", 256))
    first_seen = by_content.agg(
        F.min("piece").alias("piece"), F.min("position").alias("position")
    )
    first_seen = first_seen.groupBy(*_CHUNK_KEY).agg(
        F.collect_list("position").alias("firsts")
    )
    previous_rows = chunked_turns.groupBy(
        "conversation", F.expr("piece + 1 AS piece")
    ).agg(F.max_by(F.struct("turn", "role"), "position").alias("before"))

    def flag_fault(row: Column) -> Column:
        is_first = F.array_contains("firsts", row["position"]).eqNullSafe(True)
        return _with_fault(row.dropFields("position"), ~is_first)

    chunks = chunked_turns.groupBy(*_CHUNK_KEY).agg(
        F.max("pieces").alias("pieces"),
        F.sort_array(F.collect_list(F.struct("position", *_TURN_COLUMNS))).alias(
            "rows"
        ),
    )
    joined_df = chunks.join(first_seen, _CHUNK_KEY, "left").join(
        previous_rows, _CHUNK_KEY, "left"
    )
    flagged_chunks = joined_df.withColumn("rows", F.transform("rows", flag_fault)).drop(
        "firsts"
    )
    return materialize(flagged_chunks, "conversation-pieces")


def _with_fault(row: Column, is_duplicate: Column) -> Column:
    last_char = F.right(F.rtrim(row["text"], F.lit(_WHITE_SPACE)), F.lit(1))
    conditions = (last_char == "", is_duplicate, ~last_char.isin(".", "!", "?"))
    return row.withField("fault", F.coalesce(*map(F.when, conditions, FAULT_TYPES)))


def _best_moves() -> Column:
    """Return the minimum-cost moves through a chunk's `rows`. A whole conversation has exactly one."""

    def encode_row(row: Column) -> Column:
        initial, fault = _role_initial(row), row["fault"]
        role = F.when(initial.isin(*search.ROLES), initial).otherwise(search.OTHER_ROLE)
        code = F.when(fault.isNull(), role).when(fault == "truncated", F.upper(role))
        return code.otherwise(search.UNUSABLE)

    def solve_batch(sequences: pa.Array) -> pa.Array:
        encoded = sequences.dictionary_encode()
        return _to_moves_array(
            map(search.best_moves, encoded.dictionary.to_pylist())
        ).take(encoded.indices)

    start_marker = F.when(F.col("piece") == 0, search.OPENING)
    end_marker = F.when(F.col("piece") == F.col("pieces") - 1, search.CLOSING)
    return _apply_solver(
        solve_batch,
        F.concat_ws("", start_marker, F.transform("rows", encode_row), end_marker),
    )


def _select_moves(candidates: DataFrame, max_chunks: int, fan_in: int) -> DataFrame:
    """Select each chunk's `move` from its `moves`, given at most `max_chunks` per conversation."""
    if max_chunks == 1:
        return candidates.select(*_CHUNK_KEY, F.col("moves")[0].alias("move"))

    def solve_groups(groups: pa.Array) -> pa.Array:
        return _to_moves_array(
            search.solve_segments(
                [[search.Move(**move) for move in moves] for moves in group]
            )
            for group in groups.to_pylist()
        )

    candidates = materialize(candidates, "piece-moves")
    members = F.sort_array(F.collect_list(F.struct("piece", "moves")))["moves"].alias(
        "members"
    )
    groups = candidates.groupBy(
        "conversation", F.expr(f"piece DIV {fan_in} AS piece")
    ).agg(members)
    merged = groups.select(
        *_CHUNK_KEY, _apply_solver(solve_groups, F.col("members")).alias("moves")
    )
    selections = (
        _select_moves(merged, ceil(max_chunks / fan_in), fan_in)
        .select(
            *_CHUNK_KEY, F.posexplode(F.split("move.audit", "")).alias("at", "letter")
        )
        .selectExpr("conversation", f"piece * {fan_in} + at AS piece", "letter")
    )
    move = F.sort_array("moves")[F.ascii("letter") - ord(search.FIRST_CHOICE)]
    return candidates.join(selections, _CHUNK_KEY).select(
        *_CHUNK_KEY, move.alias("move")
    )


def _apply_solver(solver: Callable[[pa.Array], pa.Array], inputs: Column) -> Column:
    return apply_arrow_udf(solver, from_arrow_type(_MOVES_TYPE).simpleString(), inputs)


def _to_moves_array(steps: Iterator[search.Step]) -> pa.Array:
    return pa.array([[move._asdict() for move in step] for step in steps], _MOVES_TYPE)


def _issue_counts() -> dict[str, Column]:
    def sum_over_adjacent_rows(metric: Callable[[Column, Column], Column]) -> Column:
        def evaluate_pair(row: Column, index: Column) -> Column:
            previous = F.get("rows", index - 1).dropFields("text", "fault")
            return F.zeroifnull(
                metric(F.coalesce(previous, "before"), row).cast("bigint")
            )

        values = F.transform("rows", evaluate_pair)
        return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)

    def count_skipped_turns(previous: Column, row: Column) -> Column:
        return F.greatest(row["turn"] - previous["turn"] - 1, F.lit(0))

    def is_illegal(previous: Column, row: Column) -> Column:
        return ~F.concat(_role_initial(previous), _role_initial(row)).isin(
            "su", "ua", "au"
        )

    faults = {
        name: F.expr(f"size(filter(rows, row -> row.fault = '{name}'))")
        for name in FAULT_TYPES
    }
    return {
        "gaps": sum_over_adjacent_rows(count_skipped_turns),
        **faults,
        "illegal": sum_over_adjacent_rows(is_illegal),
    }


def _apply_edits() -> Column:
    """Apply the edits in `move.audit` to `rows`. Trailing insertions are paired with a null row."""

    def build_turn(role: Column, text: Column) -> Column:
        return F.when(
            role.isNotNull(), F.struct(role.alias("role"), text.alias("text"))
        )

    def apply_row_edits(edits: Column, row: Column) -> Column:
        def role_for_edit(edit_code: str) -> Column:
            user_case = F.when(edits.contains(edit_code), "user")
            return user_case.when(edits.contains(edit_code.lower()), "assistant")

        role = role_for_edit("R").when(F.upper(edits).endswith("K"), row["role"])
        return F.array(
            build_turn(role_for_edit("I"), F.lit("")), build_turn(role, row["text"])
        )

    edits_per_row = F.regexp_extract_all("move.audit", F.lit("(?i)I?[DKR]|I"), 0)
    return F.array_compact(
        F.flatten(F.zip_with(edits_per_row, "rows", apply_row_edits))
    )


def _role_initial(row: Column) -> Column:
    return F.left(row["role"], F.lit(1))
