"""Flat binary token files for training: contiguous ids with a separator after each document.

The files have no index, so document lengths are recovered by scanning for the separator. Spark
cannot write this format or read byte ranges of it, so tasks use Arrow filesystems. The folder must
be accessible through Arrow from every executor: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.batches import limit_arrow_batch_size, list_sizes
from rollbook.llm.bpe import BpeVocabulary, Encoder
from rollbook.operators.joins import lookup_join
from rollbook.operators.sizing import get_parallelism
from rollbook.storage.folder import Folder
from rollbook.storage.scratch import materialize


@dataclass(frozen=True)
class TokenFormat:
    """The end-of-document token id and the NumPy dtype used to store ids."""

    separator: int
    dtype: str = "<u2"

    @classmethod
    def of(
        cls, vocabulary: BpeVocabulary, end_token: str = "<|endoftext|>"
    ) -> TokenFormat:
        """Return the narrowest format that fits all ids in `vocabulary`."""
        fits_uint16 = len(vocabulary.spellings) <= 1 << 16
        return cls(vocabulary.special_ids[end_token], "<u2" if fits_uint16 else "<u4")


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    vocabulary: BpeVocabulary,
    token_format: TokenFormat,
) -> DataFrame:
    """Encode each `text` and write one file per partition of `docs_df` to a new or empty `folder`.

    Returns each row's `doc_id`, output `file` and zero-based `doc_no` within that file. Null texts
    are written as empty documents. A literal separator in a text is encoded as ordinary text, so it
    does not split the document. Null ids and duplicate rows are written as usual, and other columns
    are ignored. Empty input produces no files. Each file is written to a temporary path and renamed
    once complete, so task retries are safe.
    """
    spark = docs_df.sparkSession
    if Folder(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    fs, path = _resolve_filesystem(spark, folder)
    fs.create_dir(path)
    encoder = Encoder(vocabulary, match_special=False)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        task_context = TaskContext.get()
        file_name = f"part-{task_context.partitionId():07d}.bin"
        temp_path = f"{path}/_{file_name}.{task_context.taskAttemptId()}"
        n_written = 0
        with fs.open_output_stream(temp_path, compression=None) as file:
            for batch in chain([first_batch], batches):
                ids = encoder.encode(batch["text"])
                flat_ids = ids.flatten().to_numpy().astype(token_format.dtype)
                file.write(
                    np.insert(
                        flat_ids, np.cumsum(list_sizes(ids)), token_format.separator
                    )
                )
                file_names, doc_numbers = pa.repeat(
                    file_name, len(batch)
                ), n_written + np.arange(len(batch))
                n_written += len(batch)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "file": file_names,
                        "doc_no": doc_numbers,
                    }
                )
        fs.move(temp_path, f"{path}/{file_name}")

    limit_arrow_batch_size(spark)
    texts_df = docs_df.select(F.col("doc_id").cast("bigint"), "text")
    manifest_df = texts_df.mapInArrow(
        write_partition, "doc_id bigint, file string, doc_no bigint"
    )
    return materialize(manifest_df, "written-documents")


def scan_token_files(
    spark: SparkSession,
    folder: str,
    token_format: TokenFormat,
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Scan the token files in `folder` in blocks and return one row per document.

    Each row has the `file` name, the zero-based `doc_no` within it, the `first_token` offset and
    `n_tokens`, which excludes the separator. Consecutive separators delimit an empty document.
    Tokens after a file's last separator form a document with `terminated` set to false. Empty
    files, hidden files and the trailing bytes of a truncated id are ignored.
    """
    ends_df = materialize(
        _find_document_ends(spark, folder, token_format, block_tokens), "document-ends"
    )

    # The prefix scan runs over one row per block, so it is cheap even for very large files.
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets_df = (
        ends_df.groupBy("file", "block")
        .agg(F.count("*").alias("documents"), F.max("end").alias("last_end"))
        .select(
            "file",
            "block",
            F.sum("documents").over(preceding_blocks).alias("documents_before"),
            F.max("last_end").over(preceding_blocks).alias("end_before"),
        )
    )
    first_token = F.coalesce("previous_end", "end_before", F.lit(-1)) + 1
    return lookup_join(ends_df, block_offsets_df, ["file", "block"]).select(
        "file",
        (F.zeroifnull("documents_before") + F.col("place")).alias("doc_no"),
        first_token.alias("first_token"),
        (F.col("end") - first_token).alias("n_tokens"),
        "terminated",
    )


def _find_document_ends(
    spark: SparkSession, folder: str, token_format: TokenFormat, block_tokens: int
) -> DataFrame:
    """Return each document's end offset, with its index (`place`) and the previous end in its block."""
    bytes_per_token = np.dtype(token_format.dtype).itemsize
    fs, path = _resolve_filesystem(spark, folder)

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = block["block"] * block_tokens
            stop = min(start + block_tokens, block["file_tokens"])
            with fs.open_input_file(f"{path}/{block['file']}") as file:
                content = file.read_at(
                    (stop - start) * bytes_per_token, start * bytes_per_token
                )
            ids = np.frombuffer(content, token_format.dtype)
            ends = start + np.flatnonzero(ids == token_format.separator)
            if stop == block["file_tokens"] and ids[-1] != token_format.separator:
                ends = np.r_[ends, stop]
            doc_idx = np.arange(len(ends))
            yield pa.record_batch(
                {
                    "file": pa.repeat(block["file"], len(ends)),
                    "block": pa.repeat(block["block"], len(ends)),
                    "place": doc_idx,
                    "previous_end": pa.array(np.roll(ends, 1), mask=doc_idx == 0),
                    "end": ends,
                    "terminated": ends < stop,
                }
            )

    files_df = spark.read.format("binaryFile").load(folder)
    file_name = F.substring_index("path", "/", -1)
    blocks_df = (
        files_df.select(
            file_name.alias("file"),
            F.expr(f"length DIV {bytes_per_token} AS file_tokens"),
        )
        .filter("file_tokens > 0")
        .withColumn(
            "block",
            F.expr(f"explode(sequence(0, (file_tokens - 1) DIV {block_tokens}))"),
        )
    )
    ends_schema = "place bigint, previous_end bigint, end bigint, terminated boolean"
    repartitioned_df = blocks_df.repartition(
        get_parallelism(blocks_df), "file", "block"
    )
    return repartitioned_df.mapInArrow(
        scan_blocks, f"file string, block bigint, {ends_schema}"
    )


def _resolve_filesystem(spark: SparkSession, folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for `folder` as Spark resolves it.

    A path without a scheme is not necessarily local.
    """
    return FileSystem.from_uri(quote(Folder(spark, folder).qualified(), safe="/:@"))
