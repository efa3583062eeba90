"""Store token ids in flat binary files that a trainer can memory-map.

A folder holds consecutive shards in ascending ``doc_id`` order. All numbers are little-endian.

- ``NNNNNN.tokens``: the shard's token ids, as uint16 if the vocabulary fits and uint32 otherwise.
- ``NNNNNN.offsets``: uint64 token offsets of the start of each document, plus the end of the last one.
- ``NNNNNN.doc_ids``: int64 document ids. Documents with a null id come last and have no entry.
- ``manifest``: one Parquet row per shard, including ``base``, the total token count of all preceding shards.

The manifest is written last, so a folder without one is incomplete.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, octet_length, xxhash64

from gaugeboard.llm.batches import mark_run_starts, slice_batches, sanitize_text
from gaugeboard.llm.encoders import Encoder, WordEncoder
from gaugeboard.sources.folders import Folder
from gaugeboard.sources.task_files import TaskFiles

SHARD_TEXT_BYTES = 32 << 20

_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """The path to a ``tokenizers`` JSON file and the end-of-document token id.

    ``by_word`` is several times faster and is valid for the tokenizers described in ``WordEncoder``.
    """

    path: str
    end_id: int
    by_word: bool = False


def write_token_files(
    documents_df: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize each text in full and write the ids to ``folder``, which must be new and shared by all executors.

    Null or empty text produces only the end-of-document token. Rows are not deduplicated. Rows with equal ids are
    ordered by a hash of their text, and null ids sort last. Other columns are ignored, and empty input produces an
    empty manifest. Task retries are idempotent: they write the same bytes to the same file names.
    """
    spark = documents_df.sparkSession
    target = Folder(spark, folder)
    if target.exists():
        raise FileExistsError(f"{target.uri} already exists")
    uri = target.uri
    tokenizer_bc = spark.sparkContext.broadcast(
        {"definition": Path(vocabulary.path).read_text("utf-8")}
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in tokenizer_bc.value:
            encoder_cls = WordEncoder if vocabulary.by_word else Encoder
            tokenizer_bc.value["encoder"] = encoder_cls(
                tokenizer_bc.value["definition"], vocabulary.end_id
            )
        encoder = tokenizer_bc.value["encoder"]
        shard = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pylist(
            [
                _write_shard(
                    TaskFiles(uri), shard, chain([first_batch], batches), encoder
                )
            ]
        )

    text_bytes = documents_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(
        math.ceil(text_bytes / shard_text_bytes), spark.sparkContext.defaultParallelism
    )
    texts_df = documents_df.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    manifest_df = sorted_df.mapInArrow(
        write_shard, "shard LONG, n_documents LONG, n_tokens LONG, token_bytes LONG"
    )
    base_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    manifest_df.withColumn("base", base_offset).write.parquet(f"{uri}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read a token folder as ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``, with one shard per task.

    ``start`` is the total token count of all preceding documents. Token ids are returned as an array, or as
    little-endian uint32 bytes if ``packed`` is set. The job fails if a file's size does not match the manifest.
    """
    uri = Folder(spark, folder).uri

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_shard(TaskFiles(uri), packed, **entry)

    manifest_df = spark.read.parquet(f"{uri}/manifest")
    schema = f"doc_id LONG, start LONG, n_tokens LONG, token_ids {'BINARY' if packed else 'ARRAY<LONG>'}"
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_shards, schema
    )


def _write_shard(
    files: TaskFiles, shard: int, batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> dict[str, int]:
    n_documents = 0
    n_tokens = 0
    token_bytes = encoder.dtype.itemsize
    with (
        files.create(f"{shard:06}.tokens") as token_file,
        files.create(f"{shard:06}.offsets") as offset_file,
        files.create(f"{shard:06}.doc_ids") as id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in slice_batches(batches):
            token_ids, end_offsets = encoder.encode(batch["text"])
            token_file.write(token_ids)
            offset_file.write((n_tokens + end_offsets).astype("<u8"))
            id_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_documents, n_tokens = n_documents + len(batch), n_tokens + len(token_ids)
    return {
        "shard": shard,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
        "token_bytes": token_bytes,
    }


def _read_shard(
    files: TaskFiles,
    packed: bool,
    shard: int,
    n_documents: int,
    n_tokens: int,
    token_bytes: int,
    base: int,
) -> Iterator[pa.RecordBatch]:
    with (
        files.open(f"{shard:06}.tokens", mapped=True) as token_file,
        files.open(f"{shard:06}.offsets", mapped=True) as offset_file,
        files.open(f"{shard:06}.doc_ids", mapped=True) as id_file,
    ):
        if token_file.size() != n_tokens * token_bytes or offset_file.size() != 8 * (
            n_documents + 1
        ):
            raise OSError(
                f"the files of shard {shard} do not have the sizes that the manifest gives"
            )
        offsets = np.frombuffer(offset_file.read_buffer(), "<i8")
        doc_ids = pa.array(np.frombuffer(id_file.read(), "<i8"))
        doc_ids = pa.concat_arrays(
            [doc_ids, pa.nulls(n_documents - len(doc_ids), pa.int64())]
        )
        batch_starts = np.flatnonzero(
            mark_run_starts(offsets[1:] // _TOKENS_PER_BATCH)
        ).tolist()
        for start, end in pairwise([*batch_starts, n_documents]):
            batch_offsets = offsets[start : end + 1] - offsets[start]
            ids = np.frombuffer(
                token_file.read_buffer(int(batch_offsets[-1]) * token_bytes),
                f"<u{token_bytes}",
            )
            if packed:
                buffers = [
                    None,
                    pa.py_buffer((4 * batch_offsets).astype(np.int32)),
                    pa.py_buffer(ids.astype("<u4")),
                ]
                token_ids = pa.Array.from_buffers(pa.binary(), end - start, buffers)
            else:
                token_ids = pa.ListArray.from_arrays(
                    batch_offsets, ids.astype(np.int64)
                )
            columns = [
                doc_ids[start:end],
                base + offsets[start:end],
                np.diff(batch_offsets),
                token_ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_ids"])
