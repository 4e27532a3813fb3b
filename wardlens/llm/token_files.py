"""Read and write a tokenized corpus as range-coded files, sorted by document id.

The directory contains one Parquet file per shard, and shards cover ascending id ranges. Each row is a frame
of complete documents: its ``shard``, the ``offset`` of its first token in that shard, ``n_tokens``, the
``doc_ids`` and their ``lengths``, and the token ``blocks`` encoded by ``wardlens.llm.range_coder``.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, xxhash64

from wardlens.llm.batches import split_batch, sanitize_text
from wardlens.llm.document_encoder import DocumentEncoder
from wardlens.llm.range_coder import CorruptBlockError, decode_block, encode_block
from wardlens.llm.vocabularies import PACKED_ID, read_vocabulary
from wardlens.operators.joins import skew_join
from wardlens.runtime.scratch import materialize

TOKENS_PER_BLOCK = 2**21

_FRAME_SCHEMA = "offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, blocks array<binary>"
# Blocks are already compressed; small row groups let multiple tasks read one shard in parallel.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 2**23,
    "parquet.page.size.row.check.min": 1,
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    shards: int | None = None,
    block_ids: int = TOKENS_PER_BLOCK,
) -> None:
    """Tokenize ``docs`` and write them to the new directory ``path``. The text is shuffled once.

    Null or empty text is encoded as just ``end_id``. Every row is written: null ids sort first, and ties
    are broken by a hash of the text.

    Args:
        shards: number of output files; defaults to the session's partition count for a shuffle of this size.
        block_ids: maximum number of token ids per block. Longer documents span multiple blocks.
    """
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"tokenizer": read_vocabulary(tokenizer), "end_id": end_id}
    )
    sanitized_docs = docs.select(
        sanitize_text().alias("text"), col("doc_id").cast("bigint")
    )
    sort_keys = ["doc_id", xxhash64("text")]
    partitioned_docs = (
        sanitized_docs.repartitionByRange(shards, *sort_keys)
        if shards
        else sanitized_docs.repartitionByRange(*sort_keys)
    )
    encode_partition = partial(
        _encode_frames, shared=encoder_broadcast, block_ids=block_ids
    )
    frames = partitioned_docs.sortWithinPartitions(*sort_keys).mapInArrow(
        encode_partition, _FRAME_SCHEMA
    )
    frames.withColumn("shard", spark_partition_id()).write.options(
        **_PARQUET_WRITE_OPTIONS
    ).parquet(path)


def _get_cached_encoder(shared: Broadcast) -> DocumentEncoder:
    """Return the encoder cached in the worker's broadcast value, so its word cache is reused across tasks."""
    worker_state = shared.value
    return worker_state.setdefault(
        "encoder", DocumentEncoder(worker_state["tokenizer"], worker_state["end_id"])
    )


def _encode_frames(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, block_ids: int
) -> Iterator[pa.RecordBatch]:
    encoder = _get_cached_encoder(shared)
    documents = (
        document
        for batch in batches
        for texts, doc_ids in split_batch(batch.columns)
        for document in zip(doc_ids.to_pylist(), encoder.encode(texts))
    )
    offset = 0
    for frame in _group_into_frames(documents, block_ids * PACKED_ID.itemsize):
        doc_ids, packed_tokens = zip(*frame)
        token_ids = np.frombuffer(b"".join(packed_tokens), PACKED_ID)
        blocks = [
            encode_block(token_ids[start : start + block_ids], encoder.vocabulary)
            for start in range(0, len(token_ids), block_ids)
        ]
        yield pa.record_batch(
            {
                "offset": [offset],
                "n_tokens": [len(token_ids)],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": [
                    [len(document) // PACKED_ID.itemsize for document in packed_tokens]
                ],
                "blocks": [blocks],
            }
        )
        offset += len(token_ids)


def _group_into_frames(
    documents: Iterable[tuple[int, bytes]], max_bytes: int
) -> Iterator[list[tuple[int, bytes]]]:
    """Group consecutive documents into frames of at most ``max_bytes``; a larger document gets its own frame."""
    frame, frame_bytes = [], 0
    for doc_id, packed_tokens in documents:
        if frame and frame_bytes + len(packed_tokens) > max_bytes:
            yield frame
            frame, frame_bytes = [], 0
        frame.append((doc_id, packed_tokens))
        frame_bytes += len(packed_tokens)
    if frame:
        yield frame


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and packed ``token_ids``.

    Every block is verified against its checksum. Only the per-shard totals are moved to a single partition.
    """
    frames = spark.read.schema(f"{_FRAME_SCHEMA}, shard int").parquet(path)
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_totals = frames.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_offsets = shard_totals.select(
        "shard", coalesce(F.sum("total").over(preceding_shards), lit(0)).alias("origin")
    )
    frames_with_offsets = skew_join(frames, materialize(shard_offsets), "shard")
    frames_with_offsets = frames_with_offsets.selectExpr(
        "origin + offset AS start", "doc_ids", "lengths", "blocks"
    )
    return frames_with_offsets.mapInArrow(
        _decode_frames, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    )


def _decode_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, blocks in zip(*batch.columns):
            decoded_blocks = [decode_block(block) for block in blocks.as_py()]
            token_ids = (
                decoded_blocks[0]
                if len(decoded_blocks) == 1
                else np.concatenate(decoded_blocks)
            )
            doc_offsets = np.concatenate([[0], np.cumsum(lengths.values)])
            if doc_offsets[-1] != len(token_ids):
                raise CorruptBlockError("A frame's blocks do not hold its documents")
            buffers = [
                None,
                pa.py_buffer(doc_offsets * PACKED_ID.itemsize),
                pa.py_buffer(token_ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + doc_offsets[:-1],
                    "n_tokens": lengths.values,
                    "token_ids": pa.Array.from_buffers(
                        pa.large_binary(), len(lengths), buffers
                    ).cast(pa.binary()),
                }
            )
