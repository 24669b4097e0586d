"""Compressed document blocks for operators that run distributed lookups and need the original text afterwards.

Each block is one row. Joining lookup results back to it shuffles about a third of the raw text size and avoids
exploding to one row per word.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.texts import BATCH_BYTES, prepare_workers, rebatch, to_utf8_bytes


def pack_blocks(docs: DataFrame, block_bytes: int = BATCH_BYTES) -> DataFrame:
    """Pack documents into rows with a unique ``block`` id and compressed ``content``.

    Each block holds about ``block_bytes`` of text, or a single longer document. Materialize the result before reusing
    it, because block ids depend on the partitioning.
    """
    prepare_workers(docs.sparkSession)
    texts_df = docs.select("doc_id", to_utf8_bytes("text").alias("text"))
    packed_df = texts_df.mapInArrow(
        partial(_pack_batches, block_bytes), "content binary"
    )
    return packed_df.select(F.monotonically_increasing_id().alias("block"), "content")


def _pack_batches(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in rebatch(batches, "text", block_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write(batch.sort_by("doc_id"))
        yield pa.record_batch({"content": [sink.getvalue().to_pybytes()]})


def unpack_block(content: bytes) -> pa.RecordBatch:
    """Deserialize a block into ``doc_id`` and ``text`` columns, sorted by ``doc_id`` with nulls last."""
    return pa.ipc.open_stream(
        content, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
