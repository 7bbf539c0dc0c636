"""Corpora stored as blocks of whole documents, and exchanges between blocks and key shards.

An operator that looks up many keys per document (words, n-grams, windows)
would shuffle one row per key. Here a *block* of some megabytes of text sends
each distinct key once, packed with all others of the same shard into one
binary row, and gets one packed answer per shard back. A key that fills a third
of the corpus therefore costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from sensorframe.llm.words import pieces, release_memory, text_bytes
from sensorframe.session import run_dir

BLOCK_BYTES = 16_000_000
SHARD_BYTES = 16_000_000
SHARD_BITS = np.uint64((1 << 24) - 1)

REQUEST = "shard int, block long, body binary"
_REQUEST = pa.schema({"shard": pa.int32(), "block": pa.int64(), "body": pa.binary()})


def _stored(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed binary: byte planes apart, and the steps instead of sorted keys."""
    rising = [a.dtype == np.uint64 and bool((a[1:] >= a[:-1]).all()) for a in arrays]
    held = [np.diff(a, prepend=np.uint64(0)) if up else np.ascontiguousarray(a) for a, up in zip(arrays, rising, strict=True)]
    planes = [a.view(np.uint8).reshape(len(a), a.itemsize).T.tobytes() for a in held]
    return _stored(pa.table({"kind": [a.dtype.str for a in arrays], "rising": rising,
                             "planes": pa.array(planes, pa.large_binary())}))


def unpack(data: bytes) -> list[np.ndarray]:
    """The arrays given to :func:`pack`."""
    table = pa.ipc.open_stream(data).read_all()
    out = []
    for kind, up, planes in zip(*(table[c].to_pylist() for c in ("kind", "rising")), table["planes"], strict=True):
        flat = np.frombuffer(planes.as_buffer() or b"", np.uint8)
        size = np.dtype(kind).itemsize
        array = np.ascontiguousarray(flat.reshape(size, len(flat) // size).T).view(kind).ravel()
        out.append(np.cumsum(array, dtype=array.dtype) if up else array)
    return out


def documents_of(data: bytes) -> pa.Table:
    """The documents of one stored block."""
    return pa.ipc.open_stream(data).read_all()


def write_blocks(documents: DataFrame, columns: list[str], text: str = "text", size: int | None = None) -> DataFrame:
    """Write documents as compressed blocks into the shared folder and read them back.

    Returns (block, body); ``body`` holds ``columns`` of whole documents of about
    ``size`` bytes of text (16 MB), or of one longer document.
    """
    limit = size or BLOCK_BYTES

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, filled = 0, [], 0
        task = TaskContext.get().partitionId() << 32

        def flush() -> pa.RecordBatch:
            return pa.record_batch({"block": pa.array([task + number], pa.int64()),
                                    "body": pa.array([_stored(pa.concat_tables(held))], pa.binary())})

        for batch in batches:
            table = pa.Table.from_batches([batch])
            _, offsets = text_bytes(table[text])
            for first, last in pieces(offsets, limit // 4):
                new = int(offsets[last] - offsets[first])
                if held and filled + new > limit:
                    yield flush()
                    number, held, filled = number + 1, [], 0
                held.append(table.slice(first, last - first))
                filled += new
        if held:
            yield flush()
            held.clear()
        release_memory()

    path = run_dir(documents.sparkSession, "blocks")
    rows = documents.select(*[documents[c] for c in columns])
    rows.mapInArrow(split, "block long, body binary").write.option("compression", "none").parquet(path)
    return documents.sparkSession.read.schema("block long, body binary").parquet(path)


def shard_count(documents: DataFrame, text: str = "text") -> int:
    """Number of key shards, so that each holds the keys of about 16 MB of text."""
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, -(-size // SHARD_BYTES))


def by_shard(keys: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """The shards that hold some of the keys, each with its keys' positions in order."""
    shard = (keys & SHARD_BITS) % np.uint64(shards)
    order = np.argsort(shard.astype(np.int32), kind="stable")
    bounds = np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))
    for i in np.flatnonzero(np.diff(bounds)):
        yield int(i), order[bounds[i]:bounds[i + 1]]


def _dealt(block: int, keys: np.ndarray, arrays: list[np.ndarray], shards: int) -> Iterator[pa.RecordBatch]:
    """One request row for every shard that holds some of the keys."""
    for i, at in by_shard(keys, shards):
        yield pa.record_batch({"shard": pa.array([i], pa.int32()), "block": pa.array([block], pa.int64()),
                               "body": pa.array([pack(*(a[at] for a in arrays))], pa.binary())})


def in_order(keys: np.ndarray, shards: int, got: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """Answers that run along the requests, put back beside the ``keys`` they were asked for."""
    out: list[np.ndarray] = []
    for i, at in by_shard(keys, shards):
        out = out or [np.zeros(len(keys), a.dtype) for a in got[i]]
        for whole, part in zip(out, got[i], strict=True):
            whole[at] = part
    return out


def _answers_of(table: pa.Table) -> dict[int, list[np.ndarray]]:
    return {s: unpack(x.as_buffer()) for s, x in zip(table["shard"].to_pylist(), table["body"], strict=True)}


def requests(blocks: DataFrame, shards: int, ask: Callable, replies: DataFrame | None = None) -> DataFrame:
    """Each block's keys, dealt to shards by their low 24 bits.

    ``ask(documents)``, or ``ask(documents, answers)`` where earlier ``replies``
    are given, returns the keys and the arrays to send, which run along them.
    """
    if replies is not None:
        return _with(blocks, replies, lambda block, documents, got: pa.Table.from_batches(
            _dealt(block, *ask(documents, got), shards), _REQUEST), REQUEST)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, body in zip(batch["block"].to_pylist(), batch["body"], strict=True):
                yield from _dealt(block, *ask(documents_of(body.as_buffer())), shards)
            release_memory()

    return blocks.mapInArrow(each, REQUEST)


def answers(asked: DataFrame, answer: Callable[[list[list[np.ndarray]]], list[tuple[np.ndarray, ...]]]) -> DataFrame:
    """Bring each shard's requests together and return an answer to every block.

    ``answer`` gets the arrays of all requests to one shard and returns as many tuples of arrays.
    """
    def reply(table: pa.Table) -> pa.Table:
        release_memory()
        found = answer([unpack(x.as_buffer()) for x in table["body"]])
        return pa.table({"shard": table["shard"], "block": table["block"],
                         "body": pa.array([pack(*x) for x in found], pa.binary())})

    return asked.groupBy("shard").applyInArrow(reply, REQUEST)


def with_answers(blocks: DataFrame, replies: DataFrame, use: Callable, schema: StructType | str) -> DataFrame:
    """Rows made from every block and its answers: ``use(documents, {shard: arrays})`` returns a table."""
    return _with(blocks, replies, lambda _, documents, got: use(documents, got), schema)


def _with(blocks: DataFrame, replies: DataFrame, use: Callable, schema: StructType | str) -> DataFrame:
    def joined(left: pa.Table, right: pa.Table) -> pa.Table:
        release_memory()
        return pa.concat_tables([use(block, documents_of(body.as_buffer()), _answers_of(right))
                                 for block, body in zip(left["block"].to_pylist(), left["body"], strict=True)])

    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(joined, schema)
