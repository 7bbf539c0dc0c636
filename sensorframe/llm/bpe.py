"""Byte-level BPE encoding and decoding with a two-tier lookup.

The first tier is a minimal perfect hash over the vocabulary: one probe tells
whether a whole pre-token is a vocabulary entry. Only misses go to the second
tier, which merges their linked bytes in rank order from a heap.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from sensorframe.llm.tables import corpus_table
from sensorframe.llm.words import release_memory

# Contractions, letters, digits and other signs with a leading space, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMORY_ENTRIES = 400_000
PIECE_CHARS = 1 << 20
_MIX = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1


class PerfectHash:
    """A minimal perfect hash of byte strings: every key has a slot of its own in 0..n-1.

    Keys fall into small buckets; each bucket stores the first seed that sends
    all its keys to free slots, the largest buckets first. A bucket of one key
    takes any slot that is left and stores its number, below zero.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.buckets = max(1, self.size // 2)
        self.seeds = [0] * self.buckets
        self.slots: list[bytes | None] = [None] * self.size
        groups: dict[int, list[tuple[int, bytes]]] = {}
        for key in keys:
            hashed = xxhash.xxh64_intdigest(key)
            groups.setdefault(hashed % self.buckets, []).append((hashed, key))
        free = None
        for bucket, members in sorted(groups.items(), key=lambda item: -len(item[1])):
            if len(members) == 1:
                free = free or iter([i for i, key in enumerate(self.slots) if key is None])
                slot = next(free)
                self.seeds[bucket], self.slots[slot] = ~slot, members[0][1]
                continue
            seed = 0
            while True:
                places = {self._place(hashed, seed) for hashed, _ in members}
                if len(places) == len(members) and all(self.slots[p] is None for p in places):
                    break
                seed += 1
            self.seeds[bucket] = seed
            for hashed, key in members:
                self.slots[self._place(hashed, seed)] = key

    def _place(self, hashed: int, seed: int) -> int:
        if seed < 0:
            return ~seed
        mixed = ((hashed ^ seed * _MIX) & _WORD) * _MIX & _WORD
        return (mixed >> 32) % self.size

    def find(self, key: bytes) -> int:
        """The key's slot, or -1 for a string that isn't a key."""
        hashed = xxhash.xxh64_intdigest(key)
        slot = self._place(hashed, self.seeds[hashed % self.buckets])
        return slot if self.slots[slot] == key else -1


class BytePairCodec(dict):
    """Encodes and decodes texts; as a mapping it remembers pre-tokens' packed ids.

    ``ranks`` maps byte strings to ids, which are merge ranks too; all single bytes must be in it.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        super().__init__()
        self.ranks = ranks
        self.whole = PerfectHash(list(ranks))
        self.whole_ids = [ranks[key].to_bytes(4, "little") for key in self.whole.slots]
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, number in ranks.items():
            self.pieces[number] = piece
        self.split = regex.compile(pattern)

    def __missing__(self, token: str) -> bytes:
        data = token.encode()
        slot = self.whole.find(data)
        ids = self.whole_ids[slot] if slot >= 0 else np.array(self.merged(data), "<u4").tobytes()
        if len(self) >= MEMORY_ENTRIES:
            self.clear()
        if len(data) <= 256:
            self[token] = ids
        return ids

    def merged(self, data: bytes) -> list[int]:
        """Ids of a byte string: the pair of lowest rank is merged first, the leftmost of equals."""
        ranks, n = self.ranks, len(data)
        ends = list(range(1, n + 1))              # a part starts at i and ends at ends[i]; 0: merged away
        before = list(range(-1, n - 1))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(data[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            middle = ends[i]
            if not middle or middle >= n or ends[middle] != end:
                continue
            ends[i], ends[middle] = end, 0
            if end < n:
                before[end] = i
                rank = ranks.get(data[i:ends[end]])
                if rank is not None:
                    heappush(heap, (rank, i, ends[end]))
            left = before[i]
            if left >= 0:
                rank = ranks.get(data[left:end])
                if rank is not None:
                    heappush(heap, (rank, left, end))
        out, i = [], 0
        while i < n:
            out.append(ranks[data[i:ends[i]]])
            i = ends[i]
        return out

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        known = self.__getitem__
        if len(text) <= PIECE_CHARS:
            return b"".join(map(known, self.split.findall(text)))
        out, held = [], []
        for match in self.split.finditer(text):
            held.append(known(match[0]))
            if len(held) >= PIECE_CHARS:
                out.append(b"".join(held))
                held = []
        return b"".join([*out, *held])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        pieces = self.pieces.__getitem__
        numbers = np.frombuffer(ids, "<u4")
        return b"".join(b"".join(map(pieces, numbers[at:at + PIECE_CHARS].tolist()))
                        for at in range(0, len(numbers), PIECE_CHARS))


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with a base64 byte string and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


_CODECS: dict[str, BytePairCodec] = {}


def codec(name: str) -> BytePairCodec:
    """This worker's codec for a rank file that was sent along with the job."""
    if name not in _CODECS:
        _CODECS[name] = BytePairCodec(read_ranks(SparkFiles.get(name)))
    return _CODECS[name]


def encode_and_decode(documents: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``documents`` with ``ids`` (packed little-endian 32-bit), ``n_tokens`` and ``decoded`` (bytes).

    Texts are split by the tokenizer's pattern and encoded piece by piece, with
    no special tokens; ``decoded`` comes from the ids alone. A null text counts
    as empty. ``rank_file`` is a path on the machine that starts the job; Spark
    ships it to the executors. Columns named like the new ones are replaced.
    """
    documents.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)
    fields = [f for f in documents.schema if f.name not in ("ids", "n_tokens", "decoded")]
    schema = T.StructType([*fields, T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType()),
                           T.StructField("decoded", T.BinaryType())])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(name)
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                ids = [own.encode(x.as_py() or "") for x in batch[text]]
                yield pa.record_batch({f.name: batch[f.name] for f in fields} | {
                    "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()), "ids": pa.array(ids, pa.binary()),
                    "decoded": pa.array([own.decode(x) for x in ids], pa.binary())})
        own.clear()
        release_memory()

    return documents.select(*[documents[f.name] for f in fields]).mapInArrow(code, schema)


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of tokens and the SHA-256 of its ids and of the decoded bytes."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = encode_and_decode(corpus_table(spark, data_dir, "documents").select("doc_id", "text"), rank_file)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
