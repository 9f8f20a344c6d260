"""Byte-level BPE encoding and decoding with the ranks of a published vocabulary.

Texts are split into pre-tokens. A pre-token that is itself in the vocabulary is
resolved by one probe of a minimal perfect hash; any other is merged from its
bytes, lowest rank first, with a heap over a linked list.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import struct
from collections.abc import Iterator
from functools import cache
from re import compile as compile_words
from zlib import crc32

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from claimguard.llm.textblocks import blocks

#: How the rank files' vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space with the word after it. No pre-token of the pattern above reaches over the end of such a stretch.
_WORD = compile_words(r"[{0}]*[^{0}]+|[{0}]+".format(r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"))
#: Words that a worker remembers with their ids; beyond it the memory starts afresh.
REMEMBERED = 500_000
#: Longer words, such as whole sentences in scripts without blanks, are not remembered.
LONGEST = 40


class PerfectHash:
    """A minimal perfect hash from byte strings to their ids: one slot per key, no empty slots.

    Keys are grouped by a first hash. Groups of several keys, largest first, get
    the smallest seed that sends all of them to free slots; a group of one key
    stores its slot directly, as a negative number.
    """

    def __init__(self, ids: dict[bytes, int]):
        n = self.size = len(ids)
        groups: list[list[bytes]] = [[] for _ in range(n)]
        for key in ids:
            groups[crc32(key) % n].append(key)
        self.seeds = [0] * n
        self.slots: list[tuple[bytes, int] | None] = [None] * n
        order = sorted(range(n), key=lambda g: -len(groups[g]))
        free = iter(range(n))
        for g in order:
            keys = groups[g]
            if len(keys) > 1:
                seed = 1
                while len(places := {self._place(seed, k) for k in keys}) < len(keys) or any(self.slots[p] for p in places):
                    seed += 1
                self.seeds[g] = seed
                for k in keys:
                    self.slots[self._place(seed, k)] = (k, ids[k])
            elif keys:
                slot = next(p for p in free if self.slots[p] is None)
                self.seeds[g] = -slot - 1
                self.slots[slot] = (keys[0], ids[keys[0]])

    def _place(self, seed: int, key: bytes) -> int:
        # crc32 is linear, so the seed is multiplied in afterwards to make groups spread anew.
        return ((crc32(key, seed) * (2 * seed + 1) * 0x9E3779B1) >> 7) % self.size

    def get(self, key: bytes) -> int | None:
        if not self.size:
            return None
        seed = self.seeds[crc32(key) % self.size]
        slot = self.slots[-seed - 1 if seed < 0 else self._place(seed, key)]
        return slot[1] if slot and slot[0] == key else None


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one pre-token: join the adjacent pair of lowest rank, leftmost first, until none is left."""
    n = len(piece)
    end = list(range(1, n + 1))  # of the part that starts here; 0 once it was joined to its left
    before = list(range(-1, n - 1))
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (rank := ranks.get(piece[i : end[stop]])) is not None:
                heapq.heappush(heap, (rank, i, end[stop]))
        left = before[i]
        if left >= 0 and (rank := ranks.get(piece[left:stop])) is not None:
            heapq.heappush(heap, (rank, left, stop))
    ids: list[int] = []
    i = 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


def read_ranks(lines: list[str]) -> dict[bytes, int]:
    """Token bytes to rank from lines of ``base64 rank``."""
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}


class Codec(dict):
    """Encodes and decodes texts with one vocabulary; the mapping itself remembers the packed ids of words."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.whole = ranks, PerfectHash(ranks)
        self.tokens = {i: t for t, i in ranks.items()}
        self.decimals = {i: str(i) for i in self.tokens}
        self.split = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.split(word):
            raw = piece.encode()
            one = self.whole.get(raw)
            if one is None:
                ids += merge(raw, self.ranks)
            else:
                ids.append(one)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= LONGEST:
            self[word] = packed
        return packed

    def encode(self, text: str) -> list[int]:
        """Token ids of a text."""
        if len(self) > REMEMBERED:
            self.clear()
        return memoryview(b"".join(map(self.__getitem__, _WORD.findall(text)))).cast("I").tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@cache
def _codec(vocabulary: tuple[str, ...]) -> Codec:
    return Codec(read_ranks([*vocabulary]))


def _run(docs: DataFrame, ranks_path: str, added: dict, make) -> DataFrame:
    with open(ranks_path) as file:  # on the driver; tasks get the lines, whose number is the vocabulary's size
        lines = docs.sparkSession.sparkContext.broadcast(tuple(file))
    kept = docs.drop(*added).schema
    source = docs.drop(*added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(lines.value)
        for batch in batches:
            for start, texts in blocks(batch, "text"):
                rows = [make(codec, t.decode()) for t in texts]
                part = batch.slice(start, len(texts))
                new = [pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(added.values())]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=[*kept.names, *added])

    schema = type(kept)(list(kept.fields))
    for name, (kind, _) in added.items():
        schema = schema.add(name, kind)
    return source.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``token_ids`` (array of int) and ``n_tokens`` for the column ``text`` of ``docs``.

    A null or empty text has no tokens. No special tokens are added or recognised.
    Columns of ``docs`` that bear one of the new names are replaced.
    """
    added = {"token_ids": (ArrayType(IntegerType()), pa.list_(pa.int32())), "n_tokens": ("long", pa.int64())}

    def make(codec: Codec, text: str) -> tuple:
        ids = codec.encode(text)
        return ids, len(ids)

    return _run(docs, ranks_path, added, make)


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text, decode its ids again, and add digests of both instead of the long columns.

    Adds ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded bytes), both as lower-case hex. Nulls,
    empty texts and clashing names are treated as in ``encode_texts``.
    """
    added = {"n_tokens": ("long", pa.int64()), "ids_sha256": ("string", pa.string()), "decoded_sha256": ("string", pa.string())}

    def make(codec: Codec, text: str) -> tuple:
        ids = codec.encode(text)
        joined = ",".join(map(codec.decimals.__getitem__, ids)).encode()
        return len(ids), hashlib.sha256(joined).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()

    return _run(docs, ranks_path, added, make)
