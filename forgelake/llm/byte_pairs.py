"""Byte-level BPE encoding and decoding with a published rank file.

A text is split by the tokenizer's pattern, and each match is encoded alone.
Matches of similar length form a padded matrix of token ids; in each round
every row merges its leftmost pair of lowest rank, looked up in a hash table,
and closes the gap.  Matches repeat, so a worker encodes one once and keeps it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.llm.runs import bounded_slices, list_array, list_column, row_ends, sums_by_row, take_runs
from forgelake.llm.tokens import byte_level_pieces, text_groups

#: What is encoded as a unit, in the syntax of the ``regex`` package.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that a worker keeps; it starts anew beyond that.
KEPT_PIECES = 250_000
#: Cells of a matrix of units.
MATRIX_CELLS = 1 << 18
#: Units of more bytes are merged one by one.
LONG_UNIT = 512

ABSENT = np.int32(2**31 - 1)
PAD = 2**20 - 1


class PairTable:
    """Hash table from pairs of ids below 2**20 to numbers, for whole arrays at a time."""

    def __init__(self, left: np.ndarray, right: np.ndarray, numbers: np.ndarray):
        keys = self._keys(left, right)
        self.bits = max(4, int(4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.numbers = np.full(1 << self.bits, ABSENT, np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.numbers[slots[placed]] = numbers[placed]
            keys, numbers, slots = keys[~placed], numbers[~placed], self._next(slots[~placed])

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 20 | right

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & ((1 << self.bits) - 1)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The number of each pair, or ``ABSENT``."""
        shape, keys = left.shape, self._keys(left, right).ravel()
        slots = self._slots(keys)
        held, found = self.keys[slots], self.numbers[slots]
        open_ = np.flatnonzero((held != keys) & (held != -1))
        found[held != keys] = ABSENT
        while len(open_):
            slots = self._next(slots) if len(slots) == len(open_) else self._next(slots[open_])
            held = self.keys[slots]
            hit = held == keys[open_]
            found[open_[hit]] = self.numbers[slots[hit]]
            more = ~hit & (held != -1)
            open_, slots = open_[more], slots[more]
        return found.reshape(shape)


class BytePairs:
    """Vocabulary of a rank file: encodes units of bytes and decodes ids."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = np.array([(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                          if t[:i] in ranks and t[i:] in ranks], np.int32).reshape(-1, 3)
        self.pairs = PairTable(*pairs.T)
        # One empty token more stands for ids that the file lacks.
        tokens = [b""] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array(list(map(len, tokens)))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units, joined, and how many each has."""
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        starts, lengths = np.cumsum(sizes) - sizes, np.zeros(len(units), np.int64)
        data = self.byte_ids[np.frombuffer(b"".join(units), np.uint8)]
        order = np.argsort(sizes, kind="stable")
        ordered = sizes[order]
        start = 0
        while start < len(order):
            # Lengths within a matrix differ by a quarter at most.
            longest = int(ordered[start] + ordered[start] // 4)
            if longest > LONG_UNIT:
                unit = order[start]
                own = self._merge_long(data[starts[unit]:starts[unit] + sizes[unit]])
                data[starts[unit]:starts[unit] + len(own)], lengths[unit] = own, len(own)
                start += 1
                continue
            stop = min(int(np.searchsorted(ordered, longest, "right")), start + max(1, MATRIX_CELLS // (longest + 1)))
            rows = order[start:stop]
            lengths[rows] = self._merge(data, starts[rows], sizes[rows])
            start = stop
        return take_runs(data, starts, lengths), lengths

    def _merge(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Encode runs of ``data`` in place and return their new lengths.

        The runs are rows of a padded matrix, which merge their leftmost
        lowest pair until none is left.
        """
        ids = np.full((len(sizes), int(sizes.max()) + 1), PAD, np.int32)
        ids[np.arange(ids.shape[1]) < sizes[:, None]] = take_runs(data, starts, sizes)
        ranks = self.pairs.find(ids[:, :-1], ids[:, 1:])
        rows, lengths = np.arange(len(sizes)), sizes.copy()
        while len(rows):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            done = lowest == ABSENT
            if done.any():
                row, column = np.nonzero((ids != PAD) & done[:, None])
                data[starts[rows[row]] + column] = ids[row, column]
                ids, ranks, rows, at, lowest = ids[~done], ranks[~done], rows[~done], at[~done], lowest[~done]
            lengths[rows] -= 1
            row = np.arange(len(rows))
            ids[row, at] = lowest
            ids = _without(ids, row, at + 1)
            ranks = _without(ranks, row, at)
            ranks[row, at] = self.pairs.find(lowest, ids[row, at + 1])
            row, at = row[at > 0], at[at > 0]
            ranks[row, at - 1] = self.pairs.find(ids[row, at - 1], ids[row, at])
        return lengths

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """As ``_merge`` for one long row: a round takes all places of the lowest pair, up to the first that makes a lower one."""
        while len(ids) > 1:
            ranks = self.pairs.find(ids[:-1], ids[1:])
            lowest = ranks.min()
            if lowest == ABSENT:
                break
            at = np.flatnonzero(ranks == lowest)
            # Of places that overlap (a a a), every second one merges.
            first = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, at, 0))
            at = at[(at - first) % 2 == 0]
            merged = np.full(len(at), lowest)
            before = np.where(np.diff(at, prepend=-2) == 2, lowest, np.where(at > 0, ids[at - 1], PAD))
            after = np.append(ids, PAD)[at + 2]
            lower = np.minimum(self.pairs.find(before, merged), self.pairs.find(merged, after)) < lowest
            if lower.any():
                at = at[:lower.argmax() + 1]
            ids[at] = lowest
            ids = np.delete(ids, at + 1)
        return ids

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ids, joined, and how many each has; ids that the file lacks have none."""
        ids = np.where((ids >= 0) & (ids < len(self.lengths)), ids, len(self.lengths) - 1)
        return take_runs(self.bytes, self.starts[ids], self.lengths[ids]), self.lengths[ids]


def _without(matrix: np.ndarray, row: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Each row without one of its cells."""
    keep = np.ones(matrix.shape, bool)
    keep[row, at] = False
    return matrix[keep].reshape(len(matrix), matrix.shape[1] - 1)


_UNITS = regex.compile(SPLIT_PATTERN).findall


def units_of(piece: str) -> list[str]:
    """The matches of the split pattern; a run of letters behind a space is one."""
    return [piece] if piece[:1] == " " and piece[1:].isalpha() else _UNITS(piece)


class PieceIds:
    """Ids of pieces of text, kept between batches."""

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids, self.starts, self.lengths = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def of(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts given as pieces, joined, and how many each text has."""
        pieces = set().union(*texts)
        if len(self.index) + len(pieces) > KEPT_PIECES:
            self._forget()
        self._add([p for p in pieces if p not in self.index])
        own = np.fromiter(map(self.index.__getitem__, chain.from_iterable(texts)), np.int64)
        lengths = self.lengths[own]
        ends = row_ends(list(map(len, texts)))
        return take_runs(self.ids, self.starts[own], lengths), sums_by_row(lengths, ends)

    def _add(self, pieces: list[str]) -> None:
        units = list(map(units_of, pieces))
        number = {u: i for i, u in enumerate(set().union(*units))}
        ids, lengths = self.pairs.encode([u.encode() for u in number])
        own = np.fromiter(map(number.__getitem__, chain.from_iterable(units)), np.int64)
        ends = row_ends(list(map(len, units)))
        fresh = take_runs(ids, (np.cumsum(lengths) - lengths)[own], lengths[own])
        sizes = sums_by_row(lengths[own], ends)
        self.index.update(zip(pieces, range(len(self.index), len(self.index) + len(pieces)), strict=True))
        self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(sizes) - sizes))
        self.lengths = np.concatenate((self.lengths, sizes))
        self.ids = np.concatenate((self.ids, fresh))


@lru_cache(maxsize=1)
def load_ranks(path: str) -> BytePairs:
    return BytePairs(path)


def encode_texts(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text under a rank file (``ranks``: a path that all workers can read).

    Columns: ``doc_id`` and ``ids``.  Strings of special tokens are ordinary
    text.  Null and empty texts have an empty list; every row gives a row,
    repeated and null ids too; other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PieceIds(load_ranks(ranks))
        for batch in batches:
            for part, texts in text_groups(batch):
                ids, lengths = known.of([byte_level_pieces(t) for t in texts])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), list_array(ids, lengths)], ["doc_id", "ids"])

    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Bytes that token ids stand for: ``doc_id``, ``ids`` and ``decoded``.

    Null lists and empty ones decode to no bytes, and so do ids that the
    rank file lacks; every row gives a row; other columns are ignored.
    """
    rows = encoded.select(F.col(doc_id).alias("doc_id"), F.col(ids).cast("array<int>").alias("ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load_ranks(ranks)
        for batch in batches:
            for part in bounded_slices(batch, "ids"):
                own, offsets = list_column(part.column("ids"))
                data, lengths = pairs.decode(np.nan_to_num(own, nan=-1).astype(np.int64))
                ends = row_ends(lengths)[offsets].tolist()
                data = data.tobytes()
                decoded = pa.array([data[a:b] for a, b in zip(ends, ends[1:], strict=False)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), decoded], ["doc_id", "ids", "decoded"])

    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary")
