"""Which tokens of two tokenizers cover the same bytes of a text.

Both token lists of a text are laid over its bytes.  Where a token of each
ends at the same byte, a group closes; within a group, tokens whose byte
ranges overlap are linked.  Texts are cut at words, where both tokenizers cut
too, so a worker encodes a word once and keeps it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.llm.byte_pairs import ABSENT, PairTable
from forgelake.llm.common import written
from forgelake.llm.runs import bounded_slices, list_array, list_column, row_ends, sums_by_row, take_runs
from forgelake.llm.tokens import ENCODED_BYTES, byte_level_pieces, text_groups

#: Pieces that a worker keeps; it starts anew beyond that.
KEPT_PIECES = 400_000
#: Groups of a stored row; longer texts take several, since Spark holds 4,096 rows of a file at a time.
PART_GROUPS = 64
#: At most this many id pairs can each hold one part in so many of all links; they are sent to the workers.
FREQUENT_PAIRS = 200_000

_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def byte_level_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenBytes:
    """The bytes of every id of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array(list(map(len, tokens)), np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def of(self, ids: np.ndarray) -> bytes:
        return take_runs(self.bytes, self.starts[ids], self.lengths[ids]).tobytes()


class Vocabulary:
    """One tokenizer, for lists of pieces of text."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]):
        self.encode, self.tokens = encode, TokenBytes(tokens)

    def ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces, joined; how many each has; and whether they spell it byte for byte."""
        rows = self.encode(pieces)
        ends = row_ends(list(map(len, rows)))
        ids = np.fromiter(chain.from_iterable(rows), np.int32, ends[-1])
        texts = [p.encode() for p in pieces]
        good = sums_by_row(self.tokens.lengths[ids], ends) == np.array(list(map(len, texts)))
        if not good.all() or self.tokens.of(ids) != b"".join(texts):
            good = np.array([self.tokens.of(ids[i:j]) == t for t, i, j in zip(texts, ends, ends[1:], strict=False)], bool)
        return ids, np.diff(ends), good


def byte_level_vocabulary(path: str) -> Vocabulary:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    alphabet = byte_level_alphabet()
    entries = tokenizer.get_vocab(with_added_tokens=False)
    tokens = [b""] * (max(entries.values()) + 1)
    for entry, i in entries.items():
        tokens[i] = bytes(map(alphabet.__getitem__, entry))
    space, merge = next(c for c, b in alphabet.items() if b == 0x20), tokenizer.model.tokenize

    table = {b: c for c, b in alphabet.items()}

    def encode(pieces: list[str]) -> list[list[int]]:
        # Latin letters behind a space are one unit, and a mark behind them is the next: the merges alone encode these.
        rows = [None] * len(pieces)
        for i, p in enumerate(pieces):
            if p[:1] == " " and (p.isascii() or max(p) < "\u0250"):
                if p[1:].isalpha():
                    word, mark = p, None
                elif p[1:-1].isalpha() and "!" <= p[-1] <= "~" and not p[-1].isdigit():
                    word, mark = p[:-1], p[-1]
                else:
                    continue
                word = space + word[1:] if word.isascii() else word.encode().decode("latin-1").translate(table)
                rows[i] = [t.id for t in merge(word)]
                if mark:
                    rows[i] += [t.id for t in merge(mark)]
        others = [i for i, row in enumerate(rows) if row is None]
        for i, encoding in zip(others, tokenizer.encode_batch_fast([pieces[i] for i in others], add_special_tokens=False), strict=True):
            rows[i] = encoding.ids
        return rows

    return Vocabulary(encode, tokens)


def sentencepiece_vocabulary(path: str) -> Vocabulary:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    entries = map(model.id_to_piece, range(model.get_piece_size()))
    tokens = [bytes([int(m[1], 16)]) if (m := _BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in entries]
    if any(b" " in t.lstrip(b" ") for t in tokens):
        raise ValueError(f"{path} has pieces that go on behind a space, so texts cannot be cut at words")
    # The model puts the space in front of a piece itself.
    return Vocabulary(lambda pieces: model.encode([p[1:] for p in pieces], num_threads=1), tokens)


def groups_of(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of two lists in each group, given the bytes of every token; both lists cover the same bytes."""
    at_a = {end: i for i, end in enumerate(np.cumsum(a_sizes).tolist(), 1)}
    at_b = {end: i for i, end in enumerate(np.cumsum(b_sizes).tolist(), 1)}
    common = sorted(at_a.keys() & at_b.keys())
    return tuple(np.diff(np.fromiter(map(at.__getitem__, common), np.int64, len(common)), prepend=0) for at in (at_a, at_b))


LISTS = ("a_ids", "b_ids", "a_groups", "b_groups", "overlaps")
#: Those that the links follow from.
LINKING = ("a_ids", "b_ids", "a_groups", "overlaps")


class Aligner:
    """Alignments of pieces of text, kept between batches."""

    def __init__(self, a: str, b: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a, self.b = byte_level_vocabulary(a), sentencepiece_vocabulary(b)
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.good = np.empty(0, bool)
        self.runs = {f: (np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)) for f in LISTS}

    def columns(self, texts: list[list[str]]) -> dict[str, pa.ListArray]:
        """List columns of texts given as pieces; those that a tokenizer doesn't keep byte for byte have empty lists."""
        pieces = set().union(*texts)
        new = [p for p in pieces if p not in self.index]
        if len(self.index) + len(new) > KEPT_PIECES:
            self._forget()
            new = pieces
        batch, size = [], 0
        for piece in new:
            batch.append(piece)
            size += len(piece)
            if size >= ENCODED_BYTES:
                self._add(batch)
                batch, size = [], 0
        if batch:
            self._add(batch)
        ends = row_ends(list(map(len, texts)))
        own = np.fromiter(map(self.index.__getitem__, chain.from_iterable(texts)), np.int64, ends[-1])
        bad = sums_by_row(~self.good[own], ends) > 0
        if bad.any():
            own = own[~np.repeat(bad, np.diff(ends))]
            ends = row_ends(np.where(bad, 0, np.diff(ends)))
        return {f: list_array(take_runs(values, starts[own], lengths[own]), sums_by_row(lengths[own], ends))
                for f, (values, starts, lengths) in self.runs.items()}

    def _add(self, pieces: list[str]) -> None:
        (a_ids, a_lengths, a_good), (b_ids, b_lengths, b_good) = self.a.ids(pieces), self.b.ids(pieces)
        good = a_good & b_good
        if not good.all():
            a_ids, b_ids = a_ids[np.repeat(good, a_lengths)], b_ids[np.repeat(good, b_lengths)]
            a_lengths, b_lengths = a_lengths * good, b_lengths * good
        a_sizes, b_sizes = self.a.tokens.lengths[a_ids], self.b.tokens.lengths[b_ids]
        # The pieces are aligned as one text: each ends with a token of both.
        a_groups, b_groups = groups_of(a_sizes, b_sizes)
        n_groups = np.diff(np.searchsorted(row_ends(a_groups), row_ends(a_lengths)))
        a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
        overlaps = np.searchsorted(b_ends, a_ends) - np.searchsorted(b_ends, a_ends - a_sizes, "right") + 1
        self.index.update(zip(pieces, range(len(self.index), len(self.index) + len(pieces)), strict=True))
        self.good = np.concatenate((self.good, good))
        rows = ((a_ids, a_lengths), (b_ids, b_lengths), (a_groups, n_groups), (b_groups, n_groups), (overlaps, a_lengths))
        for f, (fresh, sizes) in zip(LISTS, rows, strict=True):
            values, starts, lengths = self.runs[f]
            self.runs[f] = (np.concatenate((values, fresh.astype(np.int32))),
                            np.concatenate((starts, len(values) + np.cumsum(sizes) - sizes)), np.concatenate((lengths, sizes)))


@lru_cache(maxsize=1)
def aligner(a: str, b: str) -> Aligner:
    """One for all tasks of a Python worker."""
    return Aligner(a, b)


def aligned_batches(batches: Iterator[pa.RecordBatch], a: str, b: str, text: str) -> Iterator[pa.RecordBatch]:
    """Batches in which the lists of ``LISTS`` take the place of the text column."""
    known = aligner(a, b)
    for batch in batches:
        for part, texts in text_groups(batch, text):
            columns = known.columns([byte_level_pieces(" " + t) if t else [] for t in texts])
            others = part.drop_columns(text)
            yield pa.RecordBatch.from_arrays([*others.columns, *columns.values()], [*others.schema.names, *columns])


def align_tokens(docs: DataFrame, a: str, b: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of a byte-level tokenizer file ``a`` and a sentencepiece model ``b`` over every text.

    Both see the text behind one space.  Columns: ``doc_id``; ``a_ids`` and
    ``b_ids``; ``a_groups`` and ``b_groups``, the tokens of each per group;
    ``overlaps``, how many tokens of ``b`` each token of ``a`` shares bytes
    with.  Null and empty texts, and those that either tokenizer changes,
    have empty lists.  Every row gives a row, repeated and null ids too;
    other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    lists = ", ".join(f"{f} array<int>" for f in LISTS)
    return rows.mapInArrow(lambda batches: aligned_batches(batches, a, b, "text"),
                           f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {lists}")


def in_parts(rows: pa.RecordBatch) -> tuple[np.ndarray, dict[str, pa.ListArray]]:
    """Cut the lists of aligned texts every ``PART_GROUPS`` groups, so that no stored row is long.

    Returns which row each part comes from, and the lists of the parts.
    """
    (a_groups, offsets), (b_groups, _), (a_ids, _), (b_ids, _), (overlaps, _) = (
        list_column(rows.column(f)) for f in ("a_groups", "b_groups", "a_ids", "b_ids", "overlaps"))
    n_parts = np.maximum(1, -(-np.diff(offsets) // PART_GROUPS))
    row = np.repeat(np.arange(len(n_parts)), n_parts)
    starts = offsets[row] + (np.arange(len(row)) - row_ends(n_parts)[row]) * PART_GROUPS
    ends = np.append(starts, offsets[-1])
    a_lengths, b_lengths = np.diff(row_ends(a_groups)[ends]), np.diff(row_ends(b_groups)[ends])
    return row, {"a_ids": list_array(a_ids, a_lengths), "b_ids": list_array(b_ids, b_lengths),
                 "a_groups": list_array(a_groups, np.diff(ends)), "b_groups": list_array(b_groups, np.diff(ends)),
                 "overlaps": list_array(overlaps, a_lengths)}


def linked_ids(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both ids of every link, and where each row's links end."""
    (a_ids, a_offsets), (b_ids, _), (a_groups, _), (overlaps, _) = (
        list_column(rows.column(f)) for f in LINKING)
    # A token starts in the second list where the one before ended: in the same token within a group, in the next behind it.
    last = np.zeros(len(a_ids), np.int64)
    last[np.cumsum(a_groups) - 1] = 1
    steps = overlaps - 1 + last
    starts = np.cumsum(steps) - steps
    offsets = row_ends(overlaps)[a_offsets]
    return np.repeat(a_ids, overlaps), take_runs(b_ids, starts, overlaps), offsets


def pair_counts(alignments: DataFrame) -> DataFrame:
    """Links of every id pair over all texts: ``a_id``, ``b_id``, ``n`` and ``best`` (no pair with this ``b_id`` has more)."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner.cache_clear()  # a reused worker still holds the tokenizers
        for batch in batches:
            for part in bounded_slices(batch, "a_ids"):
                a_ids, b_ids, _ = linked_ids(part)
                pairs, n = np.unique(a_ids.astype(np.int64) << 32 | b_ids, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array((pairs >> 32).astype(np.int32)), pa.array(pairs.astype(np.int32)), pa.array(n)],
                                                 ["a_id", "b_id", "n"])

    counts = written(alignments.select(*LINKING).mapInArrow(count_pairs, "a_id int, b_id int, n long")
                     .groupBy("a_id", "b_id").agg(F.sum("n").alias("n")), "token-pairs")
    highest = counts.groupBy("b_id").agg(F.max("n").alias("highest"))
    return counts.join(highest, "b_id").select("a_id", "b_id", "n", (F.col("n") == F.col("highest")).alias("best"))


def link_strengths(alignments: DataFrame, key: str, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Per aligned text: how common its links are over all texts.

    Columns: ``key``, which parts of one text share; ``n_links``;
    ``count_sum``, the counts of its links' id pairs, summed; ``n_best``, its
    links whose pair is the most frequent one of its second id.  Id pairs with at least one in
    ``frequent_pairs`` of all links, which are that many at most, are looked
    up by the workers; the others are joined, so no key of the join is hot.
    """
    lists = alignments.select(key, *LINKING)
    counts = written(pair_counts(lists), "token-pair-counts")
    least = (counts.agg(F.sum("n")).first()[0] or 0) / frequent_pairs
    held = lists.sparkSession.sparkContext.broadcast(counts.where(F.col("n") >= least).toArrow())

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner.cache_clear()
        a_ids, b_ids, n, best = (held.value.column(c).to_numpy() for c in ("a_id", "b_id", "n", "best"))
        table = PairTable(a_ids, b_ids, np.arange(len(n), dtype=np.int32))
        n, best = np.append(n, 0), np.append(best, False).astype(np.int64)
        for batch in batches:
            for part in bounded_slices(batch, "a_ids"):
                a_ids, b_ids, offsets = linked_ids(part)
                at = table.find(a_ids, b_ids)
                rare = at == ABSENT
                at[rare] = len(n) - 1
                n_rare = sums_by_row(rare, offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), *(pa.array(v) for v in (np.diff(offsets), sums_by_row(n[at], offsets), sums_by_row(best[at], offsets))),
                     list_array(a_ids[rare], n_rare), list_array(b_ids[rare], n_rare)],
                    [key, "n_links", "count_sum", "n_best", "rare_a", "rare_b"])

    found = written(lists.mapInArrow(
        look_up, f"{key} long, n_links long, count_sum long, n_best long, rare_a array<int>, rare_b array<int>"), "link-strengths")
    rare = (found.select(key, F.explode(F.arrays_zip("rare_a", "rare_b")).alias("pair"))
            .select(key, F.col("pair.rare_a").alias("a_id"), F.col("pair.rare_b").alias("b_id"))
            .join(counts.where(F.col("n") < least), ["a_id", "b_id"])
            .select(key, F.lit(0).alias("n_links"), F.col("n").alias("count_sum"), F.col("best").cast("int").alias("n_best")))
    return found.drop("rare_a", "rare_b").union(rare).groupBy(key).agg(*(F.sum(c).alias(c) for c in ("n_links", "count_sum", "n_best")))
