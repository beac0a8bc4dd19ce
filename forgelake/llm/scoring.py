"""Language-model scores from quantised n-gram counts in a partitioned Bloom filter.

Every word pair of the training texts enters the filter, with its count quantised
on a log scale: once for each level up to its own, so that probing level after
level until one is missing gives the count back.  The filter is split by a hash of
the pair into as many parts as the texts need, and scored texts send their pairs to
the parts as compact probes.  Words have exact counts: workers hold those of
frequent words, the parts those of all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.llm.common import written
from forgelake.llm.tokens import text_groups
from forgelake.operators.joins import shuffled

END = b""  # closes every text; no word is empty
EXACT_WORDS = 1_000_000  # most words whose counts workers hold; others are looked up in the parts
FILTER_PAIRS = 2_000_000  # about so many word pairs share a part of the filter
WORD_BYTES = 6  # of text for each word, about; for the number of parts
FILTER_BITS = 24  # for each level of a pair; fewer let more unseen pairs pass as seen
PROBES = 5  # bits that a level of a pair sets, all in one 64-bit word
BASE = 1.3  # ratio of the counts on neighbouring levels
DISCOUNT = 0.95  # weight of pair frequencies; single words have the rest
FLUSH_ENTRIES = 2_000_000


def tokens_of(text: str) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, then one end token."""
    return [*text.encode().lower().split(), END]


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first * np.uint64(0x9E3779B97F4A7C15)) ^ (second >> np.uint64(1))


@dataclass
class CountFilter:
    """Bloom filter of quantised counts; a count of ``least`` is level 1.  ``words`` holds the bits."""

    words: np.ndarray
    least: int
    levels: int

    def used_levels(self) -> np.ndarray:
        """The levels that whole counts can have; small ones skip some."""
        return np.unique(level_of(np.ceil(self.least * BASE ** np.arange(self.levels) - 1e-6), self.least))

    def bits(self, keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """For every key on a level, the word that holds its bits and these bits."""
        x = keys + np.uint64(level * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
        mask = np.zeros(len(keys), np.uint64)
        for i in range(PROBES):
            mask |= np.uint64(1) << ((x >> np.uint64(6 * i)) & np.uint64(63))
        return ((x >> np.uint64(32)) * np.uint64(len(self.words))) >> np.uint64(32), mask

    def add(self, keys: np.ndarray, levels: np.ndarray) -> None:
        for level in self.used_levels().tolist():
            np.bitwise_or.at(self.words, *self.bits(keys[levels >= level], level))

    def level(self, keys: np.ndarray) -> np.ndarray:
        """Level of each key, 0 for keys that are not in the filter."""
        found, left = np.zeros(len(keys), dtype=np.int64), np.arange(len(keys))
        for level in self.used_levels().tolist():
            at, mask = self.bits(keys[left], level)
            left = left[self.words[at] & mask == mask]
            if not len(left):
                break
            found[left] = level
        return found


def level_of(counts: np.ndarray, least: int) -> np.ndarray:
    return 1 + np.floor(np.log(np.maximum(counts / least, 1)) / math.log(BASE) + 1e-9).astype(np.int64)


def count_of(levels: np.ndarray, least: int) -> np.ndarray:
    """The middle of the counts on each level, on the log scale; 0 on level 0."""
    return np.where(levels > 0, least * BASE ** (levels - 0.5), 0.0)


def exact_count(keys: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Count of each wanted key, 0 for those not among the sorted ``keys``."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, counts[at], 0)


@dataclass
class LanguageModel:
    """What workers hold to score texts: the counts of frequent words, by sorted key."""

    total: int  # training tokens
    distinct: int
    parts: int  # of the filter
    keys: np.ndarray
    counts: np.ndarray


def word_numbers(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the different words, the end token first; every token's number among them; and the tokens of each text."""
    tokens = [tokens_of(t) for t in texts]
    words = [END, *set().union(*tokens).difference([END])]
    place = dict(zip(words, range(len(words)), strict=True))
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    at = np.fromiter(map(place.__getitem__, chain.from_iterable(tokens)), np.int64, int(sizes.sum()))
    return np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in words), np.uint64, len(words)), at, sizes


def neighbours(at: np.ndarray, sizes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different pairs of neighbouring words (first, second), and every token's pair.  A text starts after an end token."""
    before = np.roll(at, 1)
    before[np.cumsum(sizes) - sizes] = 0
    codes, pair = np.unique(before * words + at, return_inverse=True)
    return codes // words, codes % words, pair


def by_part(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts keys by their part of the filter, and where each part begins and ends in it."""
    part = ((keys >> np.uint64(32)) % np.uint64(parts)).astype(np.min_scalar_type(parts))
    return np.argsort(part, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])


def packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column with the values between each two neighbouring ends."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
        None, pa.py_buffer((ends * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def joined(column: pa.Array, kind: str) -> np.ndarray:
    """All values of a binary column."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def rows_of(batch: pa.RecordBatch) -> Iterator[list]:
    """The rows of a batch as Python values, one at a time: packed ones are large."""
    for row in zip(*batch.columns, strict=True):
        yield [value.as_py() for value in row]


def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, sorted, and the sum of ``n`` for each."""
    keys, at = np.unique(keys, return_inverse=True)
    return keys, np.bincount(at, weights=n, minlength=len(keys)).astype(np.int64)


def _partial_counts(texts: DataFrame, parts: int) -> DataFrame:
    """Counts of words (64-bit keys) and pairs (the lower 32 bits of theirs), packed for each part of the filter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            words, word_n, pairs, pair_n = map(np.concatenate, zip(*held, strict=True))
            columns = [pa.array(range(parts), pa.int32())]
            for (keys, n), kind in ((summed(words, word_n), "<u8"), (summed(pairs, pair_n), "<u4")):
                order, ends = by_part(keys, parts)
                columns += [packed(keys[order].astype(kind), ends), packed(n[order].astype("<u4"), ends)]
            return pa.RecordBatch.from_arrays(columns, ["part", "words", "word_n", "pairs", "pair_n"])

        for batch in batches:
            for _, group in text_groups(batch):
                keys, at, sizes = word_numbers(group)
                first, second, pair = neighbours(at, sizes, len(keys))
                held.append((keys, np.bincount(at, minlength=len(keys)), pair_keys(keys[first], keys[second]), np.bincount(pair)))
                size += len(first)
                if size > FLUSH_ENTRIES:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return texts.select("text").mapInArrow(count, "part int, words binary, word_n binary, pairs binary, pair_n binary")


def _filter_part(counts: pa.Table) -> pa.Table:
    """One part of the filter, with the exact counts of its words, from all partial counts."""
    words, word_n = summed(joined(counts["words"], "<u8"), joined(counts["word_n"], "<u4"))
    pairs, pair_n = summed(joined(counts["pairs"], "<u4"), joined(counts["pair_n"], "<u4"))
    levels = level_of(pair_n, 1)
    held = CountFilter(np.zeros(0, np.uint64), 1, int(levels.max(initial=0)))
    entries = int(np.searchsorted(held.used_levels(), levels, "right").sum())
    held.words = np.zeros(1 + FILTER_BITS * entries // 64, np.uint64)
    held.add(pairs.astype(np.uint64), levels)
    return pa.table({"part": counts["part"][:1], "words": [words.tobytes()], "counts": [word_n.tobytes()], "pairs": [held.words.tobytes()],
                     "levels": pa.array([held.levels], pa.int32()), "tokens": [int(word_n.sum())], "distinct": [len(words)]})


def fit(texts: DataFrame) -> tuple[LanguageModel, DataFrame]:
    """Train on every row's ``text`` (null: empty).  Returns what workers hold and the table of the filter's parts."""
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (WORD_BYTES * FILTER_PAIRS)
    table = written(_partial_counts(texts, parts).groupBy("part").applyInArrow(
        _filter_part, "part int, words binary, counts binary, pairs binary, levels int, tokens long, distinct long"), "count-filter")
    total, distinct = table.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    least = max(1, -(-total // EXACT_WORDS))  # at most EXACT_WORDS different words can occur so many times each

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = joined(batch.column(0), "<i8"), joined(batch.column(1), "<i8")
            yield pa.RecordBatch.from_arrays([pa.array(keys[counts >= least]), pa.array(counts[counts >= least])], ["key", "n"])

    held = table.select("words", "counts").mapInArrow(frequent, "key long, n long").toArrow()
    keys, counts = held["key"].to_numpy().view(np.uint64), held["n"].to_numpy()
    order = np.argsort(keys)
    return LanguageModel(total, distinct, parts, keys[order], counts[order]), table


def _numbered_texts(docs: DataFrame) -> DataFrame:
    """Groups of texts (``texts``: the number of the first row) as word keys and numbers, with the ids of their rows."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_groups(batch):
                keys, at, sizes = word_numbers(texts)
                values = keys, at.astype(np.min_scalar_type(len(keys))), sizes
                yield pa.RecordBatch.from_arrays(
                    [part.column("row")[:1], pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), part.column("doc_id")),
                     *(pa.array([v.tobytes()], pa.binary()) for v in values)], ["texts", "doc_ids", "words", "at", "sizes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(number, f"texts long, doc_ids array<{kind}>, words binary, at binary, sizes binary")


class _Wanted:
    """The counts that a group of texts needs from the parts of the filter, in the order of the parts."""

    def __init__(self, model: LanguageModel, words: bytes, at: bytes, sizes: bytes):
        self.keys, self.sizes = np.frombuffer(words, np.uint64), np.frombuffer(sizes, np.int64)
        numbers = np.frombuffer(at, np.min_scalar_type(len(self.keys))).astype(np.int64)
        self.first, self.second, self.pair = neighbours(numbers, self.sizes, len(self.keys))
        self.counts = exact_count(model.keys, model.counts, self.keys)
        rare = np.flatnonzero(self.counts == 0)
        order, self.word_ends = by_part(self.keys[rare], model.parts)
        self.rare = rare[order]
        self.pair_keys = pair_keys(self.keys[self.first], self.keys[self.second])
        self.order, self.pair_ends = by_part(self.pair_keys, model.parts)


def _probes(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """For each group of texts and part of the filter, the rare words and the pairs to look up."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, *values in rows_of(batch):
                own = _Wanted(shared.value, *values)
                rows = pa.RecordBatch.from_arrays(
                    [pa.array(range(shared.value.parts), pa.int32()), pa.array([group] * shared.value.parts, pa.int64()),
                     packed(own.keys[own.rare], own.word_ends), packed(own.pair_keys[own.order].astype("<u4"), own.pair_ends)],
                    ["part", "texts", "words", "pairs"])
                yield rows.filter(pa.array(np.diff(own.word_ends) + np.diff(own.pair_ends) > 0))

    return texts.select("texts", "words", "at", "sizes").mapInArrow(probe, "part int, texts long, words binary, pairs binary")


def _looked_up(probes: DataFrame, table: DataFrame) -> DataFrame:
    """Counts of words and levels of pairs for all probes: ``texts``, ``part``, ``counts``, ``levels``.

    Each part of the filter is sorted before its probes, so a task holds one
    part at a time and the probes stream past it.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for part, texts, words, pairs, counts, levels in rows_of(batch):
                if texts is None:
                    held, keys, exact = part, np.frombuffer(words, np.uint64), np.frombuffer(counts, np.int64)
                    seen = CountFilter(np.frombuffer(pairs, np.uint64), 1, levels)
                    continue
                words, pairs = np.frombuffer(words, np.uint64), np.frombuffer(pairs, "<u4").astype(np.uint64)
                # Nothing of the training texts may have fallen into a part.
                counts = exact_count(keys, exact, words) if part == held else np.zeros(len(words), np.int64)
                levels = seen.level(pairs) if part == held else np.zeros(len(pairs), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([texts]), pa.array([part], pa.int32()), pa.array([counts.tobytes()]), pa.array([levels.astype(np.uint8).tobytes()])],
                    ["texts", "part", "counts", "levels"])

    rows = probes.unionByName(table.drop("tokens", "distinct"), allowMissingColumns=True).select("part", "texts", "words", "pairs", "counts", "levels")
    return (rows.repartition("part").sortWithinPartitions("part", F.col("texts").asc_nulls_first())
            .mapInArrow(look_up, "texts long, part int, counts binary, levels binary"))


def score_texts(docs: DataFrame, model: LanguageModel, table: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    ``score`` is the log10 probability of the text when each word depends on
    the one before it, ``base_score`` that of smoothed exact word counts alone;
    ``n_known`` counts the tokens seen in training.  A null text is empty: one end token.  Every row gives a row,
    also with a repeated or null id; other columns are ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    texts = written(_numbered_texts(rows), "numbered-texts")
    found = written(_looked_up(_probes(texts, model), table), "looked-up-counts")
    found = found.groupBy("texts").agg(F.sort_array(F.collect_list(F.struct("part", "counts", "levels"))).alias("found"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        smooth = m.total + 0.5 * (m.distinct + 1)
        for batch in batches:
            for i, (*values, answers) in enumerate(rows_of(batch.select(range(1, batch.num_columns)))):
                own = _Wanted(m, *values)
                count, levels = own.counts, np.empty(len(own.order), np.int64)
                count[own.rare] = np.frombuffer(b"".join(a["counts"] for a in answers), np.int64)
                levels[own.order] = np.frombuffer(b"".join(a["levels"] for a in answers), np.uint8)
                alone, before = (count + 0.5) / smooth, count[own.first]
                pair_n = np.minimum(count_of(levels, 1), np.minimum(before, count[own.second]))
                # Single words keep their whole weight only after a word that training never saw.
                chance = np.where(before > 0, DISCOUNT * pair_n / np.maximum(before, 1) + (1 - DISCOUNT) * alone[own.second], alone[own.second])
                starts, word = np.cumsum(own.sizes) - own.sizes, own.second[own.pair]
                known, base, whole = (np.add.reduceat(v, starts) for v in (
                    (count > 0).astype(np.int64)[word], np.log10(alone)[word], np.log10(chance)[own.pair]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:i + 1].flatten(), pa.array(own.sizes), pa.array(known), pa.array(np.full(len(known), m.total)),
                     pa.array(base), pa.array(np.minimum(whole, 0.0))],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return texts.join(shuffled(found), "texts").select("doc_ids", "words", "at", "sizes", "found").mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
