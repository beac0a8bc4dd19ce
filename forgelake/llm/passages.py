"""Repeated passages across documents, found by seeds, collinear chains and alignment.

Documents share a passage where rare word sequences (seeds) recur in the same
order.  Each seed is linked only to its first document, so a passage in many
documents costs one link each.  The links between two documents are chained
with gap costs through a Fenwick tree, and every chain is aligned word by
word, which lets a passage differ here and there.

The first document of a seed need not hold the rest of a passage.  Exact
repeats are therefore also looked up as a whole: where a longer word sequence
recurs, every sequence of the least length around it is linked to its own
first document.  Seeds that no passage found so far covers are then linked to
the nearest earlier document that holds them, which finds edited repeats whose
parts first occur in different documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelake.llm.common import numbered_rows, written
from forgelake.llm.tokens import text_groups
from forgelake.operators.joins import shuffled

SEED_WORDS = 5
WINDOW = 12  # of so many neighbouring word sequences, the one with the smallest hash is a seed
NEARBY = 100  # words between repeats of a seed that count as one run
GAP_COST = 0.05  # per word between two seeds of a chain, on either side
LEAST_CHAIN = 20  # words from the first seed to the last of a chain worth aligning
_WORD = re.compile("[^ \t\n\v\f\r]+")
SPAN = "doc_id, first_id, start, end, first_start, first_end"


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts (A-Z lower-cased), and the number of words of each."""
    tokens = [t.encode().lower().split() for t in texts]
    words = list(set().union(*tokens))
    place = dict(zip(words, range(len(words)), strict=True))
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    at = np.fromiter(map(place.__getitem__, chain.from_iterable(tokens)), np.int64, int(sizes.sum()))
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))[at], sizes


def sequence_values(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit value for every ``length`` neighbouring words."""
    n = max(len(hashes) - length + 1, 0)
    value = np.zeros(n, dtype=np.uint64)
    for i in range(length if n else 0):
        value = value * np.uint64(0x9E3779B97F4A7C15) + hashes[i:n + i]
    return (value ^ (value >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)


def seeds_of(hashes: np.ndarray, sizes: np.ndarray, length: int = SEED_WORDS,
             window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word position and value of every seed; texts too short for one window have none."""
    value = sequence_values(hashes, length)
    if len(value) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = np.lib.stride_tricks.sliding_window_view(value, window).argmin(axis=1) + np.arange(len(value) - window + 1)
    text = np.repeat(np.arange(len(sizes)), sizes)
    whole = text[:len(least)] == text[window + length - 2:]
    at = np.unique(least[whole])
    return text[at], at - (np.cumsum(sizes) - sizes)[text[at]], value[at]


def _numbered(text: np.ndarray, at: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Tell the repeats of a seed within ``NEARBY`` words of each other apart by their number.

    Otherwise all lines of a text that repeats one line would be linked to the
    same place of another such text, and form no chain.
    """
    order = np.lexsort((at, value, text))
    ordered = value[order]
    again = np.zeros(len(at), dtype=bool)
    again[1:] = (np.diff(text[order]) == 0) & (ordered[1:] == ordered[:-1]) & (np.diff(at[order]) <= NEARBY)
    place = np.arange(len(at))
    number = place - np.maximum.accumulate(np.where(again, 0, place))
    out = np.empty_like(value)
    out[order] = ordered ^ (number.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    return out


def _long_seed(least_words: int) -> tuple[int, int]:
    """Words and window of the long seeds: every ``least_words`` neighbouring words hold one."""
    length = max(3 * least_words // 5, 1)
    return length, least_words - length + 1


def find_seeds(docs: DataFrame, least_words: int) -> DataFrame:
    """``doc_id``, ``turn``, ``pos`` (word number), ``seed`` and ``long`` of every seed of ``docs`` (``doc_id``, ``turn``, ``text``)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_groups(batch):
                hashes, sizes = word_hashes(texts)
                for long in (False, True):
                    text, pos, value = seeds_of(hashes, sizes, *(_long_seed(least_words) if long else ()))
                    value = value if long else _numbered(text, pos, value)
                    yield pa.RecordBatch.from_arrays(
                        [*(part.column(c).take(pa.array(text)) for c in ("doc_id", "turn")), pa.array(pos, pa.int32()),
                         pa.array(value.view(np.int64)), pa.array([long] * len(pos), pa.bool_())],
                        ["doc_id", "turn", "pos", "seed", "long"])

    return docs.select("doc_id", "turn", "text").mapInArrow(find, "doc_id long, turn long, pos int, seed long, long boolean")


def _recurring(seeds: DataFrame) -> DataFrame:
    """The rows of ``seeds`` whose seed several documents hold.

    Most seeds occur once.  Two ids each are enough to tell, so only the few
    others are moved and stored again with their places.
    """
    held = seeds.groupBy("seed").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
    shared = written(held.where("a <> b").select("seed"), "shared-seeds")
    return written(seeds.join(shuffled(shared), "seed", "left_semi"), "recurring-seeds")


def _first_places(seeds: DataFrame) -> DataFrame:
    """``seed``, ``first_id`` and ``first_pos`` of the seeds that several documents hold.

    Written, so that joins with it know its size and can split a frequent seed.
    """
    found = seeds.groupBy("seed").agg(F.min(F.struct("turn", "doc_id", "pos")).alias("first"), F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
    return written(found.where("a <> b").select("seed", F.col("first.doc_id").alias("first_id"), F.col("first.pos").alias("first_pos")), "first-places")


def _nearest_places(places: DataFrame) -> DataFrame:
    """For each document with a seed, the nearest earlier document that holds it too.

    ``places``: ``seed``, ``turn``, ``doc_id``, ``pos``, ``open``.  Result: ``doc_id``,
    ``first_id``, ``pos``, ``first_pos`` of the open ones.  Places are sorted by
    range, so that the documents of a frequent seed spread over many tasks; the
    last document of a range precedes the first of the next.
    """
    held = places.groupBy("seed", "turn", "doc_id").agg(F.min("pos").alias("pos"), F.max("open").alias("open"))
    ranged = written(held.repartitionByRange("seed", "turn", "doc_id").withColumn("part", F.spark_partition_id()), "seed-places")
    place = F.struct("doc_id", "pos")
    lasts = ranged.groupBy("seed", "part").agg(F.max_by(place, F.struct("turn", "doc_id")).alias("last"))
    before = (lasts.withColumn("before", F.lag("last").over(Window.partitionBy("seed").orderBy("part")))
              .where("before is not null").select("seed", "part", "before"))
    near = F.coalesce(F.lag(place).over(Window.partitionBy("seed", "part").orderBy("turn", "doc_id")), F.col("before"))
    return (ranged.join(before, ["seed", "part"], "left").withColumn("near", near).where("open and near is not null")
            .select("doc_id", F.col("near.doc_id").alias("first_id"), "pos", F.col("near.pos").alias("first_pos")))


def _exact_repeats(docs: DataFrame, seeds: DataFrame, least_words: int) -> DataFrame:
    """Runs of words that an earlier document holds unchanged; ``seeds``: the long ones that recur.

    Each sequence of ``least_words`` words is linked to the first document
    with all of it; links that follow each other are one run.
    """
    _, window = _long_seed(least_words)
    wanted = seeds.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list("pos").alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_groups(batch):
                hashes, sizes = word_hashes(texts)
                value, start, row, at = sequence_values(hashes, least_words), 0, [], []
                for i, (found, size) in enumerate(zip(part.column("found").to_pylist(), sizes.tolist(), strict=True)):
                    own = np.unique(np.subtract.outer(np.array(found, np.int64), np.arange(window)))
                    own = own[(own >= 0) & (own <= size - least_words)]
                    row.append(np.full(len(own), i))
                    at.append((own, value[start + own]))
                    start += size
                pos, values = map(np.concatenate, zip(*at, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(pa.array(np.concatenate(row))) for c in ("doc_id", "turn")),
                     pa.array(pos, pa.int32()), pa.array(values.view(np.int64))], ["doc_id", "turn", "pos", "seed"])

    sequences = written(docs.join(wanted, docs["doc_id"] == wanted["id"]).select("doc_id", "turn", "text", "found")
                        .mapInArrow(cut, "doc_id long, turn long, pos int, seed long"), "repeated-sequences")
    linked = (sequences.join(shuffled(_first_places(sequences)), "seed").where("doc_id <> first_id")
              .select("doc_id", "first_id", "pos", (F.col("first_pos") - F.col("pos")).alias("shift")))
    in_turn = Window.partitionBy("doc_id", "first_id", "shift").orderBy("pos")
    runs = (linked.withColumn("run", F.col("pos") - F.dense_rank().over(in_turn)).groupBy("doc_id", "first_id", "shift", "run")
            .agg(F.min("pos").cast("long").alias("start"), (F.max("pos") - F.min("pos") + least_words).cast("long").alias("n_words")))
    return runs.select("doc_id", "start", "n_words", F.col("first_id").alias("source_id"), (F.col("start") + F.col("shift")).alias("source_start"),
                       F.col("n_words").alias("source_words"), F.lit(1.0).alias("similarity"))


def collinear_chains(links: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """Best chains of links ``(position here, position there)`` that rise on both sides.

    A link adds ``SEED_WORDS``, each word between two links costs ``GAP_COST``.
    The Fenwick tree holds, by position there, the best end so far, with its
    own share of the gap cost added, so that ends compare regardless of the
    next link.  Returns first and last positions: here, here, there, there.
    """
    links = sorted(set(links), key=lambda x: (x[0], -x[1]))
    rank = {r: i + 1 for i, r in enumerate(sorted({r for _, r in links}))}
    tree = [(-1.0, -1)] * (len(rank) + 1)
    score, before = [], []
    for i, (q, r) in enumerate(links):
        best, at = (-1.0, -1), rank[r] - 1
        while at:
            best = max(best, tree[at])
            at &= at - 1
        joined = best[0] - GAP_COST * (q + r)
        score.append(SEED_WORDS + max(joined, 0.0))
        before.append(best[1] if joined > 0 else -1)
        end, at = (score[i] + GAP_COST * (q + r), i), rank[r]
        while at < len(tree):
            tree[at] = max(tree[at], end)
            at += at & -at
    out, used = [], [False] * len(links)
    for i in sorted(range(len(links)), key=lambda i: -score[i]):
        if used[i]:
            continue
        first = j = i
        while j >= 0 and not used[j]:
            used[j], first, j = True, j, before[j]
        if first != i:
            out.append((links[first][0], links[i][0], links[first][1], links[i][1]))
    return out


def _chains(linked: DataFrame) -> DataFrame:
    """Chain the links of each pair of documents (``doc_id``, ``first_id``, ``links``); ends are exclusive."""

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, first, links in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for a, b, c, d in collinear_chains([(x["pos"], x["first_pos"]) for x in links]):
                    if b + SEED_WORDS - a >= LEAST_CHAIN:
                        rows.append((doc, first, a, b + SEED_WORDS, c, d + SEED_WORDS))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], SPAN.split(", "))

    return linked.mapInArrow(chained, " long, ".join(SPAN.split(", ")) + " long")


def _region_words(docs: DataFrame, regions: DataFrame, margin: int) -> DataFrame:
    """Hashes of the words in each region and ``margin`` words around it: ``id``, ``a``, ``b``, ``left`` (first word held), ``words``."""
    wanted = regions.distinct().groupBy("id").agg(F.collect_list(F.struct("a", "b")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_groups(batch):
                hashes, sizes = word_hashes(texts)
                rows, start = [], 0
                for doc, spans, size in zip(part.column("id").to_pylist(), part.column("spans").to_pylist(), sizes.tolist(), strict=True):
                    own = (hashes[start:start + size] >> np.uint64(32)).astype("<u4")
                    start += size
                    for s in spans:
                        left = max(s["a"] - margin, 0)
                        rows.append((doc, s["a"], s["b"], left, own[left:s["b"] + margin].tobytes()))
                kinds = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["id", "a", "b", "left", "words"])

    return (docs.join(wanted, docs["doc_id"] == wanted["id"]).select("id", "text", "spans")
            .mapInArrow(cut, "id long, a long, b long, left long, words binary"))


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence; one integer holds a whole row of the table."""
    if len(a) == len(b):
        same = int(np.count_nonzero(a == b))
        if same >= 0.95 * len(a):
            return same
    places: dict[int, int] = {}
    for i, w in enumerate(a.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for w in b.tolist():
        met = row & places.get(w, 0)
        row = ((row + met) | (row - met)) & full
    return len(a) - row.bit_count()


def _grown(a: np.ndarray, b: np.ndarray) -> int:
    """How far two sequences run alike from their start, bridging single differences."""
    n = min(len(a), len(b))
    gain = np.cumsum(np.where(a[:n] == b[:n], 1, -3))
    return int(gain.argmax()) + 1 if n and gain.max() > 0 else 0


def align(a: np.ndarray, a_span: tuple[int, int], b: np.ndarray, b_span: tuple[int, int]) -> tuple[int, int, int, int, float]:
    """Extend a chain's spans to where the words stop agreeing; returns both spans and their similarity.

    Similarity: common words in order, over the longer span's length.
    """
    left = _grown(a[:a_span[0]][::-1], b[:b_span[0]][::-1])
    right = _grown(a[a_span[1]:], b[b_span[1]:])
    a0, a1, b0, b1 = a_span[0] - left, a_span[1] + right, b_span[0] - left, b_span[1] + right
    return a0, a1, b0, b1, common_words(a[a0:a1], b[b0:b1]) / max(a1 - a0, b1 - b0)


def repeated_passages(docs: DataFrame, least_words: int = 50, similarity: float = 0.8, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Passages of at least ``least_words`` words that an earlier document (smaller id) holds too.

    Columns: ``doc_id``, ``start`` and ``n_words`` (in words between ASCII white
    space), ``source_id``, ``source_start``, ``source_words``, ``similarity``.
    Passages of one document can overlap, when they come from several sources.

    Texts may differ in the case of A-Z and in up to 1 - ``similarity`` of the
    words.  Documents without repeats have no row; null ids and null texts take
    no part; rows with the same id are one document, which is not compared with
    itself.
    """
    own_id = F.col(doc_id).cast("long")
    return _repeats(docs.select(own_id.alias("doc_id"), own_id.alias("turn"), F.col(text).alias("text")), least_words, similarity)


def _repeats(docs: DataFrame, least_words: int, similarity: float) -> DataFrame:
    """``repeated_passages`` of ``docs`` (``doc_id``, ``turn``, ``text``); a smaller ``turn``, then a smaller id, is earlier."""
    docs = docs.where("doc_id is not null and text is not null")
    found = written(find_seeds(docs, least_words), "seeds")
    seeds = _recurring(found.where("not long").drop("long"))
    linked = seeds.join(shuffled(_first_places(seeds)), "seed")
    near = _aligned_links(docs, linked.where("doc_id <> first_id"), least_words, similarity)
    exact = _exact_repeats(docs, _recurring(found.where("long").drop("long")), least_words)
    held = near.select(F.col("doc_id").alias("id"), F.col("source_id").alias("source"), F.col("start").alias("a"), (F.col("start") + F.col("n_words")).alias("b"))
    inside = ((F.col("doc_id") == F.col("id")) & (F.col("source_id") == F.col("source")) & (F.col("start") >= F.col("a"))
              & (F.col("start") + F.col("n_words") <= F.col("b")))
    passages = written(near.union(exact.join(held, inside, "left_anti")), "first-passages")

    covered = passages.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set(F.struct("start", "n_words")).alias("spans"))
    within = F.exists("spans", lambda s: (F.col("pos") >= s["start"]) & (F.col("pos") + SEED_WORDS <= s["start"] + s["n_words"]))
    places = written(linked.join(covered, F.col("doc_id") == F.col("id"), "left")
                     .select("seed", "turn", "doc_id", "pos", ((F.col("doc_id") != F.col("first_id")) & ~F.coalesce(within, F.lit(False))).alias("open")),
                     "repeated-seeds")
    nearest = _nearest_places(places.join(places.where("open").select("seed").distinct(), "seed", "left_semi"))
    return passages.union(_aligned_links(docs, nearest, least_words, similarity)).distinct()


def _aligned_links(docs: DataFrame, linked: DataFrame, least_words: int, similarity: float) -> DataFrame:
    """Passages along the chains of links (``doc_id``, ``first_id``, ``pos``, ``first_pos``), aligned word by word."""
    linked = (linked.groupBy("doc_id", "first_id").agg(F.collect_list(F.struct("pos", "first_pos")).alias("links"))
              .where(F.size("links") > 1))
    spans = written(_chains(linked), "chains")

    own = spans.select(F.col("doc_id").alias("id"), F.col("start").alias("a"), F.col("end").alias("b"))
    there = spans.select(F.col("first_id").alias("id"), F.col("first_start").alias("a"), F.col("first_end").alias("b"))
    # A chain's ends are looked for within ``least_words``; what runs on unchanged for longer is an exact repeat.
    words = written(_region_words(docs, own.union(there), least_words), "chain-words")
    here = words.toDF("doc_id", "start", "end", "left", "words")
    there = words.toDF("first_id", "first_start", "first_end", "first_left", "first_words")
    pairs = spans.join(here, ["doc_id", "start", "end"]).join(there, ["first_id", "first_start", "first_end"])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, first_id, a0, a1, b0, b1, left, first_left, a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                a0, a1, b0, b1, alike = align(np.frombuffer(a, "<u4"), (a0 - left, a1 - left),
                                              np.frombuffer(b, "<u4"), (b0 - first_left, b1 - first_left))
                if a1 - a0 >= least_words and alike >= similarity:
                    rows.append((doc, a0 + left, a1 - a0, first_id, b0 + first_left, b1 - b0, alike))
            if rows:
                *numbers, alike = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in numbers), pa.array(alike)], names)

    names = ["doc_id", "start", "n_words", "source_id", "source_start", "source_words", "similarity"]
    return written(pairs.select(*SPAN.split(", "), "left", "first_left", "words", "first_words").mapInArrow(
        aligned, ", ".join(f"{n} {'double' if n == 'similarity' else 'long'}" for n in names)).distinct(), "aligned-passages")


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the given spans (start, length); white space between kept words stays."""
    gone: set[int] = set()
    for start, size in spans:
        gone.update(range(start, start + size))
    kept, at = [], 0
    for i, m in enumerate(_WORD.finditer(text)):
        if i in gone:
            kept.append(text[at:m.start()] if i - 1 not in gone else "")
            at = m.end()
    return "".join([*kept, text[at:]]).strip()


def without_repeats(docs: DataFrame, least_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Cut repeated passages out of all documents but the first that holds them.

    Documents that nothing is left of go; the others keep their columns, with
    ``n_chars`` following the text where there is such a column.  Every row is
    a document of its own, also with a repeated or null id; null ids come last.
    """
    names = docs.columns
    docs, key = numbered_rows(docs, "keyed-documents")
    turn = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    found = _repeats(docs.select(F.col(key).alias("doc_id"), turn.alias("turn"), "text"), least_words, similarity).groupBy(F.col("doc_id").alias("cut_id")).agg(
        F.collect_list(F.struct("start", "n_words")).alias("spans"))
    found = written(found, "repeats")
    cut = F.udf(lambda text, spans: cut_words(text, [(s["start"], s["n_words"]) for s in spans]) if text else text, "string")
    joined = docs.join(found, docs[key] == found["cut_id"], "left")
    columns = {c: docs[c] for c in names}
    untouched = joined.where(found["spans"].isNull()).select(*columns.values())
    columns["text"] = cut(docs["text"], found["spans"]).alias("text")
    touched = joined.where(found["spans"].isNotNull()).select(*columns.values()).where("text <> ''")
    if "n_chars" in columns:
        touched = touched.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return untouched.union(touched)
