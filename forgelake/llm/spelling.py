"""Spelling variants: words that differ by one inserted, deleted or replaced character.

Two such words share the first half or the last half of the longer one.  Keys
made of these halves are dealt into tiles of a few hundred words, and each
tile compares all its words at once as matrices of code points: the lengths
of their common prefix and common suffix tell whether one edit separates them.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.llm.common import written

#: Latin letters, with the accented ones of U+00C0 to U+00FF.
WORD = r"[A-Za-zÀ-ÿ]+"
#: Words of a tile; a key that more words share is cut into blocks, and every two blocks make a tile.
TILE_WORDS = 512


def word_counts(docs: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5, pattern: str = WORD) -> DataFrame:
    """How often each word occurs in all texts: ``word``, ``n``.

    A to Z are lower-cased.  Words of fewer than ``least_length`` code points
    or ``least_count`` occurrences are left out; null texts have no words.
    """
    words = docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))).alias("word"))
    return (words.where(F.char_length("word") >= least_length)
            .groupBy(F.translate("word", ascii_uppercase, ascii_lowercase).alias("word")).agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def padded(points: np.ndarray, lengths: np.ndarray, pad: int, right: bool) -> np.ndarray:
    """Words as rows of a matrix, aligned left or right."""
    width = int(lengths.max())
    column = np.arange(width)
    held = column >= width - lengths[:, None] if right else column < lengths[:, None]
    matrix = np.full(held.shape, pad, points.dtype)
    matrix[held] = points
    return matrix


def shared_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every row of ``a`` and every row of ``b``, how many leading columns are equal."""
    equal = np.ones((len(a), len(b)), bool)
    length = np.zeros(equal.shape, np.int32)
    for k in range(min(a.shape[1], b.shape[1])):
        equal &= a[:, k, None] == b[None, :, k]
        if not equal.any():
            break
        length += equal
    return length


def one_edit_apart(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of every two words that one edit separates, in both orders."""
    lengths = np.array(list(map(len, words)))
    order = np.argsort(lengths, kind="stable")
    lengths = lengths[order]
    points = np.frombuffer("".join(words[i] for i in order).encode("utf-32-le"), np.uint32)
    known, points = np.unique(points, return_inverse=True)
    # Two marks beyond the letters pad the two sides, so that padding never matches.
    pads = len(known), len(known) + 1
    points = points.astype(np.min_scalar_type(pads[1]))
    ends = np.concatenate(([0], np.cumsum(lengths)))
    firsts, seconds, blocks, start = [], [], [], 0
    while start < len(words):
        # Sorted by length, so only a block of very long words is wide, and it has fewer rows.
        stop = min(start + TILE_WORDS, len(words))
        stop = max(start + 1, min(stop, start + (1 << 24) // int(lengths[stop - 1])))
        blocks.append(slice(start, stop))
        start = stop
    for i, a in enumerate(blocks):
        for b in blocks[i:]:
            if lengths[b.start] > lengths[a.stop - 1] + 1:
                break
            sides = [[padded(points[ends[s.start]:ends[s.stop]], lengths[s], pad, right) for s, pad in zip((a, b), pads, strict=True)]
                     for right in (False, True)]
            prefix = shared_length(*sides[0])
            suffix = shared_length(*(m[:, ::-1] for m in sides[1]))
            longer = np.maximum(lengths[a][:, None], lengths[b])
            near = (prefix + suffix >= longer - 1) & (prefix < longer) & (np.abs(lengths[a][:, None] - lengths[b]) <= 1)
            x, y = np.nonzero(near)
            x, y = order[x + a.start], order[y + b.start]
            firsts += [x] if a == b else [x, y]
            seconds += [y] if a == b else [y, x]
    return np.concatenate(firsts), np.concatenate(seconds)


def near_words(counts: DataFrame) -> DataFrame:
    """Every two words that one edit separates, in both orders: ``word``, ``near``, ``near_n``.

    ``counts`` has distinct words of two or more code points and is read several times.
    """
    # A word meets those as long as itself or shorter under its own length, and longer ones under theirs.
    halves = [F.expr(f"xxhash64('{side}', {size}, {side}(word, {part}))")
              for size in ("char_length(word)", "(char_length(word) + 1)")
              for side, part in (("left", f"int({size} / 2)"), ("right", f"{size} - int({size} / 2)"))]
    keyed = counts.select("word", "n", F.explode(F.array(*halves)).alias("key"))
    tiles = max(1, -(-4 * counts.count() // TILE_WORDS))
    hot = (keyed.groupBy("key").count().where(F.col("count") > TILE_WORDS)
           .select("key", F.ceil(F.col("count") / TILE_WORDS).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("word"), "blocks").cast("int")
    dealt = keyed.join(hot, "key", "left").select(
        "word", "n", F.when(F.col("blocks").isNull(), F.pmod("key", F.lit(tiles))).otherwise(F.col("key")).alias("key"), "blocks",
        F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("other"))
    dealt = dealt.select("word", "n", "key", F.least("other", F.coalesce(block, F.lit(0))).alias("low"),
                         F.greatest("other", F.coalesce(block, F.lit(0))).alias("high"))

    def compare(tile: pa.Table) -> pa.Table:
        words = tile.group_by("word").aggregate([("n", "max")])
        first, second = one_edit_apart(words.column("word").to_pylist())
        near = words.take(pa.array(second))
        return pa.table({"word": words.column("word").take(pa.array(first)), "near": near.column("word"), "near_n": near.column("n_max")})

    found = dealt.groupBy("key", "low", "high").applyInArrow(compare, "word string, near string, near_n long")
    # Two words can meet in several tiles.
    return found.repartition("word").groupBy("word", "near").agg(F.max("near_n").alias("near_n"))


def spelling_variants(counts: DataFrame, ratio: int = 5) -> DataFrame:
    """Group words with the more frequent spelling that they seem to be a variant of.

    ``counts`` has distinct words with their number ``n``.  A word's form is
    its near word of largest ``n`` (ties: the first in code-point order), if
    that is at least ``ratio`` times its own.  Columns: ``word``; ``form``
    (null if none); ``root``, the last of the forms that follow from the word,
    or itself; ``n``; ``n_near``, its near words; ``form_n``.
    """
    counts = written(counts.select("word", "n"), "word-counts")
    best = near_words(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near")).alias("best"))
    has_form = F.col("best.near_n") >= ratio * F.col("n")
    words = written(counts.join(best, "word", "left").select(
        "word", F.when(has_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("best.near_n")).alias("form_n")), "word-forms")
    roots = last_forms(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``root`` until a root has none itself; each pass doubles the steps taken.

    A form is several times as frequent as its word, so chains are short and have no cycles.
    """
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        forms = written(forms.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        if forms.where("moved").isEmpty():
            return forms.drop("moved")
