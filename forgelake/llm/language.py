"""Language identification by known words, backing off to character n-grams.

For every language the model holds log frequencies of words and of character
n-grams.  A word that some language knows is scored by the word table; any
other word is scored by its longest known n-grams, shortening them until the
whole word is covered.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.llm.tokens import load_tokenizer, piece_encoder, text_groups

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
UNDETERMINED = "und"
#: Words whose scores a task keeps; others are scored again when they come again.
KEPT_WORDS = 150_000


def letters(text: str) -> list[str]:
    """Runs of letters with their vowel signs and accents, lower-cased."""
    return _WORD.findall(text.lower())


def _grams(word: str, n: int) -> list[str]:
    padded = f" {word} "
    return [padded[i:i + n] for i in range(len(padded) - n + 1)]


@dataclass
class LanguageModel:
    """``words`` and ``grams`` map to rows of log probabilities, with a column per language."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray
    longest: int

    def word_score(self, word: str) -> np.ndarray:
        known = self.words.get(word)
        if known is not None:
            return self.word_scores[known]
        for n in range(self.longest, 0, -1):
            found = [g for g in map(self.grams.get, _grams(word, n)) if g is not None]
            if found:  # the mean keeps a long unseen word from outweighing known ones
                return self.gram_scores[found].mean(axis=0)
        return np.zeros(len(self.languages))


def _tables(counts: dict[str, Counter], languages: list[str], least: int) -> tuple[dict[str, int], np.ndarray]:
    """Row numbers and smoothed log frequencies of everything seen ``least`` times in some language."""
    kept = sorted({k for c in counts.values() for k, n in c.items() if n >= least})
    columns = []
    for lang in languages:
        own = counts[lang]
        total = sum(own.values()) + 0.5 * (len(kept) + 1)
        columns.append([math.log((own.get(k, 0) + 0.5) / total) for k in kept])
    return {k: i for i, k in enumerate(kept)}, np.array(columns).T.reshape(len(kept), len(languages))


def fit(labelled: DataFrame, sample_rows: int = 8_000, least: int = 3, longest: int = 4,
        text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit on about ``sample_rows`` labelled rows at most, an equal share for every language, chosen by a hash of their text.

    A language with fewer rows than its share is used whole, so a rare one stays
    in the model however large the table.  Rows without text or language are not
    used.  ``least``: occurrences that make a word known; ``longest``: of the
    character n-grams.  Word and n-gram counts are summed by Spark; only those of
    the sample reach the driver.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"))
    sizes = rows.groupBy(F.col("lang").alias("code")).agg(F.count(F.lit(1)).alias("n"))
    share = sample_rows / max(sizes.count(), 1)
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    # At least one row in a million stays of any language; the join only drops rows, before their texts are counted.
    # The sizes, a row for each language, go to the texts, which would all be shuffled otherwise.
    rows = rows.join(F.broadcast(sizes), F.col("lang") == F.col("code")).where(place < F.ceil(F.lit(share * 1_000_000) / F.col("n"))).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter = Counter()
        for batch in batches:
            for part, texts in text_groups(batch):
                for code, body in zip(part.column("lang").to_pylist(), texts, strict=True):
                    totals.update((code, w) for w in letters(body))
        langs, words = zip(*totals, strict=True) if totals else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(list(totals.values()), pa.int64())],
            ["lang", "word", "n"])

    words: dict[str, Counter] = {}
    for r in rows.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).collect():
        words.setdefault(r["lang"], Counter())[r["word"]] = r["n"]
    grams = {code: Counter() for code in words}
    for code, own in words.items():
        for word, n in own.items():
            for size in range(1, longest + 1):
                for g in _grams(word, size):
                    grams[code][g] += n
    languages = sorted(words)
    return LanguageModel(languages, *_tables(words, languages, least), *_tables(grams, languages, least), longest)


class _Predictor:
    """Scores texts and keeps the scores of words that come again."""

    def __init__(self, model: LanguageModel):
        # A reused worker may still hold the tokenizer and pieces of an earlier job.
        piece_encoder.cache_clear()
        load_tokenizer.cache_clear()
        self.model, self.numbers = model, {}
        self.table = np.zeros((1024, len(model.languages)))

    def predict(self, text: str) -> tuple[str, float]:
        words = letters(text)
        if not words or not self.model.languages:
            return UNDETERMINED, 0.0
        if len(self.numbers) > KEPT_WORDS:
            self.numbers = {}
        for w in set(words).difference(self.numbers):
            if len(self.numbers) == len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.table[len(self.numbers)] = self.model.word_score(w)
            self.numbers[w] = len(self.numbers)
        mean = self.table[np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))].mean(axis=0)
        odds = np.exp((mean - mean.max()) * min(len(words), 20))
        return self.model.languages[int(mean.argmax())], float(1 / odds.sum())


def identify(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Predict the language of every whole text: ``doc_id``, ``lang_pred``, ``score``.

    ``score`` is the winner's share of the probability, given the text's mean
    evidence for up to 20 words.  Texts that are null or hold no letter get
    ``und`` with score 0, as does every text under a model without languages;
    ties go to the language that sorts first.  Every row gives a row.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the fitted sample

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor = _Predictor(shared.value)
        for batch in batches:
            for part, texts in text_groups(batch):
                names, scores = zip(*map(predictor.predict, texts), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    ["doc_id", "lang_pred", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Keep the rows whose ``text`` is in some language of the model; columns stay as they are.

    A model without languages, fitted on rows without labels, can tell nothing
    apart: every text that holds a letter stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor = _Predictor(shared.value)
        for batch in batches:
            for part, texts in text_groups(batch):
                if shared.value.languages:
                    kept = [predictor.predict(t)[0] != UNDETERMINED for t in texts]
                else:
                    kept = [bool(letters(t)) for t in texts]
                yield part.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
