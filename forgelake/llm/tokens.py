"""Token counting and encoding with published tokenizer files.

A text is cut where the tokenizer is bound to cut too, so that a piece has
the same tokens alone as in the text.  Pieces repeat, so each task encodes a
piece once, in batches of bounded size, and sums or joins the results.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces whose tokens a Python worker keeps; others are encoded again when they come again.
KEPT_PIECES = 250_000
#: Text that a task holds as words at a time; a longer text is held alone.
BATCH_BYTES = 1 << 20
#: Pieces handed to the tokenizer at a time, whose results are large beside the ids taken from them.
ENCODED_BYTES = 64 << 10


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    import os

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def plain_letters(tokenizer) -> dict[int, str]:
    """What the merges see of each small Latin letter beyond ASCII, by code point; letters that are no single unit are left out."""
    out = {}
    for c in map(chr, range(0x80, 0x250)):
        if c.isalpha() and c.islower():
            shown = tokenizer.normalizer.normalize_str(c) if tokenizer.normalizer else c
            units = tokenizer.pre_tokenizer.pre_tokenize_str(shown) if tokenizer.pre_tokenizer else [(shown, None)]
            if len(units) == 1:
                out[ord(c)] = units[0][0]
    return out


class PieceEncoder:
    """Maps pieces to ``value(ids)`` and keeps those seen first."""

    def __init__(self, path: str, value: Callable):
        self.tokenizer, self.value, self.kept = load_tokenizer(path), value, {}
        self.letters = plain_letters(self.tokenizer)

    def of(self, pieces: Iterable[str]) -> dict:
        """A mapping that has every one of ``pieces``."""
        new = [p for p in pieces if p not in self.kept]
        if not new:
            return self.kept
        fresh, batch, size = {}, [], 0
        for p in new:
            batch.append(p)
            size += len(p)
            if size >= ENCODED_BYTES:
                fresh.update(self._encode(batch))
                batch, size = [], 0
        fresh.update(self._encode(batch))
        if len(self.kept) + len(fresh) <= KEPT_PIECES:
            self.kept.update(fresh)
            return self.kept
        return {p: self.kept[p] if p in self.kept else fresh[p] for p in pieces}

    def _encode(self, batch: list[str]):
        # A run of small Latin letters is one unit: the merges alone encode it.
        merge, whole = self.tokenizer.model.tokenize, []
        for p in batch:
            if p.isalpha() and p.islower() and (p.isascii() or self.letters.keys() >= {ord(c) for c in p if c > "\x7f"}):
                yield p, self.value([t.id for t in merge(p if p.isascii() else p.translate(self.letters))])
            else:
                whole.append(p)
        encoded = self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)
        yield from zip(whole, map(self.value, (e.ids for e in encoded)), strict=True)


@lru_cache(maxsize=4)
def piece_encoder(path: str, value: Callable) -> PieceEncoder:
    """One encoder for all tasks of a Python worker."""
    return PieceEncoder(path, value)


def text_groups(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Runs of a batch's rows with at most about ``BATCH_BYTES`` of text, and their texts (null: empty)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > BATCH_BYTES:
            rows = batch.slice(start, i - start)
            yield rows, [t or "" for t in rows.column(column).to_pylist()]
            start, total = i, 0
        total += size
    if start < len(sizes):
        rows = batch.slice(start)
        yield rows, [t or "" for t in rows.column(column).to_pylist()]


_SPACES_MEET = re.compile(r"\s\s|^\s|\s$")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def byte_level_pieces(text: str) -> list[str]:
    """Cut before every single space between two other characters.

    Byte-level tokenizers start a new unit there in any case: a space joins
    the word after it, and merges never cross units.
    """
    parts = _LONE_SPACE.split(text) if _SPACES_MEET.search(text) else text.split(" ")
    return [parts[0], *[" " + p for p in parts[1:]]]


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every text under a byte-level tokenizer file (``tokenizer``: a path that all workers can read).

    Columns: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``
    (more than ``limit`` tokens).  Null and empty texts have none; every row
    gives a row, repeated and null ids too; other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer, len)
        for batch in batches:
            for part, texts in text_groups(batch):
                cut = [byte_level_pieces(t) for t in texts]
                lengths = encoder.of(set().union(*cut))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64()),
                     pa.array([sum(map(lengths.__getitem__, pieces)) for pieces in cut], pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
