"""Best-fit packing of tokenised documents into training sequences.

Documents are cut into pieces no longer than a sequence.  Pieces are dealt
into groups of bounded size; each group is packed on its own: a best-fit
start, then a local search that empties the emptiest sequences into the gaps
of the others.
"""

from __future__ import annotations

import re
import struct
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.llm.common import written
from forgelake.llm.tokens import piece_encoder, text_groups

_CONTROL_SEPARATORS = re.compile("[\x1c-\x1f]")
_NOT_PLAIN_LATIN = re.compile("[^\x00-\x1b\x20-\u024f]")
_CLOSING_MARK = re.compile(r"[.,](?<=[A-Za-z].)(?=\s)")
_CLOSING_MARKS = re.compile(r"[!-&(-/:-@\[-^`{-~](?<=[^\W\d_].)[!-&(-/:-@\[-^`{-~]*(?!\S)")
_PLAIN_SPACES = re.compile(r"[ \t\n\r]+")


def id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def spaced_pieces(text: str) -> list[str]:
    """Cut at white space, which lower-casing word tokenizers drop, and before marks that end a word.

    ``str.split`` also cuts at four control characters that those tokenizers
    keep.  Lower-casing Latin texts first leaves fewer different pieces; other
    scripts have letters whose small form depends on their neighbours, and
    marks that join a letter.  Special tokens (``<|...|>``) are told apart by case.
    """
    if "<|" not in text and not _NOT_PLAIN_LATIN.search(text):
        return _CLOSING_MARKS.sub(r" \g<0>", text.lower()).split()
    text = _CLOSING_MARK.sub(r" \g<0>", text)
    return text.split() if not _CONTROL_SEPARATORS.search(text) else _PLAIN_SPACES.split(text)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, separator_id: int = 0,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every tokenised document, closed by ``separator_id``, into pieces of ``capacity`` tokens.

    ``tokenizer``: file of a tokenizer that drops white space.  Columns:
    ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (the
    tokens); only a last piece is shorter than ``capacity``.  A null or empty text is the separator alone.  Every row
    gives its own pieces, also with a repeated or null id.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    end, width = id_bytes([separator_id]), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer, id_bytes)
        for batch in batches:
            for part, texts in text_groups(batch):
                words = [spaced_pieces(t) for t in texts]
                ids = encoder.of(set().union(*words))
                row, piece, length, streams = [], [], [], []
                for i, own in enumerate(words):
                    stream = b"".join([*map(ids.__getitem__, own), end])
                    streams.append(stream)
                    for k, at in enumerate(range(0, len(stream), width)):
                        row.append(i)
                        piece.append(k)
                        length.append(min(len(stream) - at, width) // 4)
                tokens = pa.array(np.frombuffer(b"".join(streams), "<i4"))
                ends = pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array([k * capacity for k in piece], pa.int64()), pa.array(length, pa.int64()), pa.ListArray.from_arrays(ends, tokens)],
                    ["doc_id", "piece", "start", "length", "ids"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids array<int>")


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for each length: longest first, each into the fullest bin that still has room."""
    bins = np.empty(len(lengths), dtype=np.int64)
    open_bins: dict[int, list[int]] = defaultdict(list)
    room = np.zeros(capacity + 1, dtype=bool)  # room[g]: some bin has a gap of g
    made = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        gap = size + int(room[size:].argmax())
        if room[gap]:
            b = open_bins[gap].pop()
            room[gap] = bool(open_bins[gap])
        else:
            b, gap = made, capacity
            made += 1
        bins[i] = b
        if gap > size:
            open_bins[gap - size].append(b)
            room[gap - size] = True
    return bins


def _better_exchange(lengths, bins, fill, source, capacity):
    """The exchange of up to two pieces for one that takes most out of ``source``, or None.

    Moving ``d`` tokens from a bin to one at least as full raises the sum of
    squared fills, so more is better.  Returns (pieces out, pieces in, bin).
    """
    own = np.flatnonzero(bins == source)
    others = np.flatnonzero(bins != source)
    gaps = np.where(fill >= fill[source], capacity - fill, 0)  # only fuller bins may gain
    best = (0, None)
    for a in own[np.argsort(-lengths[own], kind="stable")]:
        size = int(lengths[a])
        if size <= best[0]:
            break
        open_to = np.flatnonzero((gaps >= size) & (fill > 0))
        open_to = open_to[open_to != source]
        if len(open_to):  # a move: nothing comes back
            best = (size, ([a], [], int(open_to[gaps[open_to].argmin()])))
            continue
        given = size - lengths[others]
        given = np.where((given > 0) & (given <= gaps[bins[others]]), given, 0)
        if len(given) and given.max() > best[0]:
            b = others[given.argmax()]
            best = (int(given.max()), ([a], [b], int(bins[b])))
    # Two for one: a pair of the source's pieces for one longer-or-equal piece elsewhere.
    longest = own[np.argsort(-lengths[own], kind="stable")][:16]
    for i, a in enumerate(longest):
        for c in longest[i + 1:]:
            given = int(lengths[a] + lengths[c]) - lengths[others]
            given = np.where((given > 0) & (given <= gaps[bins[others]]), given, 0)
            if len(given) and given.max() > best[0]:
                b = others[given.argmax()]
                best = (int(given.max()), ([a, c], [b], int(bins[b])))
    return best[1]


def empty_bins(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Local search: exchange pieces so that the emptiest bins run empty.

    Ends when the bins are as few as the tokens allow, or when no exchange
    out of an underfull bin into a fuller one is left.
    """
    bins = bins.copy()
    fill = np.bincount(bins, weights=lengths).astype(np.int64)
    fewest = -(-int(lengths.sum()) // capacity)
    stuck = np.zeros(len(fill), dtype=bool)
    while np.count_nonzero(fill) > fewest:
        source = int(np.where((fill > 0) & ~stuck, fill, capacity + 1).argmin())
        if stuck[source] or fill[source] in (0, capacity):
            break
        underfull = (fill[bins] < capacity)
        index = np.flatnonzero(underfull)
        found = _better_exchange(lengths[index], bins[index], fill, source, capacity)
        if found is None:
            stuck[source] = True
            continue
        out, back, target = index[found[0]], index[found[1]] if found[1] else [], found[2]
        bins[out], bins[back] = target, source
        given = int(lengths[out].sum() - (lengths[back].sum() if len(back) else 0))
        fill[source] -= given
        fill[target] += given
        stuck &= fill > capacity - fill[source]  # their pieces may fit into the gap made
    return bins


def pack_pieces(pieces: DataFrame, capacity: int = 2048, group_size: int = 20_000) -> DataFrame:
    """Pack pieces into sequences of at most ``capacity`` tokens; adds ``sequence_id`` and ``offset``.

    ``pieces`` has a ``length`` from 1 to ``capacity``; all its columns stay.
    ``group_size`` is the number of pieces that one task packs at a time; each
    group can leave one sequence part empty.  Rows must come from files, so
    that a retried task sees the same groups.
    """
    groups = -(-pieces.count() // group_size) or 1
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long"

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy(np.int64)
        bins = empty_bins(lengths, best_fit(lengths, capacity), capacity)
        order = np.argsort(bins, kind="stable")
        sizes, bins = lengths[order], bins[order]
        ends = np.cumsum(sizes)
        first = np.searchsorted(bins, bins)
        out = group.iloc[order].drop(columns="pack_group")
        out["sequence_id"] = (int(group["pack_group"].iloc[0]) << 32) + bins
        out["offset"] = ends - sizes - (ends - sizes)[first]
        return out

    return dealt.groupBy("pack_group").applyInPandas(pack, schema)


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Tokenise, cut and pack whole documents; see ``token_pieces`` and ``pack_pieces``.

    A sequence is the ``ids`` of its pieces in the order of ``offset``.
    """
    pieces = written(token_pieces(docs, tokenizer, capacity).withColumn("piece_row", F.monotonically_increasing_id()), "token-pieces")
    # Only lengths are needed to pack; the tokens meet their places afterwards.
    places = written(pack_pieces(pieces.select("piece_row", "length"), capacity).drop("length"), "piece-places")
    return pieces.join(places, "piece_row").drop("piece_row")
