"""SimHash near-duplicates with the generalised pigeonhole principle.

Two 64-bit fingerprints within ``d`` bits agree closely on at least one group
of bits: if the groups' thresholds ``t`` satisfy sum(t + 1) = d + 1, some group
differs in at most its own ``t`` bits.  Correlated bits share a group, and a
dynamic programme gives each group the threshold that keeps the expected
number of probes and candidates lowest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.llm.common import numbered_rows, written
from forgelake.llm.components import connected_components
from forgelake.llm.tokens import text_groups
from forgelake.operators.joins import shuffled

BITS = 64


def fingerprint(text: str, shingle: int = 3) -> int:
    """Majority bits of the XXH64 values (seed 42) of all word shingles, repeats included; signed 64-bit.

    Words are split at ASCII white space and lower-cased in A-Z.  Fewer words
    than ``shingle`` are one shingle; a text without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, last = b" ".join(words), min(shingle, len(words)) - 1
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[:len(words) - last].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[last:].tolist(), strict=True)], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        octets = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fp`` (signed 64-bit) of every row; a null text counts as empty."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_groups(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([fingerprint(t, shingle) for t in texts], pa.int64())], ["doc_id", "fp"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"doc_id {kind}, fp long")


def joint_ones(prints: DataFrame) -> np.ndarray:
    """64 x 64 counts of fingerprints that have both bits set; the diagonal counts single bits."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS), dtype=np.int64)
        for batch in batches:
            octets = batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(octets, axis=1, bitorder="little").astype(np.float32)
            total += np.rint(bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS), pa.int32()), pa.array(total.ravel())], ["cell", "n"])

    joint = np.zeros(BITS * BITS, dtype=np.int64)
    for r in prints.select("fp").mapInArrow(compute, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        joint[r["cell"]] = r["n"]
    return joint.reshape(BITS, BITS)


def group_bits(joint: np.ndarray, total: int, groups: int) -> list[list[int]]:
    """Deal the bits into equal groups, each grown by the bit most correlated with its members."""
    p = joint.diagonal() / max(total, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    related = np.abs(joint / max(total, 1) - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, out = set(range(BITS)), []
    for g in range(groups):
        members = [max(free, key=lambda b: (related[b, sorted(free)].sum(), -b))]
        free.remove(members[0])
        while len(members) < BITS * (g + 1) // groups - BITS * g // groups:
            nearest = max(free, key=lambda b: (related[b, members].sum(), -b))
            members.append(nearest)
            free.remove(nearest)
        out.append(sorted(members))
    return out


def allot_thresholds(ones_share: np.ndarray, groups: list[list[int]], total: int, distance: int) -> list[int]:
    """Thresholds (-1: group not probed) with sum(t + 1) = distance + 1 and the least expected work.

    A group's work is its probes plus the pairs expected within its
    threshold, were its bits independent.
    """
    plans = {0: (0.0, [])}  # distance spent so far: (work, thresholds)
    for bits in groups:
        within = np.zeros(distance + 2)  # chance that a pair differs in exactly so many of the bits
        within[0] = 1.0
        for p in ones_share[bits]:
            differ = 2 * p * (1 - p)
            within[1:] = within[1:] * (1 - differ) + within[:-1] * differ
            within[0] *= 1 - differ
        work = [0.0] + [total * sum(comb(len(bits), k) for k in range(t + 1)) + total * total * within[:t + 1].sum()
                        for t in range(distance + 1)]
        merged: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in plans.items():
            for units in range(distance + 2 - spent):
                option = (cost + work[units], [*chosen, units - 1])
                if spent + units not in merged or option < merged[spent + units]:
                    merged[spent + units] = option
        plans = merged
    return plans[distance + 1][1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_pairs(prints: DataFrame, distance: int = 3, groups: int = 2) -> DataFrame:
    """Links ``(a, b)`` between different fingerprints at most ``distance`` bits apart; ``prints``: distinct ``fp``."""
    total = prints.count()
    joint = joint_ones(prints)
    bit_groups = group_bits(joint, total, groups)
    thresholds = allot_thresholds(joint.diagonal() / max(total, 1), bit_groups, total, distance)
    index, probes = [], []
    for g, (bits, threshold) in enumerate(zip(bit_groups, thresholds, strict=True)):
        if threshold < 0:
            continue
        own = F.col("fp").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))
        flips = [_signed(sum(1 << b for b in chosen)) for k in range(threshold + 1) for chosen in combinations(bits, k)]
        index.append(prints.select(F.lit(g).alias("g"), own.alias("key"), F.col("fp").alias("b")))
        # Of two fingerprints that differ in this group, only the one with the smaller value probes.
        probes.append(prints.select("fp", own.alias("own"), F.explode(F.array(*map(F.lit, flips))).alias("flip"))
                      .select(F.lit(g).alias("g"), F.col("own").bitwiseXOR(F.col("flip")).alias("key"), F.col("fp").alias("a"), "own")
                      .where("key >= own").drop("own"))
    close = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance) & (F.col("a") != F.col("b"))
    found = reduce(DataFrame.union, probes).join(shuffled(reduce(DataFrame.union, index)), ["g", "key"]).where(close)
    return found.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked: ``doc_id``, ``fingerprint`` (hex), ``component_id``.

    Fingerprints at most ``distance`` bits apart are linked; ``component_id``
    is the smallest id that links can reach.  Texts without words share the
    fingerprint zero.  Every row gives a row; a null id belongs to its group
    but names none, so a group of null ids only has a null ``component_id``.
    """
    prints = written(fingerprints(docs, shingle, doc_id, text), "fingerprints")
    distinct = written(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_pairs(distinct, distance))
    rooted = distinct.join(shuffled(roots), F.col("fp") == F.col("node"), "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = written(rooted.join(shuffled(names), "root").select("fp", "component_id"), "fingerprint-components")
    return prints.join(shuffled(named), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Keep the row with the smallest id of every near-duplicate group; columns stay as they are.

    Rows are told apart by a key of their own, so repeated and null ids do not
    tie texts together.  A null id comes after all others.
    """
    docs, key = numbered_rows(docs, "keyed-documents")
    ranked = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col(key).alias("row"))
    groups = near_duplicates(docs.select(ranked.alias("doc_id"), "text"), shingle, distance)
    copies = written(groups.where("doc_id.row <> component_id.row").select(F.col("doc_id.row").alias("copy")), "near-copies")
    return docs.join(copies, docs[key] == copies["copy"], "left_anti").drop(key)
