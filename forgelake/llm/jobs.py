"""Named jobs of the training-data operators: each takes ``(spark, tables_dir)`` and returns a DataFrame.

Tokenizer files are read from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from forgelake.llm import alignment, byte_pairs, decontamination, html_text, language, packing, passages, scoring, simhash, tokens, topk
from forgelake.llm.common import documents, part_of, written
from forgelake.llm.runs import bounded_slices, list_column, row_ends
from forgelake.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@F.pandas_udf(LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """CRC-32 of token ids as little-endian 32-bit numbers."""
    return ids.map(lambda own: zlib.crc32(own.astype("<u4").tobytes()))


def groups_sha256(alignments: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aligned texts in parts, with the SHA-256 of their groups, written as ``a1,a2|b1;a3|b2,b3``; it is empty without tokens."""
    for batch in alignments:
        for part in bounded_slices(batch, "a_ids"):
            (a_ids, a_offsets), (b_ids, b_offsets), (a_groups, _), (b_groups, _) = (
                list_column(part.column(c)) for c in ("a_ids", "b_ids", "a_groups", "b_groups"))
            # A group's ids of the first tokenizer come first, so each id moves behind the other list's ids before it.
            a_ends, b_ends = np.cumsum(a_groups), np.cumsum(b_groups)
            a_at = np.arange(len(a_ids)) + np.repeat(b_ends - b_groups, a_groups)
            b_at = np.arange(len(b_ids)) + np.repeat(a_ends, b_groups)
            ids, marks = np.empty((2, len(a_ids) + len(b_ids)), np.int64)
            ids[a_at], ids[b_at], marks[:] = a_ids, b_ids, ord(",")
            marks[a_at[a_ends - 1]], marks[b_at[b_ends - 1]] = ord("|"), ord(";")
            # Every id as decimal digits and a mark.
            digits = np.where(ids > 0, np.floor(np.log10(np.maximum(ids, 1))).astype(np.int64), 0) + 1
            ends = row_ends(digits + 1)
            text = np.empty(ends[-1], np.uint8)
            text[ends[1:] - 1] = marks
            for place in range(int(digits.max(initial=0))):
                longer = digits > place
                text[ends[1:][longer] - 2 - place] = ids[longer] // 10**place % 10 + ord("0")
            data, cuts = text.tobytes(), ends[a_offsets + b_offsets].tolist()
            hashes = [hashlib.sha256(data[i:j - 1]).hexdigest() if j > i else "" for i, j in pairwise(cuts)]
            row, lists = alignment.in_parts(part)
            columns = {"row": part.column("row"), "doc_id": part.column("doc_id"), "n_a": pa.array(np.diff(a_offsets)),
                       "n_b": pa.array(np.diff(b_offsets)), "n_groups": part.column("a_groups").value_lengths().cast(pa.int64()),
                       "groups_sha256": pa.array(hashes, pa.string())}
            columns = {c: values.take(pa.array(row)) for c, values in columns.items()} | {"first": pa.array(np.diff(row, prepend=-1) > 0)}
            columns |= {c: lists[c] for c in alignment.LINKING}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _held_out(folds: int, fold: int) -> Column:
    return F.coalesce(part_of(F.col("doc_id"), folds) == fold, F.lit(False))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document is quoted from benchmark items, and a digest of their ids."""
    found = decontamination.benchmark_overlap(documents(spark, base), read_table(spark, base, "benchmark"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read_table(spark, base, "pages"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of training."""
    docs = documents(spark, base)
    model = language.fit(docs.where(~_held_out(4, 2)))
    return language.identify(docs, model).select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 2048 tokens, with a digest of each piece's tokens."""
    packed = packing.packed_documents(documents(spark, base), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", ids_crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document holds too."""
    return passages.repeated_passages(documents(spark, base))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the largest inner product."""
    return topk.top_k(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Language-model score of every document; a fifth of them is held out of training."""
    docs = documents(spark, base)
    fitted = scoring.fit(docs.where(~_held_out(5, 1)))
    return scoring.score_texts(docs, *fitted).withColumn("held_out", _held_out(5, 1)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token count of every document under a byte-level tokenizer."""
    return tokens.token_counts(documents(spark, base), tokenizer_file("byte_bpe_50k.json"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, base))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded by a multilingual byte-level tokenizer and decoded again, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(documents(spark, base), ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_documents(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two tokenizers cover each document, and how common its pairs of tokens are."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    docs = documents(spark, base).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    lists = ", ".join(f"{c} array<int>" for c in alignment.LINKING)
    # One function aligns and digests, so that each task has one worker with tokenizers in memory.
    parts = written(docs.mapInArrow(
        lambda batches: groups_sha256(alignment.aligned_batches(batches, *files, "text")),
        f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, groups_sha256 string, first boolean, {lists}"),
        "aligned-tokens")
    return parts.where("first").join(alignment.link_strengths(parts, "row"), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
