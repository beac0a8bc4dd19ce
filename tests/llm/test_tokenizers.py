"""Byte-level BPE and token alignment against the tokenizers' own libraries, on whole texts."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from forgelake.llm import alignment, byte_pairs, jobs

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def odd_texts() -> list[str | None]:
    """Made-up texts: empty ones, runs of spaces, several scripts, special strings, long units."""
    rng = random.Random(3)
    parts = ["the", " ", "  ", "\n", "naïve", "'s", "don't", "12,5", "世界", "\U0001F600", "<|endoftext|>", "<s>", "<0x0A>", "▁", "\x00",
             "\xa0", "thndionth", "aaaa", "ab", "_", "é", "　", "हिन्दी", "."]
    return [None, "", " ", "\n\n", "a", " a ", "x" * 700 + "y", "ab" * 900, " " * 1100 + "z", "word " * 3000,
            *("".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(1, 40))) for _ in range(150))]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i if i % 9 else None, t, i) for i, t in enumerate(odd_texts())]
    spark.createDataFrame([*rows, rows[12]], "doc_id long, text string, ids long").repartition(5).write.parquet(f"{folder}/documents.parquet")
    return folder


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_encoding_equals_tiktoken_and_decodes_back(spark, tables):
    import tiktoken

    with open(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    whole = tiktoken.Encoding("whole", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = Counter()
    for r in spark.read.parquet(f"{tables}/documents.parquet").collect():
        ids = whole.encode_ordinary(r.text or "")
        want[r.doc_id, len(ids), sha(",".join(map(str, ids)).encode()), sha((r.text or "").encode())] += 1
    assert Counter(map(tuple, jobs.encoded_documents(spark, tables).collect())) == want


def test_ids_outside_the_vocabulary_decode_to_nothing(spark):
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    rows = spark.createDataFrame([(1, [0, None, 900_000, -5, 1]), (2, None), (3, [])], "doc_id long, ids array<int>")
    first, second = (byte_pairs.load_ranks(path).decode(np.array([i]))[0].tobytes() for i in (0, 1))
    assert {r.doc_id: bytes(r.decoded) for r in byte_pairs.decode_ids(rows, path).collect()} == {1: first + second, 2: b"", 3: b""}


def brute_force_alignment(texts: list[str | None]) -> list[tuple]:
    """All links of whole texts by comparing every token of one tokenizer with every one of the other."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), SentencePieceProcessor(
        model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    a.encode_special_tokens = True
    alphabet = alignment.byte_level_alphabet()
    rows = []
    for text in texts:
        a_ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        a_tokens = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in a_ids]
        b_tokens = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in b_ids for p in [b.id_to_piece(i)]]
        if not text or not b"".join(a_tokens) == b"".join(b_tokens) == (" " + text).encode():
            rows.append(([], [], "", 0))
            continue
        ranges = []
        for tokens in (a_tokens, b_tokens):
            ends = [sum(map(len, tokens[:i + 1])) for i in range(len(tokens))]
            ranges.append(list(zip([0, *ends], ends, strict=False)))
        links = [(i, j) for i, (s, e) in zip(a_ids, ranges[0], strict=True) for j, (t, f) in zip(b_ids, ranges[1], strict=True) if s < f and t < e]
        common = sorted({e for _, e in ranges[0]} & {e for _, e in ranges[1]})
        groups = [tuple(",".join(str(i) for i, (s, e) in zip(ids, own, strict=True) if start <= s and e <= end)
                        for ids, own in ((a_ids, ranges[0]), (b_ids, ranges[1]))) for start, end in zip([0, *common], common, strict=False)]
        rows.append(([len(a_ids), len(b_ids)], links, ";".join(map("|".join, groups)), len(groups)))
    counts = Counter(pair for _, links, _, _ in rows for pair in links)
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    return [(*(sizes or (0, 0)), n_groups, len(links), sum(counts[p] == highest[p[1]] for p in links), sum(map(counts.get, links)),
             sha(groups.encode()) if groups else "") for sizes, links, groups, n_groups in rows]


def test_alignment_equals_comparing_all_tokens(spark, tables):
    docs = [r for r in spark.read.parquet(f"{tables}/documents.parquet").collect() if len(r.text or "") < 2000]
    spark.createDataFrame(docs).write.parquet(f"{tables}/short/documents.parquet")
    want = Counter((r.doc_id, *row) for r, row in zip(docs, brute_force_alignment([r.text for r in docs]), strict=True))
    assert Counter(map(tuple, jobs.aligned_documents(spark, f"{tables}/short").collect())) == want


def test_rare_pairs_are_counted_by_a_join(spark, tables):
    files = (os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("length(text) < 2000").coalesce(1)
    aligned = alignment.align_tokens(docs, *files, doc_id="ids").dropDuplicates(["doc_id"])
    held, joined = (sorted(map(tuple, alignment.link_strengths(aligned, "doc_id", n).collect())) for n in (10**6, 3))
    assert held == joined and len(held) > 100


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    aligned = alignment.align_tokens(none, os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model"))
    assert alignment.link_strengths(aligned, "doc_id").count() == 0
    assert byte_pairs.encode_texts(none, os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")).count() == 0
