"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random

import pytest

from forgelake.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    cuts = [b[:i] + b[i + 1:] for i in range(len(b))]
    return a in cuts if len(a) < len(b) else any(a[:i] + a[i + 1:] == cut for i, cut in enumerate(cuts))


def brute_force(counts: dict[str, int]) -> list[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * n:
            form[w] = best
    rows = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return sorted(rows)


@pytest.mark.parametrize("tile", [4, 512])
def test_variants_equal_comparing_all_words(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE_WORDS", tile)  # small tiles cut most keys into blocks
    rng = random.Random(5)
    words = {"".join(rng.choice("abéÿ") for _ in range(rng.randint(6, 9))) for _ in range(250)} | {"a" * n for n in range(6, 14)}
    counts = {w: rng.choice([5, 9, 40, 45, 225, 1200]) for w in sorted(words)} | {"b" * 5000: 5, "b" * 4999 + "a": 30}
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == brute_force(counts)


def test_chains_of_forms_are_followed_to_the_end(spark):
    forms = spark.createDataFrame([(f"w{i:02}", f"w{i + 1:02}") for i in range(11)], "word string, root string")
    assert {r.root for r in spelling.last_forms(forms).collect()} == {"w11"}


def test_words_are_counted_over_all_texts(spark):
    docs = spark.createDataFrame([("Éclair_éCLAIR éclair",), ("planets PLANETS, planets1planets",), (None,), ("",), ("planets short",)], "text string")
    assert {tuple(r) for r in spelling.word_counts(docs, least_count=1).collect()} == {("Éclair", 1), ("éclair", 2), ("planets", 5)}
    assert spelling.spelling_variants(spelling.word_counts(docs)).count() == 1
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0
