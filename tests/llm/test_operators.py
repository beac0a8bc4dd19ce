"""Training-data operators against brute force, round trips and odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import glob
import math
import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from forgelake.llm import common, decontamination, html_text, language, packing, passages, scoring, simhash, tokens, topk, web_archives
from forgelake.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, word string"


def docs_of(spark, texts):
    rows = [(i, t, "en" if (i or 0) % 2 else "de", "s", len(t or ""), "x", "x") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


def words(seed, n, size=400):
    pick = random.Random(seed)
    return [f"w{int(size * pick.random() ** 2)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank and very long texts, a null id, repeated rows and clashing column names."""
    long = " ".join(words(1, 30_000, 5_000))
    return docs_of(spark, [(1, None), (2, ""), (3, " \n\t"), (4, "One two three."), (4, "One two three."), (None, "No id here"), (5, long), (6, "!?")])


def tokenizer(name):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_contained_items_equal_a_scan_of_every_window(spark):
    item = " ".join(words(7, 14))
    items = [(1, item), (2, "Short ITEM"), (3, None), (4, item), (5, "never seen anywhere at all")]
    texts = [(1, "x y " + item.upper() + " z"), (2, " ".join(item.split()[:9])), (3, "a short item, short item b"), (4, None), (5, "")]
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontamination.benchmark_overlap(
        docs_of(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == {1: (17, 14, ["1", "4"]), 2: (9, 0, []), 3: (6, 4, ["2"]), 4: (0, 0, []), 5: (0, 0, [])}
    kept = decontamination.without_benchmarks(docs_of(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"] for r in kept.collect()} == {2, 4, 5}


def test_operators_give_defined_results_on_odd_rows_and_empty_tables(spark, odd):
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    found = decontamination.benchmark_overlap(odd, items).collect()
    assert len(found) == 7 and {r["doc_id"] for r in found if r["contaminated"]} == {4}
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(odd).collect()}
    assert groups[1] == groups[2] == groups[3] == 1 and groups[None] is None
    model = language.fit(odd)
    assert {r["doc_id"] for r in language.identify(odd, model).where("lang_pred = 'und'").collect()} == {1, 2, 3, 6}
    assert language.with_language(odd, model).columns == odd.columns
    assert passages.repeated_passages(odd).count() == 0 and passages.without_repeats(odd).count() == odd.count()
    scored = scoring.score_texts(odd, *scoring.fit(odd)).collect()
    assert len(scored) == odd.count() and all(r["n_known"] == r["n_tokens"] and r["score"] <= 0 for r in scored)
    none = odd.limit(0)
    assert decontamination.benchmark_overlap(none, items).count() == simhash.near_duplicates(none).count() == 0
    assert passages.repeated_passages(none).count() == language.identify(none, language.fit(none)).count() == 0
    assert scoring.score_texts(none, *scoring.fit(none)).count() == 0


def test_tokens_and_packing_equal_whole_text_encoding(spark, odd):
    path = tokenizer("byte_bpe_50k.json")
    whole = tokens.load_tokenizer(path)
    for text in ["a  b", " x\ny ", "a <|endoftext|> b", "don't 's", "\x1c a", "Ünï  çode\x85 x"]:
        assert sum(len(whole.encode(p).ids) for p in tokens.byte_level_pieces(text)) == len(whole.encode(text).ids)
    assert tokens.token_counts(odd, path).where("n_tokens = 0").count() == 2
    path = tokenizer("word_bpe_49k.json")
    whole = tokens.load_tokenizer(path)
    encoder = packing.piece_encoder(path, packing.id_bytes)
    for text in ["a  b. C, d", "a\x1cb", "it's <|endoftext|>. <|ENDOFTEXT|>", "É ΑΣ é..., x", ""]:
        pieces = packing.spaced_pieces(text)
        assert b"".join(map(encoder.of(pieces).__getitem__, pieces)) == packing.id_bytes(whole.encode(text, add_special_tokens=False).ids)
    packed = packing.packed_documents(odd, path, capacity=64).toPandas()
    fill = packed.groupby("sequence_id")["length"].sum()
    assert fill.max() <= 64 and len(fill) == -(-packed["length"].sum() // 64)
    assert packed.drop_duplicates(["sequence_id", "offset"]).shape == packed.shape


def test_local_search_empties_a_bin():
    lengths = np.array([6, 4, 5, 3, 2])
    start = np.array([0, 1, 1, 2, 2])
    bins = packing.empty_bins(lengths, start, 10)
    assert len(set(bins)) == 2 and np.bincount(bins, weights=lengths).max() <= 10


def test_language_of_held_out_texts(spark):
    en, de = "the of and with this that from house".split(), "der die und mit dies das vom haus".split()
    pick = random.Random(3)
    texts = [(i, " ".join(pick.choices(en if i % 2 else de, k=12))) for i in range(80)]
    model = language.fit(docs_of(spark, texts[:60]))
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs_of(spark, texts[60:] + [(101, "houses thats"), (100, "hauses dasda")]), model).collect()}
    assert all(lang == ("en" if i % 2 else "de") for i, lang in got.items())
    signs = language.identify(docs_of(spark, [(1, "² ½ ①"), (2, "12 ³"), (3, "² the")]), model).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in signs} == {1: "und", 2: "und", 3: "en"}


def test_fingerprints_and_groups_equal_all_pairs(spark):
    base = words(11, 300)
    texts = [(i, " ".join(words(i, 40))) for i in range(1, 30)] + [(100 + i, " ".join(base[:i] + ["changed"] + base[i + 1:])) for i in range(40)]

    def fingerprint(text):
        w = text.split()
        hashes = [xxhash.xxh64(" ".join(w[i:i + 3]), seed=42).intdigest() for i in range(len(w) - 2)]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs_of(spark, texts)).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints} and len(set(group.values())) < len(group)


def test_thresholds_keep_the_pigeonhole_sum():
    for parts in (2, 3, 4):
        groups = simhash.group_bits(np.eye(64) * 50, 100, parts)
        assert sorted(b for g in groups for b in g) == list(range(64))
        assert sum(t + 1 for t in simhash.allot_thresholds(np.full(64, 0.5), groups, 1000, 3)) == 4


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 120)] + [(5, 5)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(2, 21)}, **{i: 100 for i in range(101, 120)}}


def test_repeated_passages_are_found_and_cut_from_later_documents(spark):
    shared = words(21, 80, 5_000)
    edited = shared[:40] + ["edited"] + shared[41:]
    texts = [(i, " ".join(words(100 + i, 200, 5_000))) for i in range(1, 6)]
    texts += [(10, " ".join(["start", *shared, *words(50, 60, 5_000)])), (11, " ".join([*words(51, 60, 5_000), *edited, "end"])), (12, " ".join(shared))]
    docs = docs_of(spark, texts)
    got = {r["doc_id"]: r for r in passages.repeated_passages(docs).collect()}
    assert set(got) == {11, 12} and (got[11]["start"], got[11]["n_words"], got[11]["source_id"]) == (60, 80, 10)
    kept = {r["doc_id"]: r["text"] for r in passages.without_repeats(docs).collect()}
    assert 12 not in kept and kept[11].split() == [*words(51, 60, 5_000), "end"] and kept[10] == dict(texts)[10]


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(300, 8)).round(2)
    points[100:150] = points[100]  # equal vectors: ties go to the smaller id
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [math.nan] * 8), (902, [None] * 8), (903, []), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in topk.top_k(table, F.col("vec_id") % 20 == 0, k=7).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    whole = np.floor(64 * points).astype(int)
    want = {q: [(n + 1, i, -s) for n, (s, i) in enumerate(sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:7])]
            for q in range(0, 300, 20)}
    assert {q: sorted(v) for q, v in got.items()} == want
    assert topk.top_k(table.limit(0), F.lit(True)).count() == 0


def test_base_scores_equal_counted_words(spark):
    texts = [(i, " ".join(words(i, 50))) for i in range(40)]
    fitted = scoring.fit(docs_of(spark, texts[:30]))
    seen = Counter(w for _, t in texts[:30] for w in scoring.tokens_of(t))
    smooth = seen.total() + 0.5 * (len(seen) + 1)
    for r in scoring.score_texts(docs_of(spark, texts), *fitted).collect():
        own = scoring.tokens_of(texts[r["doc_id"]][1])
        assert r["base_score"] == pytest.approx(sum(math.log10((seen[w] + 0.5) / smooth) for w in own))
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(w in seen for w in own))


def test_count_filter_returns_every_level():
    counts = np.array([3, 4, 40, 5_000])
    levels = scoring.level_of(counts, 3)
    held = scoring.CountFilter(np.zeros(1024, np.uint64), 3, int(levels.max()))
    keys = np.arange(1, 5, dtype=np.uint64)
    held.add(keys, levels)
    assert held.level(keys).tolist() == levels.tolist() and held.level(np.array([99], np.uint64)).tolist() == [0]


def test_pair_counts_are_stored_as_a_few_bytes_each(spark):
    texts = [(i, " ".join(words(i, 3_000, 50_000))) for i in range(20)]
    pairs = {p for _, t in texts for p in zip(t.split(), t.split()[1:], strict=False)}
    model, table = scoring.fit(docs_of(spark, texts))
    assert table.count() == model.parts == 1
    assert table.select(F.octet_length("pairs")).first()[0] < 4 * len(pairs)


def test_article_text_without_what_surrounds_it(spark):
    page = ('<head><title>T</title></head><header>Site</header><nav><a href=/>Home</a></nav><div class="cookie-notice"><p>We use cookies here.</p></div>'
            '<article><h1>Head</h1><p>First <b>pa</b>ra&amp;graph.<p>Second\n one.</p></article><div id=comments><p>Nice text, thank you.</p></div>'
            '<form><p>Sign up</p></form><script>var a="</p>";</script><footer>&copy; us</footer>')
    rows = [(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "<p>Cut off &amp; done.</p><a href=\"", "x")]
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert got == {1: ("Head First para&graph. Second one.", 34), 2: ("", 0), 3: ("Cut off & done.", 15)}


def test_minimum_cut_equals_all_labellings():
    pick = random.Random(9)
    for _ in range(60):
        n = 7
        pull = [pick.uniform(-2, 2) for _ in range(n)]
        edges = [(i, j, pick.uniform(0, 2)) for i in range(n) for j in range(i) if pick.random() < 0.5]

        def cost(label):
            return sum(abs(p) for p, x in zip(pull, label) if (p > 0) != x) + sum(w for a, b, w in edges if label[a] != label[b])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(html_text.minimum_cut(pull, edges)) == pytest.approx(best)


@pytest.mark.parametrize("version", [1, 2])
def test_archives_convert_and_read_back(spark, tmp_dir, version):
    more = "" if version == 1 else "200 - - 0 f.arc "
    about = f"{version} 0 maker\nfields\n".encode()
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + b"\xff\r\n\r\nWARC/1.1 " * 20
    content = f"filedesc://f.arc 0.0.0.0 20010101000000 text/plain {more}{len(about)}\n".encode() + about + b"\n"
    for date in ("20010102000000", "20010103000000"):
        content += f"http://a.example/x y 1.2.3.4 {date} text/html {more}{len(body)}\n".encode() + body + b"\n"
    os.makedirs(f"{tmp_dir}/arc")
    with open(f"{tmp_dir}/arc/f.arc", "wb") as f:
        f.write(content)
    rows = sorted(web_archives.read_warc(spark, web_archives.arc_to_warc(spark, f"{tmp_dir}/arc")).collect(), key=lambda r: r["date"])
    assert [r["record_type"] for r in rows] == ["response", "revisit"] and rows[1]["refers_to_id"] == rows[0]["record_id"]
    assert rows[0]["payload"] == body.split(b"\r\n\r\n", 1)[1] and rows[0]["url"] == "http://a.example/x y"
    with pytest.raises(web_archives.BadArchive):
        list(web_archives.arc_records(content[:-30], "f.arc"))


def test_rows_that_share_an_id_are_judged_alone(spark):
    a, b, c = (" ".join(words(seed, 120, 5_000)) for seed in (61, 62, 63))
    docs = docs_of(spark, [(3, b), (5, b), (5, a), (9, a), (None, a), (None, c), (None, c)])
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted([(3, b), (5, a), (0, c)])
    clean = " ".join(words(64, 120, 5_000))
    cut = passages.without_repeats(docs_of(spark, [(1, a), (2, a + " end"), (2, clean), (None, b), (None, clean + " last")]))
    assert sorted((r["doc_id"] or 0, r["text"]) for r in cut.collect()) == sorted([(1, a), (2, "end"), (2, clean), (0, b), (0, "last")])


def test_packed_sequences_hold_the_tokens_of_whole_texts(spark, odd):
    path = tokenizer("word_bpe_49k.json")
    whole = tokens.load_tokenizer(path)
    packed = packing.packed_documents(odd, path, capacity=64).where("doc_id in (1, 5)").orderBy("doc_id", "piece").collect()
    text = odd.where("doc_id = 5").first()["text"]
    assert [i for r in packed for i in r["ids"]] == [0, *whole.encode(text, add_special_tokens=False).ids, 0]
    assert all(len(r["ids"]) == r["length"] for r in packed)


def test_vectors_of_each_length_are_searched_among_themselves(spark):
    rows = [(i, [float(i), 1.0]) for i in range(5)] + [(10 + i, [float(i), 0.0, 1.0]) for i in range(3)] + [(20, [1.0] * 9)]
    got = topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, k=2, factor=1).collect()
    assert sorted(tuple(r) for r in got) == [(0, 1, 1, 1), (0, 2, 2, 1), (10, 1, 11, 1), (10, 2, 12, 1)]


def test_large_components_are_searched_exactly(spark):
    points = np.random.default_rng(3).integers(-40, 40, (120, 5)).tolist()
    points[7][2], points[20][1], points[33][0], points[34][0] = 3_000_000_000, -(1 << 40), (1 << 31) + 1, 1 << 31
    table = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in topk.top_k(table, F.col("vec_id") % 3 == 0, k=4, factor=1).collect()}
    for q in range(0, 120, 3):
        scores = sorted((-sum(a * b for a, b in zip(points[q], p, strict=True)), i) for i, p in enumerate(points) if i != q)[:4]
        assert [got[q, n + 1] for n in range(4)] == [(i, -s) for s, i in scores]
    huge = spark.createDataFrame([(0, [1e300]), (1, [1e300]), (2, [-1e300])], "vec_id long, embedding array<double>")
    assert [r["vec_id"] for r in topk.top_k(huge, F.col("vec_id") == 0).orderBy("rank").collect()] == [1, 2]


def test_unlabelled_texts_with_letters_stay(spark):
    docs = docs_of(spark, [(1, "Some words"), (2, "!? 12"), (3, None), (4, "mehr Text")]).withColumn("lang", F.lit(None).cast("string"))
    assert {r["doc_id"] for r in language.with_language(docs, language.fit(docs)).collect()} == {1, 4}


def test_exact_repeats_are_found_where_their_parts_occur_earlier(spark):
    a, b, long = words(71, 25, 9_000), words(72, 25, 9_000), words(73, 300, 9_000)
    texts = [(1, a), (2, b), (3, a + b), (4, ["x", *a, *b]), *((10 + i, long[i * 30:i * 30 + 30]) for i in range(10)), (30, long), (31, [*long, "y"])]
    docs = docs_of(spark, [(i, " ".join(t)) for i, t in texts])
    got = [(r["doc_id"], r["start"], r["n_words"], r["source_id"], r["source_start"]) for r in passages.repeated_passages(docs).collect()]
    assert (4, 1, 50, 3, 0) in got and (31, 0, 300, 30, 0) in got and {r[0] for r in got} == {4, 31}
    assert {r["doc_id"]: r["text"] for r in passages.without_repeats(docs).where("doc_id in (4, 31)").collect()} == {4: "x", 31: "y"}


def test_edited_repeats_are_found_where_their_parts_occur_earlier(spark):
    a, b = words(81, 30, 9_000), words(82, 30, 9_000)
    edited = [*a, *b]
    edited[14], edited[47] = "changed", "words"
    docs = docs_of(spark, [(1, " ".join(a)), (2, " ".join(b)), (3, " ".join(a + b)), (4, " ".join(edited))])
    got = [(r["doc_id"], r["source_id"], r["n_words"]) for r in passages.repeated_passages(docs).collect()]
    assert got == [(4, 3, 60)]


def test_most_edited_repeats_are_found(spark):
    """Passages made of earlier halves, each copied with some words changed, among texts of their own."""
    rng, texts, copied = random.Random(5), [], {}
    for i in range(60):
        halves = [words(1000 + 2 * i, 40, 50_000), words(1001 + 2 * i, 40, 50_000)]
        edited = [w if rng.random() > 0.05 else "other" for w in halves[0] + halves[1]]
        for n, text in enumerate([*halves, halves[0] + halves[1], edited]):
            texts.append((i + 100 * n, " ".join(words(i + 100 * n, 30, 50_000) + text + words(5000 + i + 100 * n, 30, 50_000))))
        copied[i + 300] = i + 200
    got = {(r["doc_id"], r["source_id"]) for r in passages.repeated_passages(docs_of(spark, texts)).collect()}
    assert len(got & set(copied.items())) >= 0.9 * len(copied) and {d for d, _ in got} <= set(copied)


@pytest.mark.parametrize("held", [2_000_000, 5])
def test_scores_count_every_pair_however_few_workers_hold(spark, monkeypatch, held):
    monkeypatch.setattr(scoring, "FILTER_PAIRS", held)
    monkeypatch.setattr(scoring, "EXACT_WORDS", held)
    texts = [(i, " ".join(words(i, 50, 60))) for i in range(40)] + [(40, "never seen"), (41, None)]
    seen, pairs = Counter(), Counter()
    for _, t in texts[:30]:
        own = scoring.tokens_of(t)
        seen.update(own)
        pairs.update(zip([scoring.END, *own], own, strict=False))
    smooth, d = seen.total() + 0.5 * (len(seen) + 1), scoring.DISCOUNT

    def chance(v, w):
        alone = (seen[w] + 0.5) / smooth
        return d * pairs[v, w] / seen[v] + (1 - d) * alone if seen[v] else alone

    for r in scoring.score_texts(docs_of(spark, texts), *scoring.fit(docs_of(spark, texts[:30]))).collect():
        own = scoring.tokens_of(texts[r["doc_id"]][1] or "")
        want = sum(math.log10(chance(v, w)) for v, w in zip([scoring.END, *own], own, strict=False))
        assert r["score"] == pytest.approx(want, abs=0.06 * len(own) + 0.01)  # half a level of quantised counts


@pytest.mark.parametrize("page", [
    '<body class="has-sidebar">{}</body>', "<body class='no-sidebar widget'>{}", "<form id=f action=/>{}</form>", '<div class="page with-sidebar">{}</div>',
    '<div class="widget"><form>{}</form></div><p>Below.</p>', "<head><title>T</title><script>1</script><body>{}", "<head><meta charset=utf-8><title>T</title>{}",
    '<div class="cookie-notice"><p>We use cookies.</p></div><form>{}</form>'])
def test_wrapped_pages_keep_their_article(page):
    article = "<article><p>A first sentence of the text, long enough to count.</p><p>A second sentence follows here.</p></article>"
    around = '<nav><a href=/>Home</a></nav>{}<div class="site-footer"><p>All rights are reserved.</p></div>'
    text = html_text.main_text(page.format(around.format(article)))
    assert text.removesuffix(" Below.") == "A first sentence of the text, long enough to count. A second sentence follows here."


@pytest.mark.parametrize(("page", "text"), [
    ("<img alt='it's big'><article><p>The dog's bone is here, in a long sentence.</p></article>", "The dog's bone is here, in a long sentence."),
    ('<article><p title="a"b">Some words of an article.</p></article>', "Some words of an article."),
    ('<article><p title="a > b">Some words.</p><p class="x>Unclosed value.</p></article>', "Some words. Unclosed value."),
    ('<div class="post share-count-3"><p>The text itself is in here.</p></div>', "The text itself is in here."),
    ('<article data-role="comment"><p>The text itself is in here.</p></article>', "The text itself is in here."),
])
def test_attributes_are_read_with_stray_quotes(page, text):
    assert html_text.main_text(page) == text


def test_surroundings_go_whatever_their_names():
    page = ('<div class="hinweis">Diese Seite verwendet Kekse, wie fast alle Seiten.</div><h1>Titel</h1><article><p>Der Artikel hat einen langen Satz, '
            'der alles sagt.</p><p>Noch ein Satz.</p></article><div class="kommentare"><b>Anna</b><p>Das sehe ich ganz anders als der Autor.</p></div>'
            '<div class="fusszeile">Alle Rechte vorbehalten. <a href="/i">Impressum</a></div>')
    assert html_text.main_text(page) == "Titel Der Artikel hat einen langen Satz, der alles sagt. Noch ein Satz."


def test_rare_languages_stay_in_the_model(spark):
    rows = [(f"common words number w{i} and more", "en") for i in range(3000)] + [("selten seltene worte worte worte", "de")] * 3 + [("x", None), (None, "fr")]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"), sample_rows=200)
    assert model.languages == ["de", "en"] and "worte" in model.words and len(model.words) < 50


def test_words_keep_their_vowel_signs():
    assert language.letters("हिन्दी में ½ ² ① Été x2") == ["हिन्दी", "में", "été", "x"]


def test_fingerprint_links_pass_no_table_through_the_driver(spark):
    """The planner takes the flipped keys for as small as the fingerprints, and would broadcast them."""
    prints = spark.range(200).select(F.xxhash64("id").alias("fp"))
    assert "Broadcast" not in simhash.near_pairs(prints)._jdf.queryExecution().executedPlan().toString()


def test_only_seeds_of_several_documents_are_kept(spark):
    seeds = spark.createDataFrame([(1, 1, 0, 10), (1, 1, 9, 10), (2, 2, 4, 20), (3, 3, 5, 20), (3, 3, 7, 20), (3, 3, 8, 30)],
                                  "doc_id long, turn long, pos int, seed long")
    assert sorted(tuple(r) for r in passages._recurring(seeds).select("doc_id", "pos", "seed").collect()) == [(2, 4, 20), (3, 5, 20), (3, 7, 20)]


def test_words_of_latin_texts_are_the_same_pieces_in_any_case_and_before_any_marks():
    assert set(packing.spaced_pieces("Été ÉTÉ, été!! (Été). fin")) == {"été", ",", "!!", "(été", ").", "fin"}
    # A mark that joins its letter, a final sigma and a special token stay as they are.
    assert packing.spaced_pieces("Cafe\u0301, ΟΔΟΣ A<|endoftext|> b") == ["Cafe\u0301,", "ΟΔΟΣ", "A<|endoftext|>", "b"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_latin_letters_alone_have_the_tokens_of_the_whole_tokenizer(name):
    path = tokenizer(name)
    words = [a + chr(c) + b for c in range(0x80, 0x250) for a in ("", "é") for b in ("", "ñth")]
    found = tokens.PieceEncoder(path, list).of(words)
    assert [found[w] for w in words] == [tokens.load_tokenizer(path).encode(w, add_special_tokens=False).ids for w in words]


def test_shuffle_files_go_once_a_table_is_written(spark):
    folders = (os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", "/tmp")).split(",")

    def files():
        return {f for d in folders for own in ("", "spark-*/") for f in glob.glob(f"{d}/{own}blockmgr-*/*/shuffle_*")}

    before = files()
    rows = common.written(spark.range(100).groupBy((F.col("id") % 7).alias("k")).count(), "counted")
    end = time.monotonic() + 20
    while files() - before and time.monotonic() < end:
        time.sleep(0.2)
    assert not files() - before
    assert rows.count() == 7


def test_pipeline_hands_long_texts_to_python_in_small_batches(spark):
    docs = docs_of(spark, [(i, "some long text " * 20_000) for i in range(60)]).coalesce(1)
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)

    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["size"])

    try:
        kept = corpus_pipeline.known_language(spark, docs, "")
        assert kept.count() == 60
        assert max(r["size"] for r in docs.mapInArrow(sizes, "size long").collect()) < 6 << 20
    finally:
        spark.conf.set(setting, before)
