"""Each operator against a plain rule, an exact round trip or held-out accuracy."""

from __future__ import annotations

import math
import os
import random
import re
import time
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from budgetlens.llm import main_text
from budgetlens.llm.benchmark_overlap import drop_contaminated, with_benchmark_matches
from budgetlens.llm.byte_pairs import BytePairs, with_token_ids
from budgetlens.llm.language_model import fit_language_model, score_texts
from budgetlens.llm.languages import fit_language_filters, keep_known_languages, with_language
from budgetlens.llm.main_text import with_main_text
from budgetlens.llm.near_copies import drop_near_copies, near_copies
from budgetlens.llm.neighbours import nearest_in_tile, nearest_neighbours
from budgetlens.llm.personal_data import redact_personal_data, well_formed_spans, with_personal_data
from budgetlens.llm.repeated_spans import remove_repeated_spans
from budgetlens.llm.shards import stratified_shards

from .conftest import words

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_shards_have_equal_rows_and_the_same_mixture(spark):
    docs = spark.range(1003).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("t"), F.col("id")).alias("text"),
        F.expr("case when id % 3 = 0 then 'hot' when id % 50 = 1 then null else concat('s', id % 7) end").alias("source"))
    rows = stratified_shards(docs, shards=8, parts=64).collect()
    assert len({r.doc_id for r in rows}) == len(rows) == 1003
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in rows:
        slots[r.shard].append(r.slot)
        mixture[r.source][r.shard] += 1
    assert {len(s) for s in slots.values()} <= {125, 126} and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(max(m[k] for k in range(8)) - min(m[k] for k in range(8)) <= 2 for m in mixture.values())


def test_repeated_spans_match_a_plain_scan(documents):
    rows = [r for r in documents.collect() if r.doc_id is not None]
    seen: dict[tuple, int] = {}
    split = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in rows}
    for doc in sorted(split):
        for s in range(len(split[doc]) - 49):
            seen.setdefault(tuple(split[doc][s:s + 50]), doc)
    for r in remove_repeated_spans(documents).where("doc_id is not null").collect():
        own, keep = split[r.doc_id], [True] * len(split[r.doc_id])
        for s in range(len(own) - 49):
            if seen[tuple(own[s:s + 50])] < r.doc_id:
                keep[s:s + 50] = [False] * 50
        assert (r.n_words, r.n_removed, r.kept) == (len(own), keep.count(False), " ".join(w for w, k in zip(own, keep) if k)), r.doc_id


def test_near_copies(spark, documents):
    classes = {(r.doc_id, r.class_id) for r in near_copies(documents).collect()}
    assert {(0, 0), (1, 0), (2, 0), (7, 7), (8, 7), (13, 13), (14, 13), (12, 12), (90, 90), (91, 91), (3, 3), (4, 4), (None, None)} <= classes
    kept = drop_near_copies(documents)
    assert kept.columns == documents.columns and not {1, 2, 8, 14} & {r.doc_id for r in kept.collect()}


def test_near_copies_find_a_large_group_whole(spark):
    base, draw, rows = words(20, 300), random.Random(1), []
    for i in range(400):
        text = base.copy()
        text[draw.randrange(300)] = f"n{i}"
        rows.append((i, " ".join(text)))
    rows += [(1000 + i, " ".join(words(100 + i, 120))) for i in range(200)]
    classes = {r.doc_id: r.class_id for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(c == (0 if i < 1000 else i) for i, c in classes.items())


def test_near_copies_find_texts_that_only_resemble_their_source(spark):
    source, draw = words(21, 300), random.Random(2)
    rows = [(300, " ".join(source))]
    for i in range(300):  # about 0.84 like the source, 0.7 like each other
        text = source.copy()
        for at in draw.sample(range(5, 295, 8), 5):
            text[at] = f"n{i}-{at}"
        rows.append((i, " ".join(text)))
    assert {r.class_id for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == {0}


def test_near_copies_find_pairs_within_a_large_group_of_similar_texts(spark):
    source, draw, texts = words(22, 300), random.Random(4), []
    for i in range(200):  # about 0.7 like each other, and a copy 0.84 like each
        for changes in (5, 5):
            text = source.copy() if len(texts) % 2 == 0 else texts[-1].copy()
            for at in draw.sample([x for x in range(5, 295, 6) if text[x] == source[x]], changes):
                text[at] = f"n{i}-{at}"
            texts.append(text)
    shingles = [{tuple(t[k:k + 5]) for k in range(296)} for t in texts]
    classes = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            both = len(shingles[a] & shingles[b])
            if classes[a] != classes[b] and both >= 0.8 * (592 - both):
                low, high = sorted((classes[a], classes[b]))
                classes = [low if c == high else c for c in classes]
    assert len(set(classes)) > 150
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_copies(docs).collect()} == dict(enumerate(classes))


def test_near_copies_find_short_texts_with_a_word_more(spark):
    rows = []
    for i in range(1600):
        text = words(1000 + i, 9 + i % 8, of=10 ** 6)
        rows += [(2 * i, " ".join(text[:-1])), (2 * i + 1, " ".join(text))]
    classes = {r.doc_id: r.class_id for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(c == i - i % 2 for i, c in classes.items())


def test_benchmark_matches_follow_the_window_rule(spark, documents):
    base = words(1, 300)
    items = spark.createDataFrame(
        [(1, " ".join(base[20:50])), (2, "W" + " w".join(w[1:] for w in base[100:109])), (3, "nothing like it " * 4), (4, None), (5, ""), (12, " ".join(base[40:60]) + ".")],
        "item_id long, text string")
    for block in (1, 1 << 20):
        found = {r.doc_id: r for r in with_benchmark_matches(documents, items, block_bytes=block).where("doc_id < 10").collect()}
        assert found[0].matched_items == [1, 2, 12] and [tuple(s) for s in found[0].matched_words] == [(20, 60), (100, 109)]
        assert found[7].matched_items == [] and found[7].word_count == 50
    assert {0, 1, 2}.isdisjoint(r.doc_id for r in drop_contaminated(documents, items).collect())


def test_languages_on_held_out_texts(spark):
    letters, rows = {"aa": "abcde", "bb": "fghij", "cc": "acfhk"}, []
    draw = random.Random(3)
    for i in range(600):
        lang = list(letters)[i % 3]
        rows.append((i, " ".join("".join(draw.choices(letters[lang], k=5)) for _ in range(20)), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = fit_language_filters(docs.where("doc_id < 400"))
    assert with_language(docs.where("doc_id >= 400"), filters).where("lang = lang_pred and lang_score between 0 and 1").count() >= 195
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 …!"), (4, "é"), (5, "abcde")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in with_language(odd, filters).orderBy("doc_id").collect()] == [True, True, True, False, False]


def test_token_ids_equal_the_tokenizers_library(documents):
    tokenizers = pytest.importorskip("tokenizers")
    ours, theirs, draw = BytePairs(TOKENIZER), tokenizers.Tokenizer.from_file(TOKENIZER), random.Random(4)
    texts = ["", " ", "a<|endoftext|>  b", "x" * 3000, "ab" * 200 + "c", " \n\n x", "'s 'LL"]
    texts += ["".join(draw.choice("ab tThe'sé\n\t1２漢😀 .!\x1f\x85") for _ in range(draw.randrange(150))) for _ in range(500)]
    for text, ids, expected in zip(texts, ours.encode(texts), theirs.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids and ours.decode(ids) == text
    assert with_token_ids(documents, TOKENIZER, decode=True).where("decoded != coalesce(text, '')").isEmpty()


def test_personal_data(spark):
    # All persons, addresses and numbers are made up for this test.
    text = "a@b.c_d@e.f 1.2.3.4 1.2.3.256, 4111 1111 1111 1111, 4111111111111112, +1 (555) 123-4567 + +1 2"
    assert [(k, text[a:b]) for k, a, b in well_formed_spans(text)] == [
        ("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 123-4567")]
    docs = spark.createDataFrame([(1, "call (555) 123-4567 or x@y.org", 30), (2, None, None), (3, "on 2024-05-12 we met", 20)], "doc_id long, text string, n_chars int")
    assert [r.text for r in redact_personal_data(docs).orderBy("doc_id").collect()] == ["call [phone] or [email]", None, "on 2024-05-12 we met"]
    assert [len(r.all_spans) - len(r.base_spans) for r in with_personal_data(docs).orderBy("doc_id").collect()] == [1, 0, 0]


def test_language_model_counts_and_held_out_likelihood(spark):
    draw, rows = random.Random(5), []
    for i in range(300):
        text, word = [], 0
        for _ in range(60):
            word = (word * 7 + draw.choice([1, 2])) % 40  # each word has two likely successors
            text.append(f"v{word}")
        rows.append((i, " ".join(text)))
    rows += [(400, None), (401, "never seen"), (402, ""), (403, "V1 v1 V2 É é")]
    rows[0] = (0, rows[0][1].upper() + " É")  # only A-Z lose their case
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    train = docs.where("doc_id < 250")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = [(i, (text or "").translate(lower)) for i, text in rows]
    for frequent in (1 << 18, 12, 0):
        model = fit_language_model(train, frequent=frequent)
        scored = {r.doc_id: r for r in score_texts(docs, model).collect()}
        counts = Counter(t for i, text in rows[:250] for t in [*text.split(), None])
        n, kinds = sum(counts.values()), len(counts)
        for i, text in rows:
            tokens = [*(text or "").split(), None]
            assert scored[i].n_tokens == len(tokens) and scored[i].n_known == sum(counts[t] > 0 for t in tokens)
            assert math.isclose(scored[i].base_score, sum(math.log10((counts[t] + 1) / (n + kinds + 1)) for t in tokens), rel_tol=1e-9)
    model = fit_language_model(train)
    held = score_texts(docs.where("doc_id between 250 and 299"), model).agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.6 * held[1]


def plain_predictive(texts: list[list[str]], discount: float = 0.8, strength: float = 1.0, sweeps: int = 400):
    """A plain sampler that moves one customer at a time: probability of a word after another, averaged over its seatings."""
    draw, kinds = random.Random(8), {w for t in texts for w in t} | {None}
    seats: dict = defaultdict(list)  # (restaurant, dish) -> customers at each table; the parent is "top"

    def share(w):
        served, tables = sum(seats["top", w]), len(seats["top", w])
        total, opened = (sum(f(seats["top", v]) for v in kinds) for f in (sum, len))
        return (served - discount * tables + (strength + discount * opened) / (len(kinds) + 1)) / (strength + total)

    def left_open(u):
        return strength + discount * sum(len(seats[u, w]) for w in kinds)

    def sit(u, w, opens):
        tables = seats[u, w]
        at = draw.choices(range(len(tables) + 1), [n - discount for n in tables] + [opens])[0]
        tables[at:at + 1] = [tables[at] + 1] if at < len(tables) else [1]
        return at == len(tables) - 1 and tables[at] == 1

    def leave(u, w):
        tables = seats[u, w]
        at = draw.choices(range(len(tables)), tables)[0]
        tables[at] -= 1
        return not tables[at] and tables.pop(at) == 0

    def top_open():
        return (strength + discount * sum(len(seats["top", v]) for v in kinds)) / (len(kinds) + 1)

    customers = [pair for t in texts for pair in zip([None, *t], [*t, None])]
    average: Counter = Counter()
    for sweep in range(sweeps):
        for u, w in customers:
            if sweep and leave(u, w):
                leave("top", w)
            if sit(u, w, left_open(u) * share(w)):
                sit("top", w, top_open())
        if sweep >= sweeps // 4:
            for u, w in set(customers) | {(u, w) for u in kinds for w in kinds}:
                own = sum(seats[u, w]) - discount * len(seats[u, w])
                average[u, w] += (own + left_open(u) * share(w)) / (strength + sum(sum(seats[u, v]) for v in kinds)) / (sweeps - sweeps // 4)
    return average


def test_language_model_agrees_with_a_plain_sampler(spark):
    draw = random.Random(9)
    texts = [["a", "b"] * draw.randrange(1, 4) + draw.choices("abcde", [8, 4, 2, 1, 1], k=6) for _ in range(12)]
    expected = plain_predictive(texts)
    schema = "doc_id long, text string"
    model = fit_language_model(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], schema), sweeps=6, samples=64)
    kinds = [None, *"abcde"]
    pairs = [(u, w) for u in kinds[1:] for w in kinds[1:]]
    scored = {r.doc_id: r.score for r in score_texts(spark.createDataFrame([(i, f"{u} {w}") for i, (u, w) in enumerate(pairs)], schema), model).collect()}
    for i, (u, w) in enumerate(pairs):
        plain = sum(math.log10(expected[p]) for p in ((None, u), (u, w), (w, None)))
        assert abs(scored[i] - plain) < 0.2, (u, w, scored[i], plain)
    # with the unseen word, the probabilities of all that can follow a word make one
    ends = {r.doc_id: r.score for r in score_texts(spark.createDataFrame([(0, None), *((k, w) for k, w in enumerate("abcde", 1)), (6, "zz")], schema), model).collect()}
    assert all(math.isfinite(s) and s < 0 for s in ends.values())


def test_main_text_on_held_out_layouts(spark):
    rng, model = np.random.default_rng(77), main_text.fit_page_model()
    pages = [main_text._training_page(rng) for _ in range(100)]
    right = total = 0
    for html, text in zip(pages, main_text.main_texts(pages, model)):
        kept = set(text.split("\n\n"))
        for _, block in main_text.parse(html).blocks:
            total += len(block)
            right += len(block) * ((block in kept) == (main_text._MARK in block))
    assert right > 0.97 * total
    odd = ["", None, "plain", "<p>a &eacute;\n b<p>c", "<div" + "><div" * 3000 + ">deep", "</p></div><table><td>x", "<script>if (a<b) '</p>'</script><p>y</p>"]
    rows = with_main_text(spark.createDataFrame([(i, h) for i, h in enumerate(odd)], "page_id long, html string")).orderBy("page_id").collect()
    assert [r.text for r in rows] == ["", "", "plain", "a é b\n\nc", "deep", "x", "y"]


def test_blocks_stay_whole_around_what_is_left_out():
    read = lambda html: [text for _, text in main_text.parse(html).blocks]
    assert read("<p>Let <math><mi>x</mi><annotation>TeX</annotation></math> be <button>no</button>small<script>a<b '</script>.<p>It's") == ["Let x be small.", "It's"]
    assert read("<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<ul><li>e</ul><li>f</ul>g") == list("abcdefg")
    page = main_text.parse("<ul><li>a<ul><li>b</ul><li>c</ul>")
    assert page.tags == ["html", "ul", "li", "ul", "li", "li"] and page.parents == [-1, 0, 1, 2, 3, 1]


@pytest.mark.parametrize("html", ["<div>" * 50_000, "<button>" * 50_000, "<p" * 50_000, "<div></b></i></x>" * 20_000, "<ul>" + "<div>" * 25_000 + "<li></li>" * 25_000])
def test_thousands_of_open_tags_are_read_quickly(html):
    start = time.process_time()
    main_text.parse(html + "end")
    assert time.process_time() - start < 10


def test_many_equal_vectors_are_compared_in_little_memory():
    ids, same = np.arange(10_000), np.ones((10_000, 64))
    tracemalloc.start()
    query, found, distance = nearest_in_tile(ids[:100], same[:100], ids, same, 10)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[:10].tolist() == list(range(1, 11)) and not distance.any() and len(query) == 1000
    assert peak < 300 << 20


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(400, 12)).astype(np.float32)
    vectors[7] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1100, [0.0] * 12), (1200, [float("nan")] * 12), (1300, [1.0, None]), (1400, [1.0, 2.0])]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(6), F.col("vec_id") % 100 == 0, parts=3).collect()
    near = defaultdict(list)
    for r in sorted(found, key=lambda r: r["rank"]):
        near[r.query_id].append((r.vec_id, r.score))
    exact = vectors.astype(float)
    for q in (0, 100, 200, 300):
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        expected = [i for i in np.lexsort((np.arange(400), distance)).tolist() if i != q][:10]
        assert [i for i, _ in near[q]] == expected and np.allclose([s for _, s in near[q]], distance[expected], atol=1e-12)
    assert set(near) == {0, 100, 200, 300}


def test_pipeline_runs_on_odd_and_empty_tables(spark, documents, scratch):
    spark.createDataFrame([(1, " ".join(words(1, 300)[5:40]))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for docs, left in ((documents, None), (documents.limit(0), 0)):
        for _, stage in corpus_pipeline.STAGES:
            columns, docs = docs.columns, stage(spark, docs, scratch)
            assert docs.columns[:len(columns)] == columns
        ids = {r.doc_id for r in docs.collect()}
        assert ids == set() if left == 0 else {3, 4, 7, 11, 92} <= ids and not {0, 1, 2, 8, 90, 91} & ids


def test_operators_take_empty_tables(spark, documents):
    none = documents.limit(0)
    for result in (stratified_shards(none), remove_repeated_spans(none), near_copies(none), with_personal_data(none),
                   keep_known_languages(none), score_texts(none, fit_language_model(none)), score_texts(documents, fit_language_model(none))):
        assert result.count() in (0, documents.count())


def test_small_sources_are_spread_over_all_shards(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "concat('t', id) text", "if(id % 2 = 0, 'large', concat('s', id)) source")
    rows = stratified_shards(docs, shards=8, parts=16).collect()
    large = Counter(r.shard for r in rows if r.source == "large")
    assert Counter(r.shard for r in rows) == dict.fromkeys(range(8), 500)
    assert all(200 < large[k] < 300 for k in range(8))


def test_numbers_of_any_length_are_read():
    # made-up addresses with thousands of digits
    zeros, ones = "0" * 6000, "1" * 6000
    assert well_formed_spans(f"x {zeros}1.1.2.3 {ones}.1.2.3") == [("ip", 2, 6009)]
    assert well_formed_spans(f"{zeros}.{zeros}.{zeros}.{zeros}") == [("ip", 0, 24003)]


def test_known_languages_keep_columns_of_the_same_name(spark):
    rows = [(i, text, lang, i, "mine") for i, (text, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("the dog", None), ("42", "en")] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_score long, lang_pred string")
    kept = keep_known_languages(docs).collect()
    assert sorted((r.doc_id, r.lang_score, r.lang_pred) for r in kept) == [(i, i, "mine") for i in range(12) if i % 4 != 3]
