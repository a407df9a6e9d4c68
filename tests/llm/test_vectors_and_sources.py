"""Source divergence, vector codes and vector copies against plain rules, through the jobs that digest them."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from budgetlens.llm import jobs
from budgetlens.llm.source_divergence import smoothed_share, source_divergence
from budgetlens.llm.vector_codes import vector_codes
from budgetlens.llm.vector_copies import lattice_neighbours, lattice_points, vector_copies

VECTORS = "vec_id long, embedding array<float>, label int, `group` string, node long, copies string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Two labels with families of near-copies, equal vectors, ties and unusable rows, all made up for the tests."""
    draw = np.random.default_rng(5)
    rows = []
    for family in range(30):
        centre = draw.normal(size=16)
        for _ in range(1 + family):
            near = centre + draw.normal(size=16) * draw.choice([0.02, 0.1, 0.15])
            rows.append((near * draw.choice([1.0, 3.0]), family % 2))
    rows += [(rows[40][0], rows[40][1])] * 5 + [(rows[40][0], None), (np.zeros(16), 1)]
    rows = [(i * 3 % 1009, v.astype(np.float32).tolist(), label) for i, (v, label) in enumerate(rows)]
    odd = [(2001, None, 1), (2002, [None] * 16, 1), (2003, [float("nan")] * 16, 0), (2004, [float("inf")] + [1.0] * 15, 0), (2005, [], 1)]
    return [*rows, *odd]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 7, None) for r in rows], VECTORS).repartition(4)


def saved(df, folder: str, name: str) -> str:
    df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def usable(row) -> bool:
    return bool(row[1]) and all(x is not None and np.isfinite(x) for x in row[1])


def test_lattice_points_are_the_nearest():
    x = np.random.default_rng(1).normal(size=(500, 8)) * 3
    points, around = lattice_points(x), lattice_neighbours()
    assert len(around) == 240 and np.all((around ** 2).sum(axis=1) == 2)
    own = ((x - points) ** 2).sum(axis=1)
    assert np.all(own <= ((x[:, None] - points[:, None] - around) ** 2).sum(axis=2).min(axis=1) + 1e-12)


def test_vector_copies_match_all_pairs(spark, vectors, scratch):
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in jobs.vector_copy_links(spark, saved(frame(spark, vectors), scratch, "embeddings")).collect()}
    links = defaultdict(set)
    real = [(i, np.array(v, float), label) for i, v, label in filter(usable, vectors) if label is not None and any(v)]
    for i, v, label in real:
        for j, w, other in real:
            if i != j and label == other and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.98:
                links[i].add(j)
    lowest = {row[0]: row[0] for row in vectors}
    for _ in vectors:
        lowest = {i: min([low, *(lowest[j] for j in links[i])]) for i, low in lowest.items()}
    assert max(map(len, links.values())) > 10
    assert found == {i: (len(links[i]), low, i == low) for i, low in lowest.items()}


def test_vector_codes_match_plain_clustering(spark, vectors, scratch):
    found = jobs.compressed_vectors(spark, saved(frame(spark, vectors), scratch, "embeddings")).collect()
    rows = sorted((r for r in vectors if usable(r)), key=lambda r: r[0])
    scaled = np.floor(np.array([r[1] for r in rows], float) * 1024).astype(int)
    codes, error, books = [""] * len(rows), np.zeros(len(rows), int), []
    for p in range(0, 16, 4):
        own, book = scaled[:, p:p + 4], scaled[:256, p:p + 4].copy()
        nearest = lambda: ((own[:, None] - book) ** 2).sum(axis=2)
        for _ in range(4):
            chosen = nearest().argmin(axis=1)
            for e in set(chosen):
                book[e] = own[chosen == e].sum(axis=0) // (chosen == e).sum()
        codes = [c + f"{e:02x}" for c, e in zip(codes, nearest().argmin(axis=1))]
        error += nearest().min(axis=1)
        books += book.ravel().tolist()
    by_label = Counter()
    for r, e in zip(rows, error):
        by_label[r[2]] += int(e)
    digest = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    assert {tuple(r) for r in found} == {(r[0], c, e, by_label[r[2]], digest) for r, c, e in zip(rows, codes, error)}
    assert len(found) == len(rows)


def test_vectors_of_odd_tables(spark, vectors):
    none = frame(spark, []), frame(spark, vectors[-5:])
    assert [vector_codes(t)[0].count() for t in none] == [0, 0]
    assert vector_copies(none[0]).count() == 0
    assert {(r.n_links, r.component_id == r.vec_id, r.kept) for r in vector_copies(none[1]).collect()} == {(0, True, True)}
    few = frame(spark, [(4, [1.0, 2.0, 3.0, 4.0], 1), (4, [1.0, 2.0, 3.0, 4.0], 1), (None, [1.0, 2.0, 3.0, 4.0], 1), (5, [1.0, 2.0], 1), (6, [1e30] * 4, 1)])
    assert [(r.vec_id, r.error) for r in vector_codes(few)[0].orderBy("vec_id").collect()] == [(None, 0), (4, 0), (4, 0)]
    assert sorted((r.vec_id or 0, r.n_links, r.component_id) for r in vector_copies(few).collect()) == [(0, 0, None), (4, 0, 4), (4, 0, 4), (5, 0, 5), (6, 0, 6)]


def test_source_divergence_matches_plain_sums(spark, scratch):
    draw = random.Random(3)
    rows = []
    for i in range(400):
        lang, source = draw.choice(["en", "de", None]), draw.choice(["a", "b", "b", "ç", None])
        words = [f"{draw.choice(['x', 'Y', 'é', 'É'])}{chr(97 + min(draw.randrange(26), draw.randrange(26)))}" for _ in range(draw.randrange(60))]
        rows.append((i, draw.choice([" ", "1", "--"]).join(words), lang, source, "clash", 1))
    rows += [rows[3], (900, None, "en", "silent", None, 2), (901, "only once", "xx", "a", None, 2), (902, "", "xx", "b", None, 2), (903, "word " * 50_000, "de", "a", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term string, n long").repartition(3)
    counts, having = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or ""][source or ""].update(terms)
        having[lang or ""].update(set(terms))
    expected = set()
    for lang, sources in counts.items():
        kept = [t for t, n in having[lang].items() if n >= 30]
        shares = lambda c: [1 + 10 ** 9 * (c[t] + 5) // (sum(c[t] for t in kept) + 5 * len(kept)) for t in kept]
        own, all_of_them = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = sorted((-sum(abs(a - b) for a, b in zip(own[s], own[o])), o) for o in sources if o != s)
            terms = sorted((b - a, t) for t, a, b in zip(kept, own[s], all_of_them) if sources[s][t] and a > b)[:50]
            expected |= {(lang, s, part, item, -v, k) for part, found in (("pair", pairs), ("term", terms)) for k, (v, item) in enumerate(found, 1)}
    found = jobs.source_wording(spark, saved(docs, scratch, "documents")).select("lang", "source", "part", "item", "value", "rank").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert source_divergence(docs.limit(0)).count() == 0


def test_shares_of_large_counts_are_exact():
    n, total = np.array([0, 7, 10 ** 15 - 1, 123_456_789_012_345]), np.int64(10 ** 15)
    assert smoothed_share(n, total, 1000, 5).tolist() == [1 + 10 ** 9 * (int(x) + 5) // (10 ** 15 + 5000) for x in n]
