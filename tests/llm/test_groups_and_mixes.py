"""Clusters, spelling variants and source mixtures against plain Python.

All vectors, texts and sizes are made up for the tests. Odd rows hold nulls, wrong lengths,
empty and very long texts, repeated rows and extra columns with clashing names.
"""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferryline.llm import clustering, queries, spelling
from ferryline.llm.mixing import in_training_order, mixture, numbered

WORD = r"[^\x20\x09-\x0D]+"


def _vectors():
    rng = random.Random(2)
    rows = [(k, [rng.gauss(k % 7, 1.5) for _ in range(64)]) for k in range(300)]
    rows += [(1000 + k, [0.5] * 64) for k in range(200)] + rows[:5]
    odd = [(2000, None), (2001, []), (2002, [1.0] * 63), (2003, [None] + [1.0] * 63), (2004, [float("nan")] * 64),
           (2005, [float("-inf")] + [0.0] * 63)]
    return rows, rows + odd


def _plain_clusters(rows, clusters, rounds):
    vectors = [[int(np.floor(np.float32(x) * 64.0)) for x in v] for _, v in rows]
    first = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for (i, _), v in zip(rows, vectors))
    centroids = [v for _, v in first[:clusters]]
    for last in [False] * rounds + [True]:
        placed = [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for v in vectors]
        for k in range(len(centroids)) if not last else ():
            own = [v for v, (_, j) in zip(vectors, placed) if j == k]
            if own:
                centroids[k] = [sum(c) // len(own) for c in zip(*own)]
    inertia = Counter()
    for distance, k in placed:
        inertia[k] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return Counter((i, k, d, inertia[k], sum(inertia.values()), digests[k]) for (i, _), (d, k) in zip(rows, placed))


def test_clusters_are_those_of_a_full_search(spark):
    rows, odd = _vectors()
    frame = spark.createDataFrame([(*r, 9, "x") for r in odd], "vec_id long, embedding array<float>, cluster int, n string").repartition(4)
    got = clustering.clustered(frame, clusters=6, rounds=2)
    assert Counter(map(tuple, got.collect())) == _plain_clusters(rows, 6, 2)
    few = frame.where("vec_id < 3").dropDuplicates(["vec_id"])
    assert sorted(r.distance for r in clustering.clustered(few).collect()) == [0, 0, 0]
    assert clustering.clustered(frame.limit(0)).count() == 0


def test_progressive_search_finds_the_nearest_centroid():
    rng = np.random.default_rng(4)
    for spread in (1, 50, clustering.LARGEST):
        vectors, centroids = (rng.integers(-spread, spread + 1, (n, 64)) for n in (400, 33))
        distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster, distance = clustering.nearest(vectors, centroids)
        assert (cluster == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_components_without_an_exact_distance_fail_the_job(spark):
    frame = spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="no exact distance"):
        clustering.clustered(frame).count()


def _edits(word):
    """All words one edit away, over the letters that the tests use."""
    splits = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    letters = "abcdeé"
    return ({a + b[1:] for a, b in splits if b} | {a + c + b for a, b in splits for c in letters}
            | {a + c + b[1:] for a, b in splits if b for c in letters}) - {word}


def _plain_variants(words):
    words = {w: n for w, n in words.items() if len(w) >= 5}
    near = {w: _edits(w) & words.keys() for w in words}
    form = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: f if f and words[f] >= 2 * words[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (n, form[w], root(w), len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("common", [1, 50])
def test_variants_are_those_of_all_edits(spark, monkeypatch, common):
    monkeypatch.setattr(spelling, "COMMON_WORDS", common)
    monkeypatch.setattr(spelling, "LIST_PART", 30)
    rng = random.Random(6)
    words = {"".join(rng.choices("abcdé", k=rng.randint(3, 9))): 3 + int(rng.paretovariate(0.6)) % 10**9 for _ in range(3000)}
    words |= {"aaaaa": 5, "aaaaaa": 5, "aaaaaaa": 20, "a" * 3000: 4, "a" * 2999: 9}
    frame = spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, form string").repartition(3)
    got = {r.word: (r.n, r.form, r.root, r.n_near, r.form_n) for r in spelling.variants(frame).collect()}
    assert got == _plain_variants(words)
    assert spelling.variants(frame.limit(0)).count() == 0


def test_chosen_grams_have_no_place_in_common():
    rng = random.Random(8)
    for _ in range(2000):
        word = "".join(rng.choices("ab", k=rng.randint(5, 12)))
        common = {"".join(rng.choices("^ab$", k=rng.randint(2, 4))): rng.randint(60, 90) for _ in range(12)}
        found = spelling.grams(word, common)
        chosen = spelling.spread(found, common)
        places = [set(range(start, start + len(g))) for g, start in found if g in chosen]
        assert not set.intersection(*places)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdeABé", k=rng.randint(4, 7))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 400))) + "," for _ in range(120)]
    texts += [None, "", "  \t", "one-two, ×three\n\nfour", " ".join(rng.choices(words, k=30_000))]
    rows = [(k, t, None if k % 5 == 0 else f"s{k % 4}", "z", 1) for k, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, source string, word string, size int").write.parquet(f"{path}/documents.parquet")
    return path, rows


def test_word_variants_of_a_folder(spark, folder):
    path, rows = folder
    counts = Counter()
    for i, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            digest = zlib.crc32(f"{i}:{run}".encode())
            place = digest % len(run)
            counts[run[:place] + run[place + 1:] if digest % 97 == 0 else run] += 1
    want = _plain_variants({w: n for w, n in counts.items() if n >= 3})
    assert {r.word: (r.n, r.form, r.root, r.n_near, r.form_n) for r in queries.word_variants(spark, path).collect()} == want


def test_each_source_gives_its_target(spark, folder):
    path, rows = folder
    got = {r.doc_id: r for r in queries.source_mixture(spark, path).collect()}
    sizes, taken, of = defaultdict(int), defaultdict(int), {}
    for i, text, source, *_ in rows:
        n = len(re.findall(WORD, text or ""))
        assert got[i]["size"] == n and 0 <= got[i].taken <= 2 * n
        sizes[source] += n
        taken[source] += got[i].taken
        of[source] = got[i].target, got[i].source_size
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights, budget = dict(zip(order, [5, 2, 1] * 9)), 1.5 * sum(sizes.values())
    targets, free = {}, set(order)
    while True:
        rest = budget - sum(targets.values())
        over = {s for s in free if rest * weights[s] / sum(weights[x] for x in free) > 2 * sizes[s]}
        if not over:
            targets |= {s: rest * weights[s] / sum(weights[x] for x in free) for s in free}
            break
        targets |= {s: 2 * sizes[s] for s in over}
        free -= over
    for source in order:
        assert of[source] == (pytest.approx(targets[source]), sizes[source]) and 0 <= targets[source] - taken[source] < 1.001
    assert {r.doc_id: r.taken for r in queries.source_mixture(spark, path).collect()} == {i: r.taken for i, r in got.items()}


def test_sources_interleave_by_weight(spark):
    rows = spark.createDataFrame([(k, "ab"[k % 2], 10) for k in range(2000)], "doc_id long, source string, size long")
    weights = spark.createDataFrame([("a", 3), ("b", 1), ("c", 5)], "source string, weight int")
    mix = [r.source for r in in_training_order(mixture(rows, weights, share=0.5, repeats=1)).collect()]
    assert len(mix) == 1000 and all(abs(mix[:n].count("a") - 0.75 * n) <= 2 for n in range(0, 1001, 50))


def test_mixtures_of_odd_rows(spark):
    rows = spark.createDataFrame([(1, "a", 10), (1, "a", 10), (None, None, 7), (2, "a", None), (3, "b", -4), (4, "unweighted", 5)],
                                 "doc_id long, source string, size long")
    weights = spark.createDataFrame([("a", 1), (None, 1), ("b", 1)], "source string, weight int")
    got = Counter((r.doc_id, r.taken) for r in mixture(rows, weights, share=10.0, repeats=3).collect())
    assert got == Counter({(1, 30): 2, (None, 21): 1, (2, 0): 1, (3, 0): 1, (4, 0): 1})
    assert mixture(rows.limit(0), weights).count() == 0


def test_rows_are_numbered_over_all_tasks(spark):
    got = numbered(spark.range(1000).select((F.col("id") * 7 % 1000).alias("x")).repartition(5), F.col("x").desc()).collect()
    assert sorted((r.number, r.x) for r in got) == [(k, 999 - k) for k in range(1000)]
