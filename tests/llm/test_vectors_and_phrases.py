"""Vector search, whitening and collocations against direct calculations."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerotally.llm import collision_search, collocations, queries, whitening
from aerotally.llm.passages import occurs_again


def embeddings(spark, folder):
    """Ids and vectors of the rows that take part in searches."""
    rows = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect()
    sound = [r for r in rows if r["embedding"] and None not in r["embedding"]
             and np.isfinite(r["embedding"]).all()]
    return (np.array([r["vec_id"] for r in sound]),
            np.array([r["embedding"] for r in sound], dtype=float))


@pytest.mark.parametrize("table", ["sf0.1", "odd"])
def test_similar_vectors(spark, table):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table)
    ids, vectors = embeddings(spark, folder)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = defaultdict(list)
    for row in queries.similar_vectors(spark, folder).orderBy("query_id", "rank").collect():
        found[row["query_id"]].append((row["rank"], row["vec_id"], row["score"]))
    assert set(found) == {i for i in ids if i % 50 == 0}
    hits = total = 0
    for query, rows in found.items():
        best = defaultdict(lambda: -2.0)
        for own in units[ids == query]:
            for name, score in zip(ids, units @ own):
                best[name] = max(best[name], score)
        best.pop(query)
        assert [r[0] for r in rows] == [1, 2, 3, 4, 5]
        assert [(-s, n) for _, n, s in rows] == sorted((-s, n) for _, n, s in rows)
        for _, name, score in rows:
            assert score == pytest.approx(best[name], abs=1e-12)
        expected = sorted(best, key=lambda n: -best[n])[:5]
        hits += len({r[1] for r in rows} & set(expected))
        total += 5
    assert hits >= 0.95 * total


def test_nearest_with_copies_and_odd_rows(spark):
    common = [1.0, 2.0, 2.0]
    rows = ([(i, common, "x") for i in range(60)] + [(100, [2.0, 4.0, 4.1], None), (3, common, "x")]
            + [(200, None, "x"), (201, [], "x"), (202, [0.0] * 3, "x"), (203, [1.0, None, 1.0], "x"),
               (204, [float("nan")] * 3, "x"), (None, common, "x"), (205, [1.0, 1.0], "x")])
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string")
    every = collision_search.nearest(table, F.lit(True), 3)
    found = defaultdict(list)
    for row in every.orderBy("query_id", "rank").collect():
        found[row["query_id"]].append(row["vec_id"])
    assert found[0] == [1, 2, 3] and found[3] == [0, 1, 2] and found[50] == [0, 1, 2]
    assert found[100] == [0, 1, 2] and set(found) == set(range(60)) | {100}
    assert collision_search.nearest(table.limit(0), F.lit(True), 3).count() == 0


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_whitened_vectors(spark, table):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table)
    ids, vectors = embeddings(spark, folder)
    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    expected = centred @ directions[:, :32] / np.sqrt(values[:32])
    deviation = ((n * x - sums) ** 2).sum(axis=1)

    frame = queries.whitened_vectors(spark, folder).toPandas()
    assert len(frame) == 32 * n and set(frame["n"]) == {n}
    assert frame["identity_error"].nunique() == 1 and frame["identity_error"].max() < 1e-9
    assert frame.groupby("component")["explained"].first().to_numpy() == pytest.approx(
        values[:32] / values.sum(), rel=1e-10)
    for component, part in frame.groupby("component"):
        own = sorted(zip(part["vec_id"], part["deviation"], part["whitened"].round(6)))
        signs = [sorted(zip(ids, deviation, (s * expected[:, component - 1]).round(6)))
                 for s in (1, -1)]
        assert any(all(a[:2] == b[:2] and abs(a[2] - b[2]) < 1e-5 for a, b in zip(own, other))
                   for other in signs)


def test_whitening_of_odd_rows(spark):
    rows = [(1, [1, 5, 7]), (1, [1, 5, 7]), (None, [3, 1, 7]), (4, None), (5, []), (6, [1, None, 2]),
            (7, [1, 2])]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, x array<long>, n int")
    found = whitening.whiten(table, 32).collect()
    assert [(r["vec_id"], r["component"], r["n"], r["deviation"]) for r in found] == [
        (1, 1, 3, 20), (1, 1, 3, 20), (None, 1, 3, 80)]
    assert [abs(r["whitened"]) for r in found] == pytest.approx([0.5 ** 0.5] * 2 + [2 ** 0.5])
    assert whitening.whiten(table.limit(0), 32).count() == 0
    assert whitening.whiten(table.where("vec_id = 1"), 32).count() == 0


@pytest.mark.parametrize("kind", ["random", "equal", "rank", "graded", "blocks"])
def test_principal_directions(kind):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(80, 12))
    rows = {"random": rows, "equal": np.linalg.qr(rows)[0], "rank": np.hstack([rows, rows]),
            "graded": rows * np.logspace(0, -9, 12),
            "blocks": np.kron(np.eye(2), np.linalg.qr(rows)[0] * np.arange(1, 13))}[kind]
    factor = np.linalg.qr(rows, mode="r")
    values, directions = whitening.principal_directions(factor, rows.shape[1])
    count = np.linalg.matrix_rank(rows)
    assert values == pytest.approx(np.linalg.svd(rows, compute_uv=False)[:count] ** 2, rel=1e-10)
    assert np.abs(directions.T @ directions - np.eye(count)).max() < 1e-10
    assert np.abs(factor.T @ (factor @ directions) - directions * values).max() < 1e-10 * values[0]


def mined(rows, least=10, longest=3, limit=2000):
    """Collocations by counting every phrase."""
    times, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            for size in range(1, longest + 1):
                times[lang].update(tuple(own[p:p + size]) for p in range(len(own) - size + 1))
    out = []
    for lang, f in times.items():
        covered = Counter()
        for phrase, a in f.items():
            if a >= least and len(phrase) > 2:
                for size in range(2, len(phrase)):
                    for p in range(len(phrase) - size + 1):
                        part = phrase[p:p + size]
                        covered[part] = max(covered[part], a)
        best = []
        for phrase, a in f.items():
            if a >= least and len(phrase) > 1 and 100 * covered[phrase] < 50 * a:
                score, _, left, right = min(
                    (10 ** 6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]],
                     f[phrase[k:]]) for k in range(1, len(phrase)))
                best.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, words[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:limit], 1)]
    return sorted(out)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_best_collocations(spark, table):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    found = sorted(tuple(r) for r in queries.best_collocations(spark, folder).collect())
    assert found and found == mined(docs.select("lang", "text").collect())


def test_collocations_that_the_sample_misses(spark):
    """Made-up texts: every phrase stands in one document, so most are not sampled."""
    texts = [" ".join(f"a{k} b{k}\tC{k} d{k}, né!" for _ in range(12)) for k in range(40)]
    rows = [(k, None if k % 2 else "xx", t, k) for k, t in enumerate([*texts, None, "", " ,\n"])]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, size long")
    found = collocations.collocations(docs, longest=4, limit=15)
    assert sorted(map(tuple, found.collect())) == mined([r[1:3] for r in rows], longest=4, limit=15)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_a_filter_of_phrases_takes_few_jobs_on_many_partitions(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before, jobs = spark.conf.get(setting), spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.conf.set(setting, "false")  # all 8 shuffle partitions stay
    try:
        earlier = set(jobs(None))
        bits = collocations._filter(spark.range(1000).select(F.col("id").alias("key")))
        taken = set(jobs(None)) - earlier
    finally:
        spark.conf.set(setting, before)
    assert occurs_again(bits, np.arange(2000)).tolist() == [True] * 1000 + [False] * 1000
    assert len(taken) <= 3
