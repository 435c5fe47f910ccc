"""Importance resampling, fingerprint groups and centroid clusters against plain Python.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from salesmart.llm import centroid_clusters, fingerprint_groups, importance_resampling, queries

# Further columns have names that the operators use themselves.
DOCS = "doc_id long, text string, fingerprint string, rank string, id int, weight int"


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, "f", "r", 1, 2) for i, text in rows], DOCS)


def _features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, words + [" ".join(p) for p in zip(words, words[1:])]


def _buckets(text):
    return [zlib.crc32(f.encode()) % 10000 for f in _features(text)[1]]


def _drawn(docs, target, percent=25):
    """The draw, stated word by word."""
    s, t = [0] * 10000, [0] * 10000
    for count, texts in ((s, [x for _, x in docs]), (t, target)):
        for text in texts:
            for b in _buckets(text):
                count[b] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10000) / ((a + 1) * (sum(t) + 10000)))) for a, b in zip(s, t)]
    found = []
    for i, text in docs:
        own = [gain[b] for b in _buckets(text)]
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(own) // len(own) if own else 0
        found.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    long_enough = sorted((r for r, (_, text) in zip(found, docs) if len(_features(text)[0]) >= 20), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(long_enough[:percent * len(long_enough) // 100], 1):
        row[4] = place
    return found


def test_draw_follows_its_definition(spark):
    r = random.Random(3)
    words = ["The", "sun", "Été", "x9", "río", "日本", "a-b", "\x00", "END.", *(f"w{i}" for i in range(300))]
    texts = [" ".join(r.choices(words, k=r.randint(1, 80))) for _ in range(400)] + [None, "", "  ", "the " * 50_000]
    target = [" ".join(r.choices(words[:20], k=30)) for _ in range(20)] + [None]
    docs = list(enumerate(texts))
    found = importance_resampling.draw_like(_docs(spark, docs), _docs(spark, enumerate(target))).collect()
    assert sorted(([r.id, r.n_features, r.weight, r.score, r["rank"]] for r in found)) == _drawn(docs, target)
    drawn = importance_resampling.drawn_documents(_docs(spark, docs), _docs(spark, enumerate(target)))
    assert drawn.columns == [f.split()[0] for f in DOCS.split(", ")]
    assert {r.doc_id for r in drawn.collect()} == {r.id for r in found if r["rank"]}


def test_draw_of_odd_tables(spark):
    none = _docs(spark, [])
    assert importance_resampling.draw_like(none, none).collect() == []
    text = "one two three four five " * 5
    rows = [(1, text), (1, text), (None, text), (None, None)]
    found = importance_resampling.draw_like(_docs(spark, rows), none, percent=100).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3] and len(found) == 4
    ranks = [r["rank"] for r in found if r.id == 1]
    assert abs(ranks[0] - ranks[1]) == 1


def test_rare_features_get_the_bucket_of_frequent_ones():
    words = "sun moon sun moon star".encode().split()
    known = importance_resampling.head_vocabulary([(b"sun", None), (b"sun", b"moon")])
    assert len(known) == len(known.states) == 1
    for head in (known, importance_resampling.head_vocabulary([])):
        assert importance_resampling.feature_buckets(words, head).tolist() == _buckets("sun moon sun moon star")


def _simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(points):
    """Smallest place that links lead to from each place, by comparing all pairs."""
    root = list(range(len(points)))
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(points)):
        for j in range(i):
            if (points[i] ^ points[j]).bit_count() <= 4:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(points))]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    r = random.Random(5)
    base = [[r.choice(["sun", "Mond", "été", " x", f"w{r.randint(0, 999)}"]) for _ in range(r.randint(1, 400))] for _ in range(40)]
    texts = [None, "", " \n", "One", "one", "a b c", "A b  c\t", "sun " * 60_000]
    for words in base:
        for _ in range(5):
            copy = list(words)
            copy[r.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    found = sorted(fingerprint_groups.fingerprint_groups(_docs(spark, enumerate(texts))).collect())
    points = [_simhash(text) for text in texts]
    assert [row.fingerprint % (1 << 64) for row in found] == points
    assert [row.component_id for row in found] == _components(points)
    assert len({row.component_id for row in found}) < len(texts) - 50
    assert fingerprint_groups.fingerprint_groups(_docs(spark, [])).collect() == []
    odd = fingerprint_groups.fingerprint_groups(_docs(spark, [(None, "x y"), (4, "x y"), (4, "x y"), (None, "other words")])).collect()
    assert sorted(str(row.component_id) for row in odd) == ["4", "4", "4", "None"]


@pytest.mark.parametrize("spread", [3, 9, 64])
def test_near_fingerprints_of_dense_groups(spark, spread, monkeypatch):
    monkeypatch.setattr(fingerprint_groups, "BLOCK", 50)
    r = random.Random(spread)
    centres = [r.getrandbits(64) for _ in range(4)]
    points = list({r.choice(centres) ^ sum(1 << b for b in r.sample(range(64), r.randint(0, spread))) for _ in range(1200)})
    frame = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in points], "fingerprint long")
    place = {p: i for i, p in enumerate(points)}
    root = np.arange(len(points))
    for row in fingerprint_groups.near_fingerprints(frame).collect():
        root = fingerprint_groups.join_roots(root, *(np.array([place[x % (1 << 64)]]) for x in row))
    assert root.tolist() == _components(points)


def test_masks_cover_all_near_patterns():
    for count in (1, 1 << 20, 1 << 30, 1 << 36):
        masks = fingerprint_groups.block_masks(count)
        r = random.Random(count)
        for _ in range(500):
            apart = sum(1 << b for b in r.sample(range(64), 4))
            assert any(not apart & m for m in masks)
    assert len(fingerprint_groups.block_masks(1)) == 5


def _clustered(vectors, k=40, rounds=5):
    """Clusters by comparing every vector with every centroid, in Python's whole numbers."""
    points = {i: [math.floor(256 * x) for x in v] for i, v in vectors}
    centre = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]]
    for last in [False] * rounds + [True]:
        apart = {i: min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centre)) for i, p in points.items()}
        if last:
            return apart, centre
        for n in range(len(centre)):
            if own := [points[i] for i, (_, m) in apart.items() if m == n]:
                centre[n] = [sum(x) // len(own) for x in zip(*own)]


def test_clusters_equal_exact_ones(spark, scratch_dir):
    r = np.random.default_rng(2)
    vectors = [(i, (r.normal(size=64) * 0.1 + (i % 7)).astype(np.float32).tolist()) for i in range(600)]
    vectors += [(900 + i, vectors[0][1]) for i in range(50)] + [(990, [0.0] * 64), (991, [-5000.5] * 64)]
    odd = [(1000, None), (1001, []), (1002, [1.0] * 63), (1003, [None] + [1.0] * 63), (1004, [float("nan")] * 64), (1005, [float("inf")] * 64)]
    frame = spark.createDataFrame([(i, v, "c") for i, v in vectors + odd], "vec_id long, embedding array<float>, cluster string")
    frame.write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = queries.cluster_embeddings(spark, scratch_dir).collect()
    expected, centre = _clustered(vectors)
    assert {row.vec_id: (row.distance, row.cluster) for row in found} == expected and len(found) == len(vectors)
    for row in found:
        assert row.cluster_inertia == sum(d for d, n in expected.values() if n == row.cluster)
        assert row.inertia == sum(d for d, _ in expected.values())
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centre[row.cluster])).encode()).hexdigest()


def test_clusters_of_few_vectors(spark):
    kind = "vec_id long, embedding array<double>"
    assert centroid_clusters.cluster_vectors(spark.createDataFrame([], kind)).collect() == []
    rows = [(1, [0.5] * 64), (1, [0.5] * 64), (None, [2.0] * 64), (None, None)]
    found = centroid_clusters.cluster_vectors(spark.createDataFrame(rows, kind)).collect()
    assert len(found) == 3 and {row.distance for row in found} == {0}


def test_queries_return_digests(spark, scratch_dir):
    rows = [(i, f"text number {i} " * 9) for i in range(30)] + [(40, None)]
    _docs(spark, rows).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, "text number 3")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    drawn = queries.draw_like_benchmark(spark, scratch_dir)
    assert drawn.columns == ["doc_id", "n_features", "weight", "score", "rank"] and drawn.where(F.col("rank") > 0).count() == 7
    prints = {row.doc_id: row.fingerprint for row in queries.group_fingerprints(spark, scratch_dir).collect()}
    assert prints == {i: f"{_simhash(text):016x}" for i, text in rows}
