"""Clusters of wide vectors against a plain version with Python integers."""

import hashlib
import math

from attar.llm import clustering, jobs


def plain(vectors: dict[int, list[float]], k: int = 8, rounds: int = 10, seed: int = 3):
    """Lloyd's algorithm row by row: id -> (cluster, distance), and the centroids."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    centroids = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for v in whole.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centroids)]
    return {i: nearest(v)[::-1] for i, v in whole.items()}, centroids


def vector(i: int) -> list[float]:
    """A made-up vector near one of five centres, in steps that floats hold exactly."""
    return [((i % 5) * (j % 7) * 64 + (i * 31 + j * 17) % 97 - 300) / 1024 for j in range(64)]


def table(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, chunk int, cluster string").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    return jobs.cluster_embeddings(spark, str(tmp_path)).collect()


def test_many_chunks_and_an_uneven_last_block_of_columns(spark):
    vectors = {i: vector(i)[:35] for i in range(50)}
    rows = clustering.integer_vectors(spark.createDataFrame(list(vectors.items()), "id long, v array<double>"), "v", 35, 1024)
    found, centroids = clustering.cluster(rows, "id", "v", clustering.first_vectors(rows, "id", "v", 3, 9), rounds=2, chunk=7)
    expected, means = plain(vectors, k=3, rounds=2, seed=9)
    assert ({r.id: (r.cluster, r.distance) for r in found.collect()}, centroids.tolist()) == (expected, means)


def test_equals_plain_version_with_ties_repeats_and_odd_rows(spark, tmp_path):
    vectors = {i: vector(i if i < 90 else 7) for i in range(120)}  # a quarter of the vectors are alike
    odd = [(900, None, 1, None), (901, [], 1, None), (902, [0.5] * 63, 1, None), (903, [None] + [0.5] * 63, 1, None),
           (904, [float("nan")] * 64, 1, None), (905, [float("-inf")] * 64, 1, None)]
    found = table(spark, tmp_path, [(i, v, 0, "x") for i, v in vectors.items()] + odd)
    expected, centroids = plain(vectors)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected
    assert len(found) == len(vectors)
    for r in found:
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)
        assert r.inertia == sum(d for _, d in expected.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_few_and_no_vectors(spark, tmp_path):
    assert [(r.vec_id, r.cluster, r.distance) for r in table(spark, tmp_path / "one", [(5, [1.5] * 64, 0, "x")])] == [(5, 0, 0)]
    assert table(spark, tmp_path / "none", []) == []
    assert len(table(spark, tmp_path / "null ids", [(None, [1.5] * 64, 0, "x"), (None, [2.5] * 64, 0, "x")])) == 2
