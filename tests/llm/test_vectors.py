"""Clusters and codes compared with the same steps taken one by one in Python."""

import hashlib
import random

import numpy as np
import pytest

from ledgerlink.llm.centroid_clusters import cluster_vectors, with_inertia
from ledgerlink.llm.vector_codes import encode_vectors, with_label_error

VECTORS = "vec_id long, embedding array<float>, label int, cluster string, error long"
BAD = [None, [], [1.0] * 3, [None] + [0.5] * 7, [float("nan")] + [0.5] * 7, [float("inf")] + [0.5] * 7, [0.5] * 9]


def scaled(vector):
    return [int(256 * x // 1) for x in vector]


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def nearest(v, entries):
    return min(range(len(entries)), key=lambda i: (squared(v, entries[i]), i))


def moved(entries, vectors, own):
    groups = [[v for v, o in zip(vectors, own) if o == i] for i in range(len(entries))]
    return [[sum(c) // len(g) for c in zip(*g)] if g else e for e, g in zip(entries, groups)]


@pytest.fixture(scope="module")
def vectors():
    """Loose groups, exact copies, ties on a coarse grid and one very large component."""
    draw = random.Random(4)
    centres = [[draw.uniform(-1, 1) for _ in range(8)] for _ in range(6)]
    rows = [[c + draw.gauss(0, 0.1) for c in draw.choice(centres)] for _ in range(300)]
    rows += [[draw.choice([-0.5, 0.0, 0.5]) for _ in range(8)] for _ in range(150)] + [[0.25] * 8] * 60 + [[9000.0] + [0.0] * 7]
    return [[float(np.float32(x)) for x in row] for row in rows]


def table(spark, vectors):
    rows = [(i, v, [None, 1, 2][i % 3], "kept", i) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(10_000 + i, v, 1, "bad", 0) for i, v in enumerate(BAD)], VECTORS).repartition(5)


@pytest.mark.parametrize("k,bits", [(7, 6), (7, 2), (1, 6), (1000, 4)])
def test_clusters_equal_brute_force(spark, vectors, k, bits):
    points = [scaled(v) for v in vectors]
    order = sorted(range(len(points)), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:k]]
    rounds = 1 if k > 100 else 3
    for _ in range(rounds):
        centroids = moved(centroids, points, [nearest(p, centroids) for p in points])
    own = [nearest(p, centroids) for p in points]
    found = cluster_vectors(table(spark, vectors), k=k, rounds=rounds, size=8, bits=bits)
    assert found.centroids.tolist() == centroids
    rows = {r["vec_id"]: r for r in with_inertia(found).collect()}
    apart = [squared(p, centroids[o]) for p, o in zip(points, own)]
    assert {i: (r["cluster"], r["distance"]) for i, r in rows.items()} == {i: x for i, x in enumerate(zip(own, apart))}
    assert all(r["cluster_inertia"] == sum(a for a, o in zip(apart, own) if o == r["cluster"]) and r["inertia"] == sum(apart)
               for r in rows.values())


@pytest.mark.parametrize("parts,entries,rounds", [(4, 16, 3), (2, 5, 2), (8, 256, 2), (4, 1, 1)])
def test_codes_equal_brute_force(spark, vectors, parts, entries, rounds):
    width = 8 // parts
    points = [[scaled(v)[p * width:(p + 1) * width] for v in vectors] for p in range(parts)]
    books, codes = [p[:entries] for p in points], None
    for step in range(rounds + 1):
        codes = [[nearest(x, book) for x in part] for part, book in zip(points, books)]
        if step < rounds:
            books = [moved(book, part, own) for book, part, own in zip(books, points, codes)]
    found = encode_vectors(table(spark, vectors), parts, entries, rounds, size=8, keep=("label",))
    assert found.books.tolist() == books
    rows = {r["vec_id"]: r for r in with_label_error(found.coded).collect()}
    assert {i: list(r["codes"]) for i, r in rows.items()} == {i: [c[i] for c in codes] for i in range(len(vectors))}
    errors = [sum(squared(points[p][i], books[p][codes[p][i]]) for p in range(parts)) for i in range(len(vectors))]
    assert all(r["error"] == errors[i] and r["label_error"] == sum(errors[i % 3::3]) for i, r in rows.items())


def test_without_usable_vectors(spark):
    bad = table(spark, [])
    assert with_inertia(cluster_vectors(bad, size=8)).count() == 0
    assert with_label_error(encode_vectors(bad, 4, size=8, keep=("label",)).coded).count() == 0


def test_repeated_ids_are_vectors_of_their_own(spark):
    rows = spark.createDataFrame([(1, [0.0] * 8, 1, "", 0)] * 3 + [(None, [1.0] * 8, None, "", 0)], VECTORS)
    assert cluster_vectors(rows, k=2, size=8).members.count() == 4
    assert encode_vectors(rows, 4, 2, size=8).coded.count() == 4
