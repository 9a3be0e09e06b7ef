import random
from collections import Counter

import numpy as np

from ledgerlink.llm.near_duplicates import (
    WeightedShingles, connected_groups, inverse_frequencies, near_duplicate_groups, similarities, weighted_samples)
from ledgerlink.llm.words import mix, seeds


def test_samples_agree_as_often_as_sets_are_similar():
    hashes = seeds(300, 77)
    one = np.random.default_rng(1).uniform(0.5, 3, 300)
    two = one * np.random.default_rng(2).choice([1, 1, 1, 0.3, 2], 300)
    expected = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    a, b = (weighted_samples(hashes, w, np.array([0]), 4000)[0] for w in (one, two))
    assert abs((a == b).mean() - expected) < 0.04
    assert (weighted_samples(mix(hashes), one, np.array([0]), 4000)[0] == a).mean() < 0.01


def test_similarities_equal_brute_force():
    draw = random.Random(6)
    texts = [" ".join(draw.choice("abc") for _ in range(draw.randint(0, 60))).encode() for _ in range(30)]
    idf = np.empty(0, np.uint64), np.empty(0), 1.5
    def shingles(text):
        words = text.split()
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()
    one, two = np.arange(12), np.arange(12, 30)
    with np.errstate(invalid="ignore"):
        found = similarities(WeightedShingles(texts, idf), one, two)
    for i in one:
        for j in two:
            a, b = shingles(texts[i]), shingles(texts[j])
            if a or b:
                assert abs(found[i, j - 12] - (a & b).total() / (a | b).total()) < 1e-9


def groups(documents, **settings):
    return {r["doc_id"]: r["group_id"] for r in near_duplicate_groups(documents, **settings).collect()}


def test_copies_edits_and_other_texts(make_documents):
    draw = random.Random(4)
    text = lambda n: [f"w{draw.randint(0, 5000)}" for _ in range(n)]
    base, other = text(300), text(250)
    def edited(words):
        words = list(words)
        words[draw.randrange(len(words))] = f"edit{draw.random()}"
        return " ".join(words)
    texts = [edited(base) for _ in range(120)] + [" ".join(other)] * 30 + [edited(other), " ".join(other).upper()]
    unrelated = [" ".join(text(n)) for n in (1, 2, 4, 5, 50, 500, 5000)]
    # half of the shared text is not enough
    unrelated.append(" ".join(base[:150] + text(150)))
    texts += unrelated + [None, "", "?", "!", "?"]
    found = groups(make_documents(texts))
    assert [found[i] for i in range(120)] == [0] * 120
    assert [found[i] for i in range(120, 152)] == [120] * 32
    assert [found[i] for i in range(152, 160)] == list(range(152, 160))
    assert [found[i] for i in range(160, 165)] == [160, 160, 162, 163, 162]


def test_bucket_with_a_large_and_a_small_group(make_documents):
    """Texts near one base, of which some are linked only to a few others."""
    draw = random.Random(9)
    base = [f"w{draw.randint(0, 5000)}" for _ in range(200)]
    texts = []
    for n in [1] * 60 + [7] * 40:
        words = list(base)
        for at in draw.sample(range(200), n):
            words[at] = f"edit{draw.random()}"
        texts.append(" ".join(words))
    def shingles(text):
        words = text.split()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    sets, expected = [shingles(t) for t in texts], list(range(100))
    for i in range(100):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if g == high else g for g in expected]
    # every shingle weighs the same, and one sample to a band misses no pair
    found = groups(make_documents(texts), common=1.1, bands=64, rows=1)
    assert len(set(expected)) > 1
    assert [found[i] for i in range(100)] == expected


def test_empty_table(make_documents):
    assert groups(make_documents(["a"]).limit(0)) == {}
    assert groups(make_documents([None])) == {0: 0}


def test_chains_form_one_group(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (101, 102)]
    found = dict(map(tuple, connected_groups(spark.createDataFrame(links, "head long, id long")).collect()))
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


def test_weights_follow_how_many_documents_have_a_shingle(make_documents):
    """A notice in a fifth of all texts weighs less than their own words; many copies do not make a text common."""
    draw = random.Random(12)
    text = lambda n: " ".join(f"w{draw.randint(0, 50000)}" for _ in range(n))
    notice, copied = text(5), text(40)
    texts = [text(40) + (" " + notice if i % 5 == 0 else "") for i in range(200)] + [f"{copied} edit{i}" for i in range(100)]
    documents = make_documents(texts).selectExpr("doc_id as id", "cast(text as binary) as text")
    idf = inverse_frequencies(documents)
    common, own, shared = (WeightedShingles([t.encode()], idf).weights.mean() for t in (notice, texts[1], copied))
    assert common < 2.2 < 4 < min(own, shared)
