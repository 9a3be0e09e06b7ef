import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerlink.llm.mixing import mix_sources, repeat_documents, source_targets
from ledgerlink.llm.sharding import assign_shards, minimax_cuts, number_within_shards, text_bytes


def greedy_needs(sizes, capacity):
    used, fill = 1, 0
    for size in sizes:
        used, fill = (used, fill + size) if fill + size <= capacity else (used + 1, size)
    return used


def test_cuts_have_the_smallest_possible_capacity(spark):
    draw = random.Random(3)
    for shards, sizes in [(4, [5, 5, 5, 5]), (3, [1] * 10), (5, [draw.randint(1, 50) for _ in range(80)]), (16, [7, 9]), (2, [3])]:
        table = spark.createDataFrame(list(enumerate(sizes)), "slot int, size long")
        cuts, alone = minimax_cuts(table, shards)
        rest = [(slot, size) for slot, size in enumerate(sizes) if slot not in alone]
        loads = Counter()
        for slot, size in rest:
            loads[sum(slot >= c for c in cuts)] += size
        left = shards - len(alone)
        best = next(c for c in range(max([s for _, s in rest], default=0), sum(sizes) + 1)
                    if greedy_needs([s for _, s in rest], c) <= left)
        assert len(cuts) < max(1, left) + 1 and max(loads.values(), default=0) <= best
        assert all(sizes[slot] * shards > sum(sizes) for slot in alone)


def test_shards_keep_copies_together_and_stay_even(make_documents):
    draw = random.Random(5)
    texts = ["copy " * 400] * 150 + ["w" * draw.randint(1, 900) + str(i) for i in range(600)] + [None, "", None, "z" * 100_000]
    rows = assign_shards(make_documents(texts), 8).collect()
    assert {len({r["shard"] for r in rows if r["text"] == t}) for t in set(texts) if t} == {1}
    sizes = defaultdict(int)
    for r in rows:
        sizes[r["shard"]] += len(r["text"] or "") + 1
    others = sorted(sizes.values())[:6]  # the copies and the long text have shards of their own
    assert set(sizes) == set(range(8)) and max(others) - min(others) < 3000
    assert assign_shards(make_documents(texts).limit(0), 8).count() == 0


def test_positions_are_gapless(make_documents):
    documents = make_documents([f"text {i % 50}" for i in range(500)])
    numbered = number_within_shards(assign_shards(documents, 4), "doc_id", ["n_chars"], pieces=8)
    for shard, slots in numbered.groupBy("shard").agg(F.sort_array(F.collect_list("slot"))).collect():
        assert slots == list(range(len(slots)))


def test_targets_share_the_excess(spark):
    sizes = {"a": 100, "b": 10, "c": 1000, "d": 50, None: 300}
    table = spark.createDataFrame([(s, n, 1) for s, n in sizes.items()], "source string, source_size long, n_docs long")
    weights, budget = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2])), 1.5 * sum(sizes.values())
    full = {}
    while True:
        left = {s: w for s, w in weights.items() if s not in full}
        target = {s: (budget - sum(full.values())) * w / sum(left.values()) for s, w in left.items()}
        over = {s: 2.0 * sizes[s] for s in left if target[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    got = {r["source"]: r["target"] for r in source_targets(table).collect()}
    assert all(abs(got[s] - t) < 1e-6 for s, t in (target | full).items())


def test_mix_meets_targets_and_repeats(make_documents):
    draw = random.Random(9)
    texts = ["w " * draw.randint(1, 60) for _ in range(900)] + [None, "", " \t\n"]
    documents = make_documents(texts, [["a", "b", None][i % 3] for i in range(903)])
    mixed = mix_sources(documents)
    rows = mixed.selectExpr("row.source", "row.doc_id", "size", "target", "copies").collect()
    assert len(rows) == 903 and all(r["size"] == len((texts[r["doc_id"]] or "").split()) for r in rows)
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) < 0.02 * own[0]["target"]
        assert max(r["copies"] for r in own) <= 2
    assert sorted(map(tuple, mix_sources(documents).select("row.doc_id", "copies").collect())) == sorted(
        (r["doc_id"], r["copies"]) for r in rows)
    repeated = repeat_documents(mixed)
    assert repeated.columns == documents.columns and repeated.count() == sum(r["copies"] for r in rows)
    assert repeat_documents(mix_sources(documents.limit(0))).count() == 0
