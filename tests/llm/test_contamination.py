import random
import re

from pyspark.sql import functions as F

from ledgerlink.llm.contamination import benchmark_hits, benchmark_windows, contamination, shared_windows

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(documents, items, window=13):
    windows = {}
    for item, text in items:
        w = words(text)
        size = min(window, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[k:k + size]), set()).add(item)
    result = {}
    for i, text in enumerate(documents):
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(w[k:k + size])]
        items_found = sorted(str(f) for f in found if f is not None)
        result[i] = (len(w), len(hit), items_found, bool(hit) and 20 * len(hit) >= len(w))
    return result


def found(documents, benchmark):
    return {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"])
            for r in contamination(documents, benchmark).collect()}


def test_matches_brute_force_on_small_vocabulary(spark, make_documents):
    draw = random.Random(7)
    text = lambda n: " ".join(draw.choice(["Ab", "c", "dé", "12", "x-y"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([40, 13, 14, 12, 6, 5, 4, 0])]
    items += [(3, items[0][1]), (None, text(20)), (9, None), (10, "...")]
    texts = [text(n) for n in (0, 1, 12, 13, 200, 3000)] + [None, "", "?!"]
    texts += [f"{text(30)} {items[1][1].upper()}, {text(3)} {items[0][1]}", items[2][1], items[2][1]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert found(make_documents(texts), benchmark) == brute_force(texts, items)


def test_empty_tables(spark, make_documents):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert found(make_documents(["a b c", None]), empty) == {0: (3, 0, [], False), 1: (0, 0, [], False)}
    assert found(make_documents(["a"]).limit(0), empty) == {}


def test_passage_shared_by_many_documents_and_items(spark, make_documents):
    passage = " ".join(f"w{k}" for k in range(20))
    n = 1000
    benchmark = spark.range(n).selectExpr("id as item_id", f"concat('{passage} ', id) as text")
    documents = spark.range(n).selectExpr("id as doc_id", f"concat(id, ' {passage}') as text")
    windows = benchmark_windows(benchmark)
    assert benchmark_hits(documents, windows, shared_windows(windows)).count() == 9 * n  # 8 windows and the text itself
    result = contamination(documents, benchmark, about={"n_items": F.size("items")})
    assert result.groupBy("n_words", "n_hit", "n_items").count().collect() == [(21, 20, n, n)]
