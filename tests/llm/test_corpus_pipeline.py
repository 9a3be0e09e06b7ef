"""The stages one by one and together; documents whose ids repeat or are missing."""

import random

from corpus_pipeline import STAGES, drop_contaminated, drop_near_duplicates, run

DOCUMENTS = "doc_id long, text string"


def words(start, n=60):
    return " ".join(f"word{i}" for i in range(start, start + n))


def test_copies_are_dropped_whatever_their_ids(spark):
    rows = [(1, words(0)), (1, words(0)), (None, words(0)), (2, words(100)), (2, words(200)),
            (None, words(300)), (None, words(300)), (4, words(400)), (3, words(400))]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, DOCUMENTS), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(1, words(0)), (2, words(100)), (2, words(200)), (None, words(300)), (3, words(400))], key=str)


def test_contaminated_documents_are_dropped_whatever_their_ids(spark, tmp_path):
    spark.createDataFrame([(1, words(0))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, words(0)), (None, words(100)), (1, words(0)), (1, words(200))]
    kept = drop_contaminated(spark, spark.createDataFrame(rows, DOCUMENTS), str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, words(100)), (1, words(200))], key=str)


def test_a_column_named_like_the_row_key_is_kept(spark):
    docs = spark.createDataFrame([(1, words(0), 7), (1, words(100), 8)], DOCUMENTS + ", row_key long")
    assert sorted(map(tuple, drop_near_duplicates(spark, docs, "").collect())) == [(1, words(0), 7), (1, words(100), 8)]


def test_all_stages(spark, tmp_path):
    """Documents 0 to 99 are abuse (a made-up marker word), 100 a benchmark passage, 101 to 103 copies."""
    draw = random.Random(8)
    text = lambda: " ".join("".join(draw.choice(["ba", "de", "ki", "lo", "mu"]) for _ in range(4)) for _ in range(60))
    texts = [text() + " Grumblefink " * (i < 100) for i in range(500)]
    texts[101] = texts[102] = texts[103] = text()
    rows = [(i, t, "en", ["a", "b", None][i % 3], len(t)) for i, t in enumerate(texts)] + [(500, None, "en", "a", 0)]
    schema = DOCUMENTS + ", lang string, source string, n_chars long"
    tables = {"documents": (rows, schema), "labels": ([(i, int(i < 100)) for i in range(0, 500, 2)], "doc_id long, toxic int"),
              "benchmark": ([(1, texts[100])], "item_id long, text string")}
    for name, (content, columns) in tables.items():
        spark.createDataFrame(content, columns).write.parquet(str(tmp_path / f"{name}.parquet"))
    seen = {}
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in STAGES:
        docs = stage(spark, docs, str(tmp_path))
        seen[name] = [r["doc_id"] for r in docs.collect()]
    clean = set(range(100, 501))
    assert set(seen["toxicity"]) == clean and len(seen["toxicity"]) == len(clean)
    assert set(seen["near_duplicates"]) == clean - {102, 103}
    assert set(seen["decontamination"]) == clean - {100, 102, 103}
    assert set(seen["mixing"]) <= set(seen["decontamination"]) and 500 < len(seen["mixing"]) < 700
    assert sorted(seen["sharding"]) == sorted(seen["mixing"])
    result = run(spark, str(tmp_path))
    assert sorted(r["doc_id"] for r in result.collect()) == sorted(seen["mixing"]) and result.columns[-1] == "shard"


def test_copies_under_different_notices_are_near_duplicates(spark, make_documents):
    """Notices that half of all texts carry weigh little against the text between them."""
    draw = random.Random(21)
    text = lambda n: " ".join(f"w{draw.randint(0, 50000)}" for _ in range(n))
    notices, copied = (text(30), text(30)), text(150)
    texts = [f"{notices[i % 2]} {text(150)}" for i in range(200)] + [f"{notice} {copied}" for notice in notices]
    kept = drop_near_duplicates(spark, make_documents(texts), "")
    assert {r["doc_id"] for r in kept.collect()} == set(range(201))
