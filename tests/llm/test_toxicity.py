"""The toxic texts are made up: a marker word stands for abuse."""

import random

from ledgerlink.llm.toxicity import score_toxicity, train, without_toxic


def test_learns_a_marker_and_scores_held_out_texts(spark, make_documents):
    draw = random.Random(6)
    syllables = ["ba", "de", "ki", "lo", "mu", "re", "sa", "ti"]
    word = lambda: "".join(draw.choice(syllables) for _ in range(3))
    def text(toxic):
        words = [word() for _ in range(draw.randint(5, 60))]
        return " ".join(words + ["Grumblefink"] * toxic + [word()])
    kinds = [i % 4 == 0 for i in range(600)]
    documents = make_documents([text(k) for k in kinds] + [None, "", "x" * 50_000])
    labels = spark.createDataFrame([(i, int(k)) for i, k in enumerate(kinds[:400])] + [(401, None), (9999, 1)], "doc_id long, toxic long")
    model = train(documents, labels)
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(documents, model).collect()}
    right = sum((scores[i] >= 0.7) == kinds[i] for i in range(400, 600))
    assert right >= 195 and len(scores) == 603 and scores[600] == scores[601] < 0.7
    kept = without_toxic(documents, model)
    assert kept.schema == documents.schema and kept.count() == sum(s < 0.7 for s in scores.values())


def test_without_examples_nothing_is_toxic(spark, make_documents):
    documents = make_documents(["a", None])
    model = train(documents, spark.createDataFrame([], "doc_id long, toxic long"))
    assert all(r["score"] < 0.01 for r in score_toxicity(documents, model).collect())
