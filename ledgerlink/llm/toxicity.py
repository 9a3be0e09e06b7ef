"""Toxicity by a character n-gram classifier with naive Bayes features.

A text is lower-cased and its n-grams are hashed to a fixed number of features.
Each feature present has the value of its naive Bayes log-count ratio: how much
likelier it is in toxic training texts than in others.  Logistic regression
then weighs these values, so that n-grams that repeat one another share their
weight.

Training reads at most about ``sample`` labelled texts of each class, picked by
a hash of their id; scoring reads whole texts of all documents.  The model is
one number per feature, whatever the size of the corpus.

Null texts count as empty and get the score of a text without known n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .words import mix

SIZES = (4, 6)
BITS = 20
FEATURES = 1 << 14


def ngrams(text: str, sizes: tuple[int, ...] = SIZES, bits: int = BITS) -> np.ndarray:
    """The distinct hashed character n-grams of a text."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    found = []
    for size in sizes:
        rolled = np.full(max(0, len(codes) - size + 1), size, dtype=np.uint64)
        for j in range(size):
            rolled = rolled * np.uint64(0x100000001B3) + codes[j:j + len(rolled)]
        found.append(mix(rolled) >> np.uint64(64 - bits))
    return np.unique(np.concatenate(found)).astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each hashed n-gram and the intercept."""

    weights: np.ndarray
    intercept: float
    sizes: tuple[int, ...]

    def score(self, text: str) -> float:
        """Probability from 0 to 1 that a text is toxic."""
        bits = len(self.weights).bit_length() - 1
        logit = self.intercept + float(self.weights[ngrams(text, self.sizes, bits)].sum())
        return float(1 / (1 + np.exp(-np.clip(logit, -50, 50))))


def training_sample(documents: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str,
                    sample: int) -> DataFrame:
    """About ``sample`` labelled texts of each class at most: (label, text).

    Their ids are picked first; being so few, they go to where the texts are.
    Repeated labels count once.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    sizes = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = F.lit(0.0)
    for value in (0, 1):
        share = F.when(F.col("label") == value, min(1.0, sample / max(1, sizes.get(value, 0)))).otherwise(share)
    draw = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1 << 30)) / float(1 << 30)
    picked = cut_lineage(known.where(draw < share).distinct())
    if picked.count() <= 4 * sample:
        picked = F.broadcast(picked)
    return (documents.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .join(picked, "id").select("label", "text"))


def train(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
          label: str = "toxic", sample: int = 6_000, sizes: tuple[int, ...] = SIZES, bits: int = BITS,
          features: int = FEATURES, smoothing: float = 1.0, penalty: float = 0.01,
          balance: float = 0.5) -> ToxicityModel:
    """Fit the classifier on labelled documents.

    The ``features`` n-grams whose log-count ratio is furthest from zero for the
    number of texts behind it are kept.  With ``balance`` 1 both classes weigh the
    same in the fit, with 0 every text does.  Without texts of both classes
    every text gets the score 0.
    """
    rows = cut_lineage(training_sample(documents, labels, doc_id, text, label, sample))
    totals = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    weights = np.zeros(1 << bits, dtype=np.float64)
    if not totals.get(0) or not totals.get(1):
        return ToxicityModel(weights, -50.0, sizes)

    def count(batches):
        seen = np.zeros((2, 1 << bits), dtype=np.int64)
        for batch in batches:
            for kind, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                seen[kind, ngrams(content.as_py(), sizes, bits)] += 1
        used = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[1, used]), pa.array(seen[0, used])],
                                         names=["feature", "toxic", "clean"])

    toxic = (F.col("toxic") + smoothing) / (totals[1] + 2 * smoothing)
    clean = (F.col("clean") + smoothing) / (totals[0] + 2 * smoothing)
    chosen = (rows.mapInArrow(count, "feature long, toxic long, clean long")
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .withColumn("ratio", F.log(toxic / clean))
              .orderBy(F.desc(F.abs("ratio") * F.sqrt(F.col("toxic") + F.col("clean") * totals[1] / totals[0])), "feature")
              .limit(features).select("feature", "ratio").toArrow())
    place = np.full(1 << bits, -1, dtype=np.int64)
    place[chosen["feature"].to_numpy()] = np.arange(chosen.num_rows)
    ratios = chosen["ratio"].to_numpy()

    def values(batches):
        for batch in batches:
            found = [place[ngrams(content.as_py(), sizes, bits)] for content in batch.column(1)]
            found = [np.sort(f[f >= 0]) for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.float64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array([ratios[f] for f in found], pa.list_(pa.float64()))], names=["label", "at", "ratio"])

    n = len(ratios)
    vector = F.udf(lambda at, ratio: SparseVector(n, at, ratio), VectorUDT())
    examples = (rows.mapInArrow(values, "label double, at array<int>, ratio array<double>")
                .select("label", vector("at", "ratio").alias("features"))
                .withColumn("weight", F.when(F.col("label") == 1, (totals[0] / totals[1]) ** balance).otherwise(1.0)))
    fitted = LogisticRegression(regParam=penalty, standardization=False, maxIter=60, weightCol="weight").fit(examples)
    weights[chosen["feature"].to_numpy()] = ratios * fitted.coefficients.toArray()
    return ToxicityModel(weights, float(fitted.intercept), sizes)


def score_toxicity(documents: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (doc_id, score)."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    source = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def score(batches):
        for batch in batches:
            scores = [shared.value.score(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return source.mapInArrow(score, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7, text: str = "text") -> DataFrame:
    """The documents, with all their columns, that score below ``threshold``."""
    shared, at = documents.sparkSession.sparkContext.broadcast(model), documents.columns.index(text)

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(t.as_py() or "") < threshold for t in batch.column(at)], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
