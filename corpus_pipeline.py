"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix, shard.

Each stage takes (spark, documents, folder of input tables) and returns the
documents that go on; the last one adds their shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm import contamination, mixing, near_duplicates, sharding, toxicity
from ledgerlink.session import cut_lineage, scratch_path

SENT_KEYS = 1_000_000


def with_row_keys(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a further column that tells all rows apart and sorts like their ids, and its name.

    It is the id itself unless ids repeat or are missing; then rows are numbered
    by id, those without one last, and written so that each keeps its number.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    unclear = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("doc_id is null or n > 1")
    if unclear.isEmpty():
        return docs.withColumn(key, F.col("doc_id")), key
    path = scratch_path(spark, "row-keys")
    (docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
     .withColumn(key, F.monotonically_increasing_id()).write.parquet(path))
    return spark.read.parquet(path), key


def without(docs: DataFrame, rejected: DataFrame, key: str) -> DataFrame:
    """The documents whose key is not rejected.

    Up to a million keys go to where the documents are, so that no text is
    shuffled; more are joined.
    """
    keys = cut_lineage(rejected.select(F.col("doc_id").alias(key)))
    return docs.join(F.broadcast(keys) if keys.count() <= SENT_KEYS else keys, key, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones rejects."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = toxicity.train(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    rows, key = with_row_keys(spark, docs)
    copies = near_duplicates.near_duplicate_groups(rows, key).where("doc_id != group_id")
    return without(rows, copies, key).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    rows, key = with_row_keys(spark, docs)
    found = contamination.contamination(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), doc_id=key, about={})
    return without(rows, found.where("contaminated"), key).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.repeat_documents(mixing.mix_sources(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to sixteen shards of nearly equal bytes."""
    return sharding.assign_shards(docs, 16)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
