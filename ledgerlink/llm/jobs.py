"""Corpus jobs, each ``job(spark, folder)`` over a folder of input tables.

The operators do the work; a job names its tables and parameters and condenses
lists and spans into columns that are easy to store and compare.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from . import (centroid_clusters, contamination, license_scan, mixing, near_duplicates, personal_data, secret_scan, sharding, token_files,
               toxicity, vector_codes)
from .spans import count_kind, of_kind, spans_text
from .vectors import written


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the words and items of the benchmark found in it, and
    whether a twentieth of its words or more come from the benchmark."""
    about = {"n_items": F.size("items").cast("long"),
             "items_sha256": F.sha2(F.array_join("items", ",").cast("binary"), 256)}
    found = contamination.contamination(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"),
                                        about=about)
    return found.select("doc_id", "n_words", "n_hit", *about, "contaminated")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document has emails, IP addresses, payment cards and phone
    numbers: counts and a digest of the known forms, and all spans found."""
    found = personal_data.find_personal_data(_documents(spark, folder))
    known = F.col("spans")
    every = F.flatten(F.array(*[F.array_sort(of_kind(F.concat("spans", "found"), k)) for k in personal_data.KINDS]))
    return found.select("doc_id", *[count_kind(known, k).alias(f"n_{k}") for k in personal_data.KINDS],
                        F.sha2(spans_text(known).cast("binary"), 256).alias("base_sha256"),
                        spans_text(every).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document has secrets: counts and a digest of the known forms,
    and all spans, with those found by their entropy."""
    spans = F.col("spans")
    return secret_scan.find_secrets(_documents(spark, folder)).select(
        "doc_id", *[count_kind(spans, k).alias(f"n_{k}") for k in secret_scan.KINDS],
        F.sha2(spans_text(spans, secret_scan.KINDS).cast("binary"), 256).alias("base_sha256"),
        spans_text(spans).alias("spans"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.mix_sources(_documents(spark, folder), keep=["doc_id"]).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(_documents(spark, folder))


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, and each document's position in its own."""
    text: Column = F.coalesce(F.col("text"), F.lit(""))
    sharded = sharding.assign_shards(_documents(spark, folder), 16).select(
        "doc_id", sharding.text_bytes(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), "shard")
    return sharding.number_within_shards(sharded, "doc_id", ["text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _checksums(batches):
    for batch in batches:
        ids = batch.column(3)
        values, ends = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.array(sums, dtype=np.int64))],
                                         names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_stream(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the corpus as token ids and read it back: each document's place in
    the token stream and a checksum of its ids."""
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(_documents(spark, folder), path,
                             tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read_tokens(spark, path).mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a classifier that never saw a third of the labels."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    documents = _documents(spark, folder)
    model = toxicity.train(documents, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of the embeddings, with each vector's distance from its centroid."""
    return centroid_clusters.with_inertia(centroid_clusters.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding as a code of sixteen bytes, with what the code loses."""
    found = vector_codes.encode_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), keep=("label",))
    coded = written(found.coded, "coded-vectors")
    return vector_codes.with_label_error(coded).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(found.digest()).alias("codebooks_sha256"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses each document names, and where their usual phrases stand."""
    blocks = F.col("blocks")
    phrases = F.filter(blocks, lambda b: b["phrase"])
    starts = F.transform(phrases, lambda b: b["start"].cast("long"))
    labels = F.array_sort(F.array_distinct(F.transform(phrases, lambda b: b["label"])))
    return license_scan.find_license_text(_documents(spark, folder)).select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), F.array_join(labels, ",").alias("base_labels"),
        F.array_join(license_scan.license_labels(blocks), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform(blocks, lambda b: b["shared"])), F.lit(0.0)).alias("score"))
