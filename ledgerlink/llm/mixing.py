"""Mixing sources to target weights by repeating documents.

Token counts are summed per source, and each source gets a target share of the
mix.  Its repetition rate is target / tokens: every document is taken
floor(rate) times, plus once more with the probability that remains, drawn from
a seed hashed from its source, id and text.

A draw is a number from 0 to 1, and a document is taken once more if it lies
below the source's limit.  With the bare fraction as the limit, a few long
documents could pull a small source far from its target.  So the tokens are also
summed by draw, and the limit is set where the documents below it hold the
tokens that are still missing; it differs from the fraction by chance only.

Documents are read twice and never shuffled: only sums per source and draw are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..operators.ranking import position_within

DRAWS = 1 << 12
BROADCAST_SOURCES = 100_000


def token_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                   total: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add each source's ``target``.

    Sources ordered by name (null last) have the ``weights`` in turn and share
    ``total`` times all tokens.  No source is given more than ``most`` times its
    own; what it cannot take is shared again, by weight, among the others.
    """
    named = (sources.withColumn("_all", F.lit(1)).withColumn("_unnamed", F.col("source").isNull()))
    turn = F.col("position") % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    ranked = cut_lineage(position_within(named, ["_all"], ["_unnamed", "source"])
                         .select("source", "source_size", "n_docs", weight.alias("weight"),
                                 (F.col("source_size") * most).alias("limit")))
    budget = total * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = F.col("limit") <= F.col("weight") * level
        taken, open_weight = ranked.agg(F.sum(F.when(full, F.col("limit")).otherwise(0.0)),
                                        F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not open_weight or (budget - taken) / open_weight <= level:
            break
        level = (budget - taken) / open_weight
    return ranked.select("source", "source_size", "n_docs",
                         F.least("limit", F.col("weight") * level).alias("target"))


def mix_sources(documents: DataFrame, doc_id: str = "doc_id", source: str = "source",
                text: str = "text", seed: int = 0, keep: list[str] | None = None, **shares) -> DataFrame:
    """How often the mix takes each document: (row, size, source_size, target, copies).

    ``row`` holds the document's own columns, or those in ``keep``, whatever their names.  A null
    source is a source too.  Documents without tokens are taken as often as others of their source;
    a source without any tokens has rate 0.  Rows that repeat an id and text are drawn together.
    """
    rows = documents.select(F.struct(*(keep or ["*"])).alias("row"), F.col(source).alias("source"),
                            token_count(F.col(text)).alias("size"),
                            F.pmod(F.xxhash64(F.lit(seed), F.col(source), F.col(doc_id), F.col(text)), F.lit(DRAWS)).alias("draw"))
    drawn = cut_lineage(rows.groupBy("source", "draw").agg(F.sum("size").alias("tokens"), F.count(F.lit(1)).alias("n")))
    targets = source_targets(drawn.groupBy("source").agg(F.sum("tokens").alias("source_size"), F.sum("n").alias("n_docs")), **shares)
    rated = cut_lineage(targets.select(
        F.col("source").alias("named"), "source_size", "target",
        F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)).alias("always")))
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("draw")) - F.col("tokens") / 2
    limits = (drawn.join(rated, F.col("source").eqNullSafe(F.col("named")))
              .withColumn("taken", before < F.col("target") - F.col("always") * F.col("source_size"))
              .groupBy("named", "source_size", "target", "always")
              .agg(F.coalesce(F.max(F.when(F.col("taken"), F.col("draw"))), F.lit(-1)).alias("limit")))
    limits = cut_lineage(limits)
    if limits.count() <= BROADCAST_SOURCES:
        limits = F.broadcast(limits)
    return (rows.join(limits, F.col("source").eqNullSafe(F.col("named")))
            .select("row", "size", "source_size", "target",
                    (F.col("always") + (F.col("draw") <= F.col("limit")).cast("long")).alias("copies")))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document's columns, as many times as it is taken."""
    return (mixed.where("copies > 0")
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
            .select("row.*"))
