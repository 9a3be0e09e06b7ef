"""Even shards by a minimax contiguous partition.

Equal texts must stay together, so rows are first gathered into ``slots`` by
the hash of their text; a slot is atomic.  The slots, in order, are cut into
contiguous shards whose largest is as small as possible: a binary search over
the capacity, each candidate checked by filling shards greedily, then the cuts
at that capacity, each as near an even share as it allows.  A slot larger than
an even share gets a shard of its own first, so that it does not set the
capacity of the others.

The search runs in SQL on one row holding at most ``slots`` sizes, whatever the
number of documents; rows then find their shard by comparing their slot with
the cuts, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

SLOTS = 1 << 14
PIECES = 1 << 12

# parts: array of (slot, size) in slot order; n: number of shards.
_ALONE = """
aggregate(sort_array(transform(parts, p -> struct(p.size as size, p.slot as slot)), false),
    struct(total as rest, n as left, cast(array() as array<int>) as slots),
    (a, p) -> if(p.size * a.left > a.rest,
                 struct(a.rest - p.size as rest, a.left - 1 as left, array_append(a.slots, p.slot) as slots), a))
"""
_CAPACITY = """
aggregate(sequence(1, 63),
    struct(greatest(cast(ceil(rest / left) as bigint), largest) as low,
           cast(ceil(rest / left) as bigint) + largest as high),
    (s, i) -> if(s.low >= s.high, s,
        if(aggregate(parts, struct(1L as used, 0L as fill), (a, p) ->
               if(a.fill + p.size <= (s.low + s.high) div 2,
                  struct(a.used as used, a.fill + p.size as fill),
                  struct(a.used + 1L as used, p.size as fill))).used <= left,
           struct(s.low as low, (s.low + s.high) div 2 as high),
           struct((s.low + s.high) div 2 + 1L as low, s.high as high)))).high
"""
# How much must lie before each later shard for the rest to fit, last shard first.
_NEEDED = """
aggregate(reverse(parts), struct(rest as before, 0L as fill, cast(array() as array<bigint>) as ends), (a, p) ->
    if(a.fill + p.size <= capacity,
       struct(a.before - p.size as before, a.fill + p.size as fill, a.ends as ends),
       struct(a.before - p.size as before, p.size as fill, array_append(a.ends, a.before) as ends))).ends
"""
_CUTS = """
aggregate(parts, struct(0L as before, 0L as fill, cast(array() as array<int>) as cuts), (a, p) ->
    if(a.fill > 0 and size(a.cuts) < left - 1 and (a.fill + p.size > capacity
          or (a.before >= coalesce(try_element_at(needed, cast(left - 1 - size(a.cuts) as int)), 0L)
              and a.before + p.size / 2 > rest / left * (size(a.cuts) + 1))),
       struct(a.before + p.size as before, p.size as fill, array_append(a.cuts, p.slot) as cuts),
       struct(a.before + p.size as before, a.fill + p.size as fill, a.cuts as cuts))).cuts
"""


def slot_of(text: Column, slots: int = SLOTS) -> Column:
    """The slot of a text; null counts as empty."""
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(slots)).cast("int")


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus one, so that empty documents weigh something."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def minimax_cuts(sizes: DataFrame, shards: int) -> tuple[list[int], list[int]]:
    """Cut slots into shards; ``sizes`` has one row (slot int, size long) per slot.

    Returns the slot that begins each shard but the first, and the slots that
    have a shard of their own (these take the last shard numbers).
    """
    # each step is written, or its arrays would be worked out anew for every element of the next
    gathered = cut_lineage(
        sizes.agg(F.array_sort(F.collect_list(F.struct("slot", "size"))).alias("parts"),
                  F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("total"))
        .withColumn("n", F.lit(shards).cast("long")))
    shared = cut_lineage(
        cut_lineage(gathered.withColumn("alone", F.expr(_ALONE)))
        .select(F.expr("filter(parts, p -> not array_contains(alone.slots, p.slot))").alias("parts"),
                "alone.rest", "alone.left", "alone.slots"))
    bounded = cut_lineage(shared.withColumn("largest", F.expr("coalesce(array_max(transform(parts, p -> p.size)), 0L)")))
    searched = cut_lineage(bounded.withColumn("capacity", F.expr(_CAPACITY)))
    plan = cut_lineage(searched.withColumn("needed", F.expr(_NEEDED))).select(F.expr(_CUTS).alias("cuts"), "slots")
    row = plan.first()
    return list(row["cuts"]), list(row["slots"])


def shard_of(slot: Column, cuts: list[int], alone: list[int], shards: int) -> Column:
    """The shard of a slot, given :func:`minimax_cuts`."""
    shard = F.lit(0)
    for first in cuts:
        shard = shard + (slot >= first).cast("int")
    for i, own in enumerate(alone):
        shard = F.when(slot == own, F.lit(shards - 1 - i)).otherwise(shard)
    return shard.cast("int")


def assign_shards(documents: DataFrame, shards: int = 16, text: str = "text",
                  slots: int = SLOTS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) so that shards hold nearly equal bytes.

    Equal texts share a shard; null texts count as empty ones.  A column named
    ``shard`` is replaced.  An empty table stays empty.
    """
    sizes = (documents.select(slot_of(F.col(text), slots).alias("slot"), text_bytes(F.col(text)).alias("size"))
             .groupBy("slot").agg(F.sum("size").alias("size")))
    cuts, alone = minimax_cuts(sizes, shards)
    return documents.withColumn("shard", shard_of(slot_of(F.col(text), slots), cuts, alone, shards))


def number_within_shards(assigned: DataFrame, doc_id: str, order: list[str],
                         pieces: int = PIECES) -> DataFrame:
    """Add ``slot``: a gapless position from 0 in each shard.

    A shard is numbered in ``pieces`` by the hash of the id, so no task sorts a
    whole shard; the table of piece offsets has at most shards x pieces rows.
    """
    split = assigned.withColumn("_piece", F.pmod(F.xxhash64(doc_id, *order), F.lit(pieces)).cast("int"))
    earlier = Window.partitionBy("shard").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (split.groupBy("shard", "_piece").agg(F.count(F.lit(1)).alias("_rows"))
               .select("shard", "_piece", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")))
    local = F.row_number().over(Window.partitionBy("shard", "_piece").orderBy(doc_id, *order))
    return (split.withColumn("_local", local - 1)
            .join(F.broadcast(offsets), ["shard", "_piece"])
            .withColumn("slot", (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_piece", "_offset", "_local"))
