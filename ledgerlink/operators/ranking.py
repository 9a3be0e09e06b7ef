"""Positions within very large groups.

``row_number()`` over a window partitioned by account sends a whole account to
one task; one account may hold a third of all rows.  :func:`position_within`
computes the same 0-based position without that: rows are range-partitioned
on (group, order) keys, so a large group is cut into consecutive slices of
bounded size; each slice numbers its rows, and each slice's offset is the
number of the group's rows in earlier slices, summed from a table with one
row per (group, slice).  The sliced rows are written once to the checkpoint
folder so the counts and the numbering see the same slices (range bounds come
from sampling, which two independent scans might not reproduce).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def position_within(df: DataFrame, group_cols: list[str], order_cols: list[str],
                    name: str = "position", slices: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in its group, ordered
    by ``order_cols`` (which must order the group's rows totally)."""
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *group_cols, *order_cols)
                         .withColumn("_slice", F.spark_partition_id()))
    counts = ranged.groupBy(*group_cols, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy(*group_cols).orderBy("_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*group_cols, "_slice",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(*group_cols, "_slice").orderBy(*order_cols))
    numbered = ranged.withColumn("_local", local - 1)
    return (numbered.join(offsets, [*group_cols, "_slice"])
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_slice", "_offset", "_local"))
