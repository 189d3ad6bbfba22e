"""Ordered work over long sequences: rows are sorted into blocks, and only block summaries cross them.

A window over a key puts all rows of that key into one task. Here rows are cut
into blocks by a range partitioning on key and order, so a key with very many
rows spreads over many blocks; windows run inside a block, and what a block
needs from its neighbours comes from one summary row per key and block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.session import materialize


def in_blocks(df: DataFrame, *order: str) -> DataFrame:
    """The rows as a written table with a ``block`` number that rises with ``order``."""
    return materialize(df.repartitionByRange(*order).withColumn("block", F.spark_partition_id()), "blocks")


def following_minimum(df: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add the least ``value`` among the later rows (by ``order``) of the same non-null keys, or of all rows."""
    placed = in_blocks(df, *keys, *order)
    # taken from the end, a running minimum; a frame open to the end would be read again for each row
    later = (Window.unboundedPreceding, -1)
    blocks = placed.groupBy(*keys, "block").agg(F.min(value).alias("_least"))
    if keys:
        blocks = blocks.select(*keys, "block", F.min("_least").over(
            Window.partitionBy(*keys).orderBy(F.desc("block")).rowsBetween(*later)).alias("_later"))
    else:  # one row for each task that wrote a block
        carried, rows = None, []
        for row in sorted(blocks.collect(), key=lambda r: r.block, reverse=True):
            rows.append((row.block, carried))
            carried = min((v for v in (row._least, carried) if v is not None), default=None)
        kind = placed.schema[value].dataType.simpleString()
        blocks = F.broadcast(df.sparkSession.createDataFrame(rows, f"block int, _later {kind}"))
    inside = Window.partitionBy(*keys, "block").orderBy(*map(F.desc, order)).rowsBetween(*later)
    return placed.withColumn(name, F.min(value).over(inside)).join(blocks, [*keys, "block"]) \
        .withColumn(name, F.least(name, "_later")).drop("_later", "block")
