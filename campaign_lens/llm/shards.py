"""Contiguous shards of near-equal byte size from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_lens.llm.common import staged

#: Rows that one range of the sort holds on average.
ROWS_A_RANGE = 1_000_000


def document_sizes(docs: DataFrame, overhead: int = 8) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text plus ``overhead``) and text_crc32; a null text has no bytes."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("bigint"),
        (F.octet_length(text) + overhead).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )


def byte_balanced_shards(rows: DataFrame, shards: int, order: str = "doc_id") -> DataFrame:
    """``rows`` with shard (from 0) and slot (place in the shard, gapless from 0).

    Rows stand in the order of the id column ``order``, nulls first, and equal ids in any
    fixed order.  A row's shard follows from the ``size`` of all rows before it, cut at equal
    targets, so a shard misses its target by less than its two outermost rows.  Each range of
    the sort adds up its own rows; only one total per range meets on one task.
    """
    ranges = max(1, -(-rows.count() // ROWS_A_RANGE), rows.sparkSession.sparkContext.defaultParallelism)
    spread = F.monotonically_increasing_id()  # so that rows which repeat an id may lie in several ranges
    placed = staged(
        rows.withColumn("_tie", spread)
        .repartitionByRange(ranges, order, "_tie")
        .withColumn("_range", F.spark_partition_id()),
        "shard-ranges",
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    totals = totals.select(
        "_range",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("_all_bytes"),
    )
    inside = Window.partitionBy("_range").orderBy(order, "_tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.col("_bytes_before") + F.sum("size").over(inside) - F.col("size")
    middle = (start + F.floor(F.col("size") / 2)).cast("decimal(38,0)")
    numbered = (
        placed.join(F.broadcast(totals), "_range")
        .withColumn("shard", F.floor(middle * shards / F.col("_all_bytes")).cast("int"))
        .withColumn("_row", F.col("_rows_before") + F.row_number().over(Window.partitionBy("_range").orderBy(order, "_tie")))
    )
    numbered = staged(numbered.select(*rows.columns, "shard", "_row"), "shard-rows")
    first = numbered.groupBy("shard").agg(F.min("_row").alias("_first"))  # one row a shard
    return numbered.join(F.broadcast(first), "shard").select(*rows.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot"))
