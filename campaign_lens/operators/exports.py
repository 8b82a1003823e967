"""CSV exports that can be imported again: reward sheets and the override ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_lens.functions.text import csv_field, csv_quoted, plain_number, title_words

REWARD_HEADER = "Description,Goal Event,Expected %,Time (min),Payout ($)"
LEDGER_FIELDS = {
    "Date": "date", "Publisher ID": "publisher_id", "Publisher Name": "publisher_name", "Offer ID": "offer_id", "Offer Name": "offer_name",
    "Revenue Override": "revenue_override", "Cost Override": "cost_override", "Reason": "reason", "Notes": "notes",
    "Created By": "created_by", "Created At": "created_at", "Updated At": "updated_at",
}


def reward_sheets(structures: DataFrame) -> DataFrame:
    """structure_id and content: each structure's reward steps as a whole CSV sheet.

    A step without a description shows its goal in words; a missing percentage is 100, missing
    minutes and payouts are 0.  A structure without steps gives the header alone.
    """

    def line(step):
        goal = F.coalesce(step["goal"], F.lit(""))
        description = F.coalesce(F.nullif(step["description"], F.lit("")), title_words(goal))
        numbers = [F.coalesce(step[c], F.lit(missing)) for c, missing in (("expected_percent", 100.0), ("time_minutes", 0.0), ("payout", 0.0))]
        return F.concat(F.concat_ws(",", csv_field(description), csv_field(goal), *map(plain_number, numbers)), F.lit("\n"))

    lines = F.transform(F.coalesce("reward_steps", F.array()), line)
    return structures.select(F.col("id").alias("structure_id"), F.concat(F.lit(REWARD_HEADER + "\n"), F.array_join(lines, "")).alias("content"))


def write_reward_sheets(sheets: DataFrame, path: str) -> None:
    """One text file per structure, in a folder of its own named by the id."""
    without_end = F.expr("left(content, length(content) - 1)")  # the writer ends the last line
    sheets.select("structure_id", without_end.alias("content")).write.partitionBy("structure_id").text(path)


def ledger_records(overrides: DataFrame, sorted_path: str) -> DataFrame:
    """line and record of the whole ledger as CSV: the header, then newest day first, every value quoted.

    The sort is spread over tasks and written to ``sorted_path``; only the number of rows of each
    sorted part is needed to number all records.
    """

    def value(column: str):
        text = plain_number(column) if column.endswith("_override") else F.col(column).cast("string")
        return csv_quoted(F.coalesce(text, F.lit("")))

    ordered = overrides.orderBy(F.col("date").desc(), F.col("publisher_id").desc(), F.col("offer_id").desc(), "id")
    parts = ordered.select(
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place"),  # rows before it in the part
        F.concat_ws(",", *map(value, LEDGER_FIELDS.values())).alias("record"),
    )
    parts.write.parquet(sorted_path)
    parts = overrides.sparkSession.read.schema("part int, place bigint, record string").parquet(sorted_path)
    sizes = parts.groupBy("part").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")
    starts = F.broadcast(sizes.select("part", before.alias("before")))  # a row for each sorted part
    header = overrides.sparkSession.createDataFrame([(1, ",".join(LEDGER_FIELDS))], "line bigint, record string")
    return header.unionByName(parts.join(starts, on="part").select((F.col("before") + F.col("place") + 2).alias("line"), "record"))


def write_ledger_csv(records: DataFrame, path: str) -> None:
    """The records in line order as one file; the one task that writes it gets them with their numbers."""
    records.repartition(1).sortWithinPartitions("line").select("record").write.text(path)
