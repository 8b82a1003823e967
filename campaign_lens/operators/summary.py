"""Current raw rows and the daily summary.

A delivery id (``_id``) may be re-sent on its day with a larger ``ingest_seq``;
the current row of a ``(date, _id)`` is the one that arrived last.  Null ids
are one value.  The daily summary is the materialised aggregate every report
reads; revenue is left out on purpose so that a new bid reprices history.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_lens.functions import sqltext as _sql
from campaign_lens.functions.money import MONEY, rounded_total
from campaign_lens.functions.text import is_install

SUMMARY_KEYS = ("date", "partner", "offerName", "goal")
SUMMARY_COLUMNS = SUMMARY_KEYS + ("payout", "conversions", "valid_conversions", "unique_installs")
UNKNOWN = "Unknown"


def current_rows(postbacks: DataFrame, order_col: str = "ingest_seq") -> DataFrame:
    """Per ``(date, _id)`` the row with the largest ``order_col``.

    ``row_number() == 1`` lets Spark insert a partial WindowGroupLimit below the
    shuffle, so a hot key (for example the null id) is reduced map-side and
    never lands whole in one task.
    """
    w = Window.partitionBy("date", "_id").orderBy(F.col(order_col).desc())
    return postbacks.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def daily_summary(current: DataFrame, *more_keys: str) -> DataFrame:
    """Group current rows by day, partner, offer and goal, and by ``more_keys`` if given.

    ``date`` is the stored day, never derived from the event time.  Null keys
    become ``Unknown``; text is kept exactly.  Invalid rows still count as
    conversions; installs are distinct non-null ``cid`` of install goals.
    """
    install_cid = F.when(is_install("goal"), F.col("cid"))
    return current.groupBy(
        F.col("date"),
        F.coalesce(F.col("partner"), F.lit(UNKNOWN)).alias("partner"),
        F.coalesce(F.col("offerName"), F.lit(UNKNOWN)).alias("offerName"),
        F.coalesce(F.col("goal"), F.lit(UNKNOWN)).alias("goal"),
        *more_keys,
    ).agg(
        rounded_total("payout").alias("payout"),
        F.count(F.lit(1)).alias("conversions"),
        F.count_if(F.coalesce(F.col("valid"), F.lit(False))).alias("valid_conversions"),
        F.count_distinct(install_cid).alias("unique_installs"),
    )


def build_daily_summary(postbacks: DataFrame) -> DataFrame:
    """Full rebuild of the daily summary from every stored raw day."""
    return daily_summary(current_rows(postbacks))


def summary_for_days(postbacks: DataFrame, days: Iterable[date]) -> DataFrame:
    """The summary of only the listed days; the day filter reaches the Parquet scan."""
    days = sorted(set(days))
    return build_daily_summary(postbacks.where(F.col("date").isin(days)))


def write_daily_summary(summary: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the summary partitioned by ``date``, each day sorted by key.

    With dynamic partition overwrite only the days present in ``summary`` are
    replaced, which is what an incremental refresh needs.
    """
    (
        summary.repartition("date")
        .sortWithinPartitions(*SUMMARY_KEYS)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def cleared_day_markers(spark, days: Iterable[date]) -> DataFrame:
    """One marker row per day whose summary must become empty.

    Plain Parquet cannot drop a partition through a dynamic overwrite, so an
    emptied day is overwritten with a single marker row (null keys, zero
    measures) that :func:`read_daily_summary` filters out.
    """
    rows = [(d,) for d in sorted(set(days))]
    base = spark.createDataFrame(rows, "date DATE")
    return base.select(
        "date",
        F.lit(None).cast("string").alias("partner"),
        F.lit(None).cast("string").alias("offerName"),
        F.lit(None).cast("string").alias("goal"),
        F.lit(0).cast(MONEY).alias("payout"),
        F.lit(0).cast("bigint").alias("conversions"),
        F.lit(0).cast("bigint").alias("valid_conversions"),
        F.lit(0).cast("bigint").alias("unique_installs"),
    )


def read_daily_summary(spark, path: str) -> DataFrame:
    """Read a stored summary; null measures become 0 and cleared-day markers are dropped."""
    from campaign_lens.sources.tables import DAILY_SUMMARY_SCHEMA

    df = spark.read.schema(DAILY_SUMMARY_SCHEMA).parquet(path)
    return df.where(F.col("partner").isNotNull()).select(
        "date",
        "partner",
        "offerName",
        "goal",
        F.coalesce("payout", F.lit(0).cast(MONEY)).alias("payout"),
        F.coalesce("conversions", F.lit(0).cast("bigint")).alias("conversions"),
        F.coalesce("valid_conversions", F.lit(0).cast("bigint")).alias("valid_conversions"),
        F.coalesce("unique_installs", F.lit(0).cast("bigint")).alias("unique_installs"),
    )


def refresh_summary_days(postbacks: DataFrame, days: Iterable[date], summary_path: str) -> DataFrame:
    """Recompute only the listed days in a stored summary, clearing days left empty.

    Returns the refreshed rows of those days.  Other days are untouched, so the
    stored table afterwards equals a full rebuild.
    """
    spark = postbacks.sparkSession
    days = sorted(set(days))
    fresh = summary_for_days(postbacks, days)
    # A day has summary rows exactly when it has raw rows; only the date
    # column is scanned, and at most len(days) values come back.
    present = {
        r["date"] for r in postbacks.where(F.col("date").isin(days)).select("date").distinct().collect()
    }
    emptied = [d for d in days if d not in present]
    out = fresh
    if emptied:
        out = fresh.unionByName(cleared_day_markers(spark, emptied))
    write_daily_summary(out, summary_path)
    return read_daily_summary(spark, summary_path).where(F.col("date").isin(days))


# Reference SQL (DuckDB) of the current rows and the daily summary, as CTEs.
CURRENT_ROWS_CTE = """current_rows AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY date, _id ORDER BY ingest_seq DESC) AS _rn FROM postbacks
  ) WHERE _rn = 1
)"""

DAILY_SUMMARY_CTE = f"""daily_summary AS (
  SELECT date,
         coalesce(partner, 'Unknown') AS partner,
         coalesce(offerName, 'Unknown') AS offerName,
         coalesce(goal, 'Unknown') AS goal,
         {_sql.rounded_total('payout')} AS payout,
         count(*) AS conversions,
         count(*) FILTER (WHERE coalesce(valid, false)) AS valid_conversions,
         count(DISTINCT CASE WHEN {_sql.is_install('goal')} THEN cid END) AS unique_installs
  FROM current_rows
  GROUP BY 1, 2, 3, 4
)"""

DAILY_SUMMARY_SQL = f"WITH {CURRENT_ROWS_CTE},\n{DAILY_SUMMARY_CTE}\nSELECT * FROM daily_summary"
