"""The manual override ledger: search, headline metrics and batch upserts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_lens.operators.sheets import override_sheet_rows

KEY = ("date", "publisher_id", "offer_id")


@dataclass(frozen=True)
class LedgerQuery:
    from_date: date | None = None
    to_date: date | None = None
    publisher_id: str | None = None
    offer_id: str | None = None
    q: str = ""


def override_ledger_search(overrides: DataFrame, query: LedgerQuery = LedgerQuery()) -> DataFrame:
    """Filtered ledger rows, newest first, with profit, margin and ROAS as ratios."""
    cond = F.lit(True)
    if query.from_date is not None:
        cond &= F.col("date") >= F.lit(query.from_date)
    if query.to_date is not None:
        cond &= F.col("date") <= F.lit(query.to_date)
    if query.publisher_id is not None:
        cond &= F.col("publisher_id") == query.publisher_id
    if query.offer_id is not None:
        cond &= F.col("offer_id") == query.offer_id
    if query.q:
        text = F.lower(
            F.concat_ws(
                " ",
                *[
                    F.coalesce(F.col(c).cast("string"), F.lit(""))
                    for c in ("date", "publisher_id", "publisher_name", "offer_id", "offer_name", "reason", "notes")
                ],
            )
        )
        cond &= text.contains(query.q.lower())
    rows = overrides.where(cond)
    r, c = F.col("revenue_override"), F.col("cost_override")
    profit = F.when(r.isNotNull() & c.isNotNull(), r - c)
    return rows.orderBy(F.col("date").desc(), F.col("updated_at").desc(), "id").select(
        "id", "date", "publisher_id", "offer_id", "revenue_override", "cost_override",
        profit.alias("profit"),
        F.when(r != 0, profit / r).alias("margin"),
        F.when(c != 0, r / c).alias("roas"),
    )


def override_ledger_metrics(overrides: DataFrame) -> DataFrame:
    return overrides.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("revenue_override").alias("revenue_overrides"),
        F.count("cost_override").alias("cost_overrides"),
        F.max("updated_at").alias("last_update"),
    )


def upsert_overrides(overrides: DataFrame, uploads: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(result, ledger, rejected)`` of upserting imported override rows.

    Rows with a negative amount are rejected; per key the last row by
    (uploaded_at, upload_id, line) wins and replaces both amounts (a null
    clears one).  Existing keys keep their id and created_at.
    """
    rows = override_sheet_rows(uploads).where(~F.col("skipped"))
    negative = (F.col("revenue_override") < 0) | (F.col("cost_override") < 0)
    rejected = rows.where(F.coalesce(negative, F.lit(False))).select(
        "upload_id", "line", *KEY, "revenue_override", "cost_override", F.lit("negative_amount").alias("reason")
    )
    valid = rows.where(~F.coalesce(negative, F.lit(False)))
    w = Window.partitionBy(*KEY).orderBy(F.col("uploaded_at").desc(), F.col("upload_id").desc(), F.col("line").desc())
    batch = valid.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(
        *KEY,
        F.col("revenue_override").alias("_rev"),
        F.col("cost_override").alias("_cost"),
        F.col("reason").alias("_reason"),
        F.col("notes").alias("_notes"),
        F.col("uploaded_at").alias("_at"),
        F.lit(True).alias("_in_batch"),
    )
    existing = overrides.withColumn("_existed", F.lit(True))
    joined = existing.join(batch, on=list(KEY), how="full_outer")
    in_batch = F.coalesce(F.col("_in_batch"), F.lit(False))
    existed = F.coalesce(F.col("_existed"), F.lit(False))
    new_id = F.concat(F.lit("ovr-"), F.substring(F.sha2(F.concat_ws("|", *[F.col(k).cast("string") for k in KEY]), 256), 1, 16))
    stamp = F.date_format(F.col("_at"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    ledger = joined.select(
        F.coalesce(F.col("id"), new_id).alias("id"),
        "date", "publisher_id",
        "publisher_name",
        "offer_id",
        "offer_name",
        F.when(in_batch, F.col("_rev")).otherwise(F.col("revenue_override")).alias("revenue_override"),
        F.when(in_batch, F.col("_cost")).otherwise(F.col("cost_override")).alias("cost_override"),
        F.when(in_batch, F.col("_reason")).otherwise(F.col("reason")).alias("reason"),
        F.when(in_batch, F.col("_notes")).otherwise(F.col("notes")).alias("notes"),
        F.coalesce(F.col("created_at"), stamp).alias("created_at"),
        F.when(in_batch, stamp).otherwise(F.col("updated_at")).alias("updated_at"),
        "created_by",
        existed.alias("existed"),
        in_batch.alias("updated"),
    )
    result = ledger.select(*KEY, "revenue_override", "cost_override", "existed", "updated")
    return result, ledger.drop("existed", "updated"), rejected


# Reference SQL (DuckDB) of the ledger cards.
OVERRIDE_LEDGER_METRICS_SQL = """SELECT count(*) AS total, count(revenue_override) AS revenue_overrides,
       count(cost_override) AS cost_overrides, max(updated_at) AS last_update
FROM manual_overrides"""
