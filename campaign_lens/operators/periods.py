"""Period reports: day/month-week/month comparisons, weekly and monthly buckets,
idle-period trimming, and the seven-day drivers with gainers and new entities.

Period boundaries are computed from ``as_of`` on the driver (they are a
handful of dates); the data work is one filtered scan with conditional sums,
so no range join is needed.  Buckets are zero-filled from a spine of the
bucket starts.
"""

from __future__ import annotations

import calendar
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaign_lens.functions.money import money_out, money_total, pct, pct_or_zero, round_half_up
from campaign_lens.operators.reports import conversions_sum, installs_sum, pnl_aggs
from campaign_lens.operators.slices import Slice


def month_start(d: date) -> date:
    return d.replace(day=1)


def month_end(d: date) -> date:
    return d.replace(day=calendar.monthrange(d.year, d.month)[1])


def add_months(d: date, n: int) -> date:
    y, m = divmod(d.month - 1 + n, 12)
    return date(d.year + y, m + 1, 1)


def month_week_range(d: date) -> tuple[date, date]:
    """Month-weeks are days 1-7, 8-14, 15-21 and 22 to the end of the month."""
    idx = min((d.day - 1) // 7, 3)
    start = d.replace(day=1 + 7 * idx)
    end = month_end(d) if idx == 3 else start + timedelta(days=6)
    return start, end


def prev_month_week_range(d: date) -> tuple[date, date]:
    start, _ = month_week_range(d)
    if start.day == 1:
        last = start - timedelta(days=1)
        return last.replace(day=22), last
    prev_start = start - timedelta(days=7)
    return prev_start, start - timedelta(days=1)


def _sums(rows: DataFrame, ranges: dict[str, tuple[date, date]]) -> DataFrame:
    """One row of exact revenue/cost and count sums per named date range."""
    aggs = []
    for name, (lo, hi) in ranges.items():
        cond = F.col("date").between(F.lit(lo), F.lit(hi))
        aggs += [
            money_total(F.when(cond, F.col("revenue"))).alias(f"{name}_rev"),
            money_total(F.when(cond, F.col("cost"))).alias(f"{name}_cost"),
            F.coalesce(F.sum(F.when(cond, F.col("conversions"))), F.lit(0)).alias(f"{name}_conv"),
            F.coalesce(F.sum(F.when(cond, F.col("unique_installs"))), F.lit(0)).alias(f"{name}_inst"),
        ]
    return rows.agg(*aggs)


def period_comparisons(enriched: DataFrame, slc: Slice, as_of: date) -> DataFrame:
    """Today vs yesterday, month-week to date vs the previous month-week, and
    month to date vs the whole previous month, for five metrics."""
    wk_start, _ = month_week_range(as_of)
    pw_start, pw_end = prev_month_week_range(as_of)
    prev_month_end = month_start(as_of) - timedelta(days=1)
    ranges = {
        "day_c": (as_of, as_of),
        "day_p": (as_of - timedelta(days=1), as_of - timedelta(days=1)),
        "week_c": (wk_start, as_of),
        "week_p": (pw_start, pw_end),
        "month_c": (month_start(as_of), as_of),
        "month_p": (month_start(prev_month_end), prev_month_end),
    }
    lo = min(r[0] for r in ranges.values())
    rows = slc.without_dates().apply(enriched).where(F.col("date").between(F.lit(lo), F.lit(as_of)))
    sums = _sums(rows, ranges)
    parts = []
    for period in ("day", "week", "month"):
        for metric in ("revenue", "cost", "profit", "conversions", "installs"):
            cur, prev = (f"{period}_c", f"{period}_p")
            if metric == "revenue":
                c, p = money_out(F.col(f"{cur}_rev")), money_out(F.col(f"{prev}_rev"))
            elif metric == "cost":
                c, p = money_out(F.col(f"{cur}_cost")), money_out(F.col(f"{prev}_cost"))
            elif metric == "profit":
                c = money_out(F.col(f"{cur}_rev") - F.col(f"{cur}_cost"))
                p = money_out(F.col(f"{prev}_rev") - F.col(f"{prev}_cost"))
            elif metric == "conversions":
                c, p = F.col(f"{cur}_conv").cast("double"), F.col(f"{prev}_conv").cast("double")
            else:
                c, p = F.col(f"{cur}_inst").cast("double"), F.col(f"{prev}_inst").cast("double")
            parts.append(F.struct(F.lit(period).alias("period"), F.lit(metric).alias("metric"), c.alias("current"), p.alias("previous")))
    long = sums.select(F.explode(F.array(*parts)).alias("r")).select("r.*")
    change = round_half_up(F.col("current") - F.col("previous"), 2)
    return long.select(
        "period",
        "metric",
        "current",
        "previous",
        change.alias("change"),
        pct(F.col("current") - F.col("previous"), F.col("previous"), 1).alias("pct_change"),
    )


def _bucket_report(
    enriched: DataFrame, slc: Slice, buckets: list[tuple[date, date, str]], bucket_of: Column, start_name: str
) -> DataFrame:
    spark = enriched.sparkSession
    lo, hi = buckets[0][0], buckets[-1][1]
    rows = slc.without_dates().apply(enriched).where(F.col("date").between(F.lit(lo), F.lit(hi)))
    agg = rows.groupBy(bucket_of.alias(start_name)).agg(
        *pnl_aggs(), conversions_sum().alias("conversions"), installs_sum().alias("installs")
    )
    spine = spark.createDataFrame([(s, e, label) for s, e, label in buckets], f"{start_name} DATE, _end DATE, label STRING")
    joined = spine.join(agg, on=start_name, how="left")
    rev = F.coalesce(F.col("_rev"), F.lit(0).cast("decimal(18,4)"))
    cost = F.coalesce(F.col("_cost"), F.lit(0).cast("decimal(18,4)"))
    out = joined.select(
        start_name,
        "_end",
        "label",
        money_out(rev).alias("revenue"),
        money_out(cost).alias("cost"),
        money_out(rev - cost).alias("profit"),
        pct_or_zero(rev - cost, rev, 2).alias("margin_pct"),
        F.coalesce(F.col("conversions"), F.lit(0).cast("bigint")).alias("conversions"),
        F.coalesce(F.col("installs"), F.lit(0).cast("bigint")).alias("installs"),
    )
    w = Window.orderBy(start_name)
    prev_rev, prev_profit = F.lag("revenue").over(w), F.lag("profit").over(w)
    return out.select(
        "*",
        pct(F.col("revenue") - prev_rev, prev_rev, 1).alias("revenue_growth"),
        pct(F.col("profit") - prev_profit, prev_profit, 1).alias("profit_growth"),
    )


def weekly_buckets(as_of: date, weeks: int = 8) -> list[tuple[date, date, str]]:
    """The ``weeks`` completed Monday-Sunday weeks before as_of's week."""
    this_monday = as_of - timedelta(days=as_of.weekday())
    out = []
    for i in range(weeks, 0, -1):
        start = this_monday - timedelta(days=7 * i)
        out.append((start, start + timedelta(days=6), f"W{start.isocalendar()[1]}"))
    return out


def weekly_report(enriched: DataFrame, slc: Slice, as_of: date) -> DataFrame:
    buckets = weekly_buckets(as_of)
    out = _bucket_report(enriched, slc, buckets, F.date_trunc("week", F.col("date")).cast("date"), "week_start")
    return out.select(
        "week_start", "label", "revenue", "cost", "profit", "margin_pct", "conversions", "installs",
        "revenue_growth", "profit_growth",
    ).orderBy("week_start")


def monthly_buckets(as_of: date, merge_current: bool = False, months: int = 6) -> list[tuple[date, date, str]]:
    """Five whole months then the month to date; with ``merge_current`` the last
    bucket runs from the previous month's first day to as_of under its label."""
    cur = month_start(as_of)
    last_start = add_months(cur, -1) if merge_current else cur
    out = []
    for i in range(months - 1, 0, -1):
        s = add_months(last_start, -i)
        out.append((s, month_end(s), s.strftime("%b %Y")))
    out.append((last_start, as_of, last_start.strftime("%b %Y")))
    return out


def monthly_report(enriched: DataFrame, slc: Slice, as_of: date, merge_current: bool = False) -> DataFrame:
    buckets = monthly_buckets(as_of, merge_current)
    bucket_of = F.lit(None).cast("date")
    for s, _, _ in buckets:
        bucket_of = F.when(F.col("date") >= F.lit(s), F.lit(s)).otherwise(bucket_of)
    out = _bucket_report(enriched, slc, buckets, bucket_of, "bucket_start")
    return out.select(
        "bucket_start", F.col("_end").alias("bucket_end"), "label", "revenue", "cost", "profit", "margin_pct",
        "conversions", "installs", "revenue_growth", "profit_growth",
    ).orderBy("bucket_start")


def trim_idle_periods(report: DataFrame, start_col: str, keep_if_idle: int) -> DataFrame:
    """Drop leading periods with no revenue and no cost; if all are idle keep the last ``keep_if_idle``."""
    w_run = Window.orderBy(start_col).rowsBetween(Window.unboundedPreceding, 0)
    w_back = Window.orderBy(F.col(start_col).desc())
    busy = (F.col("revenue") != 0) | (F.col("cost") != 0)
    marked = report.select(
        F.col(start_col).alias("period_start"),
        "label",
        "revenue",
        "cost",
        "profit",
        F.max(busy.cast("int")).over(w_run).alias("_seen"),
        F.max(busy.cast("int")).over(Window.partitionBy()).alias("_any"),
        F.row_number().over(w_back).alias("_from_end"),
    )
    keep = F.when(F.col("_any") == 1, F.col("_seen") == 1).otherwise(F.col("_from_end") <= keep_if_idle)
    return marked.where(keep).select("period_start", "label", "revenue", "cost", "profit").orderBy("period_start")


def drivers_report(enriched: DataFrame, slc: Slice, as_of: date) -> DataFrame:
    """Last seven days against the seven before, by publisher and by offer."""
    cur_lo, prev_lo, prev_hi = as_of - timedelta(days=6), as_of - timedelta(days=13), as_of - timedelta(days=7)
    rows = slc.without_dates().apply(enriched).where(F.col("date").between(F.lit(prev_lo), F.lit(as_of)))
    both = rows.select(
        F.explode(
            F.array(
                F.struct(F.lit("partner").alias("dimension"), F.col("partner").alias("name")),
                F.struct(F.lit("offer").alias("dimension"), F.col("offerName").alias("name")),
            )
        ).alias("e"),
        "date",
        "revenue",
        "cost",
    )
    in_cur = F.col("date").between(F.lit(cur_lo), F.lit(as_of))
    in_prev = F.col("date").between(F.lit(prev_lo), F.lit(prev_hi))
    agg = both.groupBy(F.col("e.dimension").alias("dimension"), F.col("e.name").alias("name")).agg(
        money_total(F.when(in_cur, F.col("revenue"))).alias("cr"),
        money_total(F.when(in_cur, F.col("cost"))).alias("cc"),
        money_total(F.when(in_prev, F.col("revenue"))).alias("pr"),
        money_total(F.when(in_prev, F.col("cost"))).alias("pc"),
    )
    cm = pct_or_zero(F.col("cr") - F.col("cc"), F.col("cr"), 1, positive_only=True)
    pm = pct_or_zero(F.col("pr") - F.col("pc"), F.col("pr"), 1, positive_only=True)
    out = agg.select(
        "dimension",
        "name",
        money_out(F.col("cr")).alias("curr_rev"),
        money_out(F.col("pr")).alias("prev_rev"),
        money_out(F.col("cr") - F.col("cc")).alias("curr_profit"),
        money_out(F.col("pr") - F.col("pc")).alias("prev_profit"),
        cm.alias("curr_margin"),
        pm.alias("prev_margin"),
    )
    return out.select(
        "dimension",
        "name",
        "curr_rev",
        "prev_rev",
        round_half_up(F.col("curr_rev") - F.col("prev_rev"), 2).alias("delta_rev"),
        "curr_profit",
        "prev_profit",
        round_half_up(F.col("curr_profit") - F.col("prev_profit"), 2).alias("delta_profit"),
        "curr_margin",
        "prev_margin",
        round_half_up(F.col("curr_margin") - F.col("prev_margin"), 1).alias("delta_margin"),
    )


def gainers_decliners(drivers: DataFrame, top: int = 5, merged: int = 6) -> DataFrame:
    """Top revenue gains and losses per dimension, plus a merged list of both."""
    signed = drivers.where(F.col("delta_rev") != 0).withColumn(
        "kind", F.when(F.col("delta_rev") > 0, "gainer").otherwise("decliner")
    )
    order = F.when(F.col("kind") == "gainer", -F.col("delta_rev")).otherwise(F.col("delta_rev"))
    w = Window.partitionBy("dimension", "kind").orderBy(order, F.col("name"))
    picked = signed.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    cols = ["kind", "dimension", "rank", "name", "delta_rev", "curr_rev", "prev_rev"]
    wm = Window.orderBy(F.abs("delta_rev").desc(), F.col("dimension"), F.col("name"))
    merged_rows = (
        picked.withColumn("rank", F.row_number().over(wm))
        .where(F.col("rank") <= merged)
        .withColumn("kind", F.lit("merged"))
    )
    return picked.select(*cols).unionByName(merged_rows.select(*cols))


def new_vs_existing(drivers: DataFrame) -> DataFrame:
    """Current-week revenue of new (no previous revenue) and existing names."""
    is_new = F.col("prev_rev") == 0
    agg = drivers.groupBy("dimension").agg(
        money_total(F.when(is_new, F.col("curr_rev"))).alias("n"),
        money_total(F.when(~is_new, F.col("curr_rev"))).alias("x"),
        F.array_sort(F.collect_list(F.when(is_new & (F.col("curr_rev") > 0), F.col("name")))).alias("new_names"),
    )
    total = F.col("n") + F.col("x")
    return agg.select(
        "dimension",
        money_out(F.col("n")).alias("new_rev"),
        money_out(F.col("x")).alias("exist_rev"),
        money_out(total).alias("total_rev"),
        pct_or_zero(F.col("n"), total, 1).alias("new_pct"),
        pct_or_zero(F.col("x"), total, 1).alias("exist_pct"),
        "new_names",
    )
