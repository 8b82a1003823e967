"""Profit-and-loss reports over the enriched summary.

Every report takes the enriched summary (see :mod:`pricing`) and a
:class:`Slice`, aggregates with one ``groupBy`` and finishes with column
expressions.  Money is summed exactly as decimals; rankings always end with
the entity name so ties are deterministic.  Top-k over a whole table uses
``orderBy().limit()`` (a distributed TakeOrderedAndProject); per-group top-k
uses ``row_number`` over a partitioned window (WindowGroupLimit).
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaign_lens.functions.money import money_out, money_total, pct_or_zero, round_half_up
from campaign_lens.functions.rules import action_for_margin, severity_for_action
from campaign_lens.operators.slices import Slice

ENTITY_COLUMNS = {"partner": "partner", "publisher": "partner", "offer": "offerName", "offerName": "offerName"}


def pnl_aggs() -> list[Column]:
    """Exact revenue and cost totals, consumed by :func:`pnl_columns`."""
    return [money_total("revenue").alias("_rev"), money_total("cost").alias("_cost")]


def pnl_columns(margin_places: int = 2) -> list[Column]:
    """revenue, cost, profit (2 places) and margin_pct (0 when revenue is 0)."""
    rev, cost = F.col("_rev"), F.col("_cost")
    profit = rev - cost
    return [
        money_out(rev).alias("revenue"),
        money_out(cost).alias("cost"),
        money_out(profit).alias("profit"),
        pct_or_zero(profit, rev, margin_places).alias("margin_pct"),
    ]


def unrounded_margin() -> Column:
    rev, cost = F.col("_rev").cast("double"), F.col("_cost").cast("double")
    return F.when(rev != 0, F.lit(100.0) * (rev - cost) / rev).otherwise(F.lit(0.0))


def installs_sum() -> Column:
    return F.coalesce(F.sum("unique_installs"), F.lit(0)).cast("bigint")


def conversions_sum(col: str = "conversions") -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def overview_kpis(enriched: DataFrame, slc: Slice) -> DataFrame:
    """Headline P&L, installs and counts of offers and publishers that had installs."""
    rows = slc.apply(enriched)
    with_installs = F.col("unique_installs") > 0
    agg = rows.agg(
        *pnl_aggs(),
        installs_sum().alias("installs"),
        F.count_distinct(F.when(with_installs, F.col("offerName"))).alias("active_offers"),
        F.count_distinct(F.when(with_installs, F.col("partner"))).alias("active_publishers"),
    )
    return agg.select(*pnl_columns(), "installs", "active_offers", "active_publishers")


def offer_metrics(enriched: DataFrame, slc: Slice) -> DataFrame:
    """Global metrics of a slice: P&L, valid and invalid conversions, rate, installs, events."""
    rows = slc.apply(enriched)
    agg = rows.agg(
        *pnl_aggs(),
        conversions_sum().alias("conversions"),
        conversions_sum("valid_conversions").alias("valid"),
        installs_sum().alias("installs"),
        F.count_distinct("offerName").alias("active_offers"),
        F.count_distinct("partner").alias("active_publishers"),
    )
    return agg.select(
        *pnl_columns(),
        "conversions",
        "valid",
        (F.col("conversions") - F.col("valid")).alias("invalid"),
        pct_or_zero(F.col("valid"), F.col("conversions"), 2).alias("conv_rate"),
        "installs",
        (F.col("conversions") - F.col("installs")).alias("events"),
        "active_offers",
        "active_publishers",
    )


def daily_trend(enriched: DataFrame, slc: Slice, as_of: date | None = None, days: int = 0) -> DataFrame:
    """Daily P&L and installs; ``days > 0`` replaces the range with the last N days to ``as_of``."""
    if days > 0 and as_of is not None:
        slc = slc.with_dates(as_of - timedelta(days=days - 1), as_of)
    rows = slc.apply(enriched)
    agg = rows.groupBy("date").agg(*pnl_aggs(), installs_sum().alias("installs"), conversions_sum().alias("conversions"))
    return agg.select("date", *pnl_columns(), "installs", "conversions").orderBy("date")


def entity_daily_trend(enriched: DataFrame, slc: Slice) -> DataFrame:
    """Daily P&L per publisher and per offer in one pass over the slice."""
    rows = slc.apply(enriched)
    both = rows.select(
        F.explode(
            F.array(
                F.struct(F.lit("publisher").alias("entity_type"), F.col("partner").alias("name")),
                F.struct(F.lit("offer").alias("entity_type"), F.col("offerName").alias("name")),
            )
        ).alias("e"),
        "date",
        "revenue",
        "cost",
        "conversions",
        "unique_installs",
    )
    agg = both.groupBy("e.entity_type", "e.name", "date").agg(
        *pnl_aggs(), conversions_sum().alias("conversions"), installs_sum().alias("installs")
    )
    return agg.select("entity_type", "name", "date", *pnl_columns(), "conversions", "installs")


def pair_daily_trend(enriched: DataFrame, slc: Slice) -> DataFrame:
    """Daily P&L and installs of every publisher and offer pair; days without rows are absent."""
    agg = slc.apply(enriched).groupBy("partner", "offerName", "date").agg(*pnl_aggs(), installs_sum().alias("installs"))
    return agg.select("partner", "offerName", "date", *pnl_columns(), "installs")


def monthly_statement(enriched: DataFrame) -> DataFrame:
    """Each month's result per publisher and offer, with the cost as tracked before overrides (``payout``)."""
    agg = enriched.groupBy(F.trunc("date", "month").alias("month"), "partner", "offerName").agg(
        *pnl_aggs(), F.sum("payout").alias("_tracked"), conversions_sum().alias("conversions"), installs_sum().alias("installs")
    )
    tracked = money_out(F.col("_tracked")).alias("tracked_cost")
    return agg.select("month", "partner", "offerName", tracked, *pnl_columns(), "conversions", "installs")


def publishers_summary(enriched: DataFrame, slc: Slice) -> DataFrame:
    rows = slc.apply(enriched)
    agg = rows.groupBy("partner").agg(
        *pnl_aggs(),
        conversions_sum().alias("conversions"),
        conversions_sum("valid_conversions").alias("valid_conversions"),
        installs_sum().alias("installs"),
        F.count_distinct("offerName").alias("offers"),
    )
    return agg.select(
        "partner",
        *pnl_columns(),
        "conversions",
        "valid_conversions",
        pct_or_zero(F.col("valid_conversions"), F.col("conversions"), 2).alias("conv_rate"),
        "installs",
        "offers",
    ).orderBy(F.col("revenue").desc(), "partner")


def publisher_offer_matrix(enriched: DataFrame, slc: Slice) -> DataFrame:
    rows = slc.apply(enriched)
    agg = rows.groupBy("partner", "offerName").agg(
        *pnl_aggs(),
        conversions_sum().alias("conversions"),
        conversions_sum("valid_conversions").alias("valid_conversions"),
    )
    return agg.select(
        "partner",
        "offerName",
        *pnl_columns(),
        "conversions",
        "valid_conversions",
        pct_or_zero(F.col("valid_conversions"), F.col("conversions"), 2).alias("conv_rate"),
    )


def pair_detail(enriched: DataFrame, slc: Slice) -> DataFrame:
    """Totals, active days and first and last day of every publisher x offer pair."""
    rows = slc.apply(enriched)
    agg = rows.groupBy("partner", "offerName").agg(
        *pnl_aggs(),
        conversions_sum().alias("conversions"),
        conversions_sum("valid_conversions").alias("valid_conversions"),
        installs_sum().alias("installs"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count_distinct("date").alias("active_days"),
    )
    return agg.select(
        "partner",
        "offerName",
        *pnl_columns(),
        "conversions",
        "valid_conversions",
        "installs",
        "first_day",
        "last_day",
        "active_days",
    )


def operations_recommendations(enriched: DataFrame, slc: Slice) -> DataFrame:
    """Per pair: P&L, counts and the recommended action with its severity."""
    rows = slc.apply(enriched)
    agg = rows.groupBy("partner", "offerName").agg(
        *pnl_aggs(), conversions_sum().alias("conversions"), installs_sum().alias("installs")
    )
    out = agg.select("partner", "offerName", *pnl_columns(), "conversions", "installs")
    action = action_for_margin(F.col("margin_pct"))
    return (
        out.withColumn("action", action)
        .withColumn("severity", severity_for_action(F.col("action")))
        .orderBy(F.col("revenue").desc(), "partner", "offerName")
    )


def _by_dimension(rows: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Aggregate the slice per partner and per offer at once, tagged by ``dimension``."""
    both = rows.select(
        F.explode(
            F.array(
                F.struct(F.lit("partner").alias("dimension"), F.col("partner").alias("name")),
                F.struct(F.lit("offer").alias("dimension"), F.col("offerName").alias("name")),
            )
        ).alias("e"),
        *rows.columns,
    )
    return both.groupBy(F.col("e.dimension").alias("dimension"), F.col("e.name").alias("name")).agg(
        *pnl_aggs(), *(extra or [])
    )


def leaderboards(enriched: DataFrame, slc: Slice, n: int = 10) -> DataFrame:
    """Top ``n`` publishers and offers by revenue, then margin, then name."""
    agg = _by_dimension(slc.apply(enriched), [installs_sum().alias("installs")])
    out = agg.select("dimension", "name", *pnl_columns(), "installs")
    w = Window.partitionBy("dimension").orderBy(F.col("revenue").desc(), F.col("margin_pct").desc(), "name")
    ranked = out.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("dimension", "rank", "name", "revenue", "cost", "profit", "margin_pct", "installs")


def leaderboard_concentration(enriched: DataFrame, slc: Slice) -> DataFrame:
    """Each of the top eight as a share of the top-ten revenue, with a risk band."""
    board = leaderboards(enriched, slc, 10)
    top10 = F.sum("revenue").over(Window.partitionBy("dimension"))
    with_total = board.withColumn("_top10", top10).where(F.col("rank") <= 8)
    raw_share = F.when(F.col("_top10") > 0, F.lit(100.0) * F.col("revenue") / F.col("_top10")).otherwise(F.lit(0.0))
    return with_total.select(
        "dimension",
        "rank",
        "name",
        round_half_up(raw_share, 1).alias("share_pct"),
        pct_or_zero(F.col("profit"), F.col("revenue"), 1, positive_only=True).alias("margin_pct"),
        F.when(raw_share >= 40, "high").when(raw_share >= 20, "medium").otherwise("low").alias("risk"),
    )


TOP_N_DEFAULTS = {"offerName": 15, "goal": 15, "partner": 10}


def top_n_dimension(enriched: DataFrame, slc: Slice, dimension: str = "offerName", n: int | None = None) -> DataFrame:
    """Top ``n`` values of one dimension (offerName, goal or partner) by revenue."""
    if dimension not in TOP_N_DEFAULTS:
        raise ValueError(f"dimension must be one of {sorted(TOP_N_DEFAULTS)}")
    n = TOP_N_DEFAULTS[dimension] if n is None else n
    agg = slc.apply(enriched).groupBy(F.col(dimension).alias("name")).agg(
        money_total("revenue").alias("_rev"), conversions_sum().alias("conversions")
    )
    out = agg.select("name", money_out(F.col("_rev")).alias("revenue"), "conversions")
    top = out.orderBy(F.col("revenue").desc(), "name").limit(n)
    w = Window.orderBy(F.col("revenue").desc(), "name")
    return top.select(F.row_number().over(w).alias("rank"), "name", "revenue", "conversions")


def offers_summary(enriched: DataFrame, slc: Slice) -> DataFrame:
    """Active offers of the period with measures and action, plus offers seen only
    outside the dates (same partner, offer and goal filters) as paused."""
    all_time = slc.without_dates().apply(enriched)
    in_range = slc.condition()
    agg = all_time.groupBy("offerName").agg(
        F.max(in_range).alias("_active"),
        money_total(F.when(in_range, F.col("revenue"))).alias("_rev"),
        money_total(F.when(in_range, F.col("cost"))).alias("_cost"),
        conversions_sum(F.when(in_range, F.col("conversions"))).alias("_conv"),
        conversions_sum(F.when(in_range, F.col("valid_conversions"))).alias("_valid"),
        F.coalesce(F.sum(F.when(in_range, F.col("unique_installs"))), F.lit(0)).cast("bigint").alias("_inst"),
        F.count_distinct(F.when(in_range, F.col("goal"))).alias("_goals_in"),
        F.count_distinct(F.when(in_range, F.col("partner"))).alias("_pubs_in"),
        F.min(F.when(in_range, F.col("date"))).alias("_first_in"),
        F.max(F.when(in_range, F.col("date"))).alias("_last_in"),
        F.count_distinct("goal").alias("_goals_all"),
        F.count_distinct("partner").alias("_pubs_all"),
        F.min("date").alias("_first_all"),
        F.max("date").alias("_last_all"),
    )
    active = F.col("_active")
    zero = F.lit(0.0)
    out = agg.select(
        "offerName",
        F.when(active, "active").otherwise("paused").alias("status"),
        F.when(active, money_out(F.col("_rev"))).otherwise(zero).alias("revenue"),
        F.when(active, money_out(F.col("_cost"))).otherwise(zero).alias("cost"),
        F.when(active, money_out(F.col("_rev") - F.col("_cost"))).otherwise(zero).alias("profit"),
        F.when(active, pct_or_zero(F.col("_rev") - F.col("_cost"), F.col("_rev"), 2)).otherwise(zero).alias("margin_pct"),
        F.when(active, F.col("_conv")).otherwise(F.lit(0).cast("bigint")).alias("conversions"),
        F.when(active, pct_or_zero(F.col("_valid"), F.col("_conv"), 2)).otherwise(zero).alias("valid_pct"),
        F.when(active, F.col("_inst")).otherwise(F.lit(0).cast("bigint")).alias("installs"),
        F.when(active, F.col("_goals_in")).otherwise(F.col("_goals_all")).alias("goals"),
        F.when(active, F.col("_pubs_in")).otherwise(F.col("_pubs_all")).alias("publishers"),
        F.when(active, F.col("_first_in")).otherwise(F.col("_first_all")).alias("first_day"),
        F.when(active, F.col("_last_in")).otherwise(F.col("_last_all")).alias("last_day"),
    )
    out = out.withColumn(
        "action", F.when(F.col("status") == "active", action_for_margin(F.col("margin_pct"))).otherwise("Pause")
    )
    return out.orderBy(F.when(F.col("status") == "active", 0).otherwise(1), F.col("revenue").desc(), "offerName")


def offers_summary_kpis(enriched: DataFrame, slc: Slice) -> DataFrame:
    """Headline counts of the offer table."""
    rows = offers_summary(enriched, slc)
    is_active = F.col("status") == "active"

    def active_action(a: str) -> Column:
        return F.count_if(is_active & (F.col("action") == a)).alias(a.lower())

    days = max(slc.day_count(), 0)
    agg = rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_active).alias("active"),
        F.count_if(~is_active).alias("paused"),
        money_total("revenue").alias("_rev"),
        money_total("cost").alias("_cost"),
        money_total("profit").alias("_profit"),
        conversions_sum("installs").alias("installs"),
        active_action("Scale"),
        active_action("Monitor"),
        active_action("Optimize"),
        active_action("Pause"),
    )
    per_day = (
        round_half_up(F.col("installs").cast("double") / F.lit(float(days)), 1) if days > 0 else F.lit(0.0)
    )
    return agg.select(
        "total",
        "active",
        "paused",
        money_out(F.col("_rev")).alias("revenue"),
        money_out(F.col("_cost")).alias("cost"),
        money_out(F.col("_profit")).alias("profit"),
        "installs",
        per_day.alias("installs_per_day"),
        "scale",
        "monitor",
        "optimize",
        "pause",
    )


def publisher_activity(enriched: DataFrame, publishers: DataFrame, slc: Slice) -> DataFrame:
    """Every registered publisher, active when it has rows in the slice, else paused."""
    agg = (
        slc.apply(enriched)
        .groupBy("partner")
        .agg(*pnl_aggs(), conversions_sum().alias("conversions"))
    )
    pubs = publishers.select("publisher_id", F.trim("publisher_id").alias("partner"))
    joined = pubs.join(agg, on="partner", how="left")
    active = F.col("_rev").isNotNull()
    profit = F.col("_rev") - F.col("_cost")
    return joined.select(
        "publisher_id",
        F.when(active, "active").otherwise("paused").alias("status"),
        F.coalesce(F.col("conversions"), F.lit(0).cast("bigint")).alias("conversions"),
        F.coalesce(money_out(F.col("_rev")), F.lit(0.0)).alias("revenue"),
        F.coalesce(money_out(profit), F.lit(0.0)).alias("profit"),
        F.coalesce(pct_or_zero(profit, F.col("_rev"), 2), F.lit(0.0)).alias("profit_pct"),
    )


def publisher_offer_detail(enriched: DataFrame, slc: Slice) -> DataFrame:
    """Per publisher a total row (offerName null) and one row per offer, with the
    revenue source of the group's first row by (date, offerName, goal)."""
    rows = slc.apply(enriched)
    first_source = F.min_by("revenue_source", F.struct("date", "offerName", "goal"))
    agg = rows.rollup("partner", "offerName").agg(
        *pnl_aggs(),
        conversions_sum().alias("conversions"),
        installs_sum().alias("installs"),
        first_source.alias("revenue_source"),
        F.grouping_id().alias("_gid"),
    )
    return agg.where((F.col("_gid") < 3) & F.col("partner").isNotNull()).select(
        "partner", "offerName", *pnl_columns(), "conversions", "installs", "revenue_source"
    )


def publisher_roas_all_offers(enriched: DataFrame, as_of: date, from_date: date | None = None, to_date: date | None = None) -> DataFrame:
    """Per offer and publisher: margin and return on spend over a window (default 30 days)."""
    rows = Slice(from_date or as_of - timedelta(days=30), to_date or as_of).apply(enriched)
    agg = rows.groupBy("offerName", "partner").agg(*pnl_aggs(), installs_sum().alias("installs"))
    rev, cost = F.col("_rev"), F.col("_cost")
    roas = F.when(cost.cast("double") != 0, round_half_up(F.lit(100.0) * rev.cast("double") / cost.cast("double"), 1))
    return agg.select(
        "offerName",
        "partner",
        money_out(rev).alias("revenue"),
        money_out(cost).alias("cost"),
        "installs",
        pct_or_zero(rev - cost, rev, 1).alias("margin_pct"),
        F.coalesce(roas, F.lit(100.0)).alias("roas"),
    )


def publisher_roas(
    enriched: DataFrame, offer: str, as_of: date, from_date: date | None = None, to_date: date | None = None
) -> DataFrame:
    """The publishers of one offer with their margin and return on spend, most installs first."""
    rows = publisher_roas_all_offers(enriched, as_of, from_date, to_date).where(F.col("offerName") == offer)
    return rows.drop("offerName").orderBy(F.col("installs").desc(), "partner")


def top_n_with_others(
    enriched: DataFrame, slc: Slice, dimension: str = "partner", metric: str = "revenue", n: int = 10
) -> DataFrame:
    """Top ``n`` entities by revenue or margin, the rest folded into one Others row."""
    if dimension == "partner":
        base = publishers_summary(enriched, slc).select(F.col("partner").alias("name"), "revenue", "margin_pct")
    elif dimension == "offer":
        base = (
            offers_summary(enriched, slc)
            .where((F.col("status") == "active") & (F.col("revenue") > 0))
            .select(F.col("offerName").alias("name"), "revenue", "margin_pct")
        )
    else:
        raise ValueError("dimension must be 'partner' or 'offer'")
    if metric not in ("revenue", "margin"):
        raise ValueError("metric must be 'revenue' or 'margin'")
    value = F.col("revenue") if metric == "revenue" else F.col("margin_pct")
    w = Window.orderBy(value.desc(), F.col("name"))
    ranked = base.select("name", value.alias("value"), F.row_number().over(w).alias("rank"))
    top = ranked.where(F.col("rank") <= n).select("rank", "name", "value")
    rest = ranked.where(F.col("rank") > n)
    if metric == "revenue":
        others = rest.agg(money_total("value").alias("_v"), F.count(F.lit(1)).alias("_n")).where(F.col("_v") > 0)
        others = others.select(F.lit(n + 1).alias("rank"), F.lit("Others").alias("name"), money_out(F.col("_v")).alias("value"))
    else:
        others = rest.agg(F.avg("value").alias("_v"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0)
        others = others.select(
            F.lit(n + 1).alias("rank"), F.lit("Others (avg)").alias("name"), round_half_up(F.col("_v"), 2).alias("value")
        )
    return top.unionByName(others.select(F.col("rank").cast("int"), "name", "value"))


# Reference SQL (DuckDB) of the reports for the default request: the seven
# days ending on the latest stored day, no partner, offer or goal filter.
def _reference_sql():
    from campaign_lens.functions import sqltext as q
    from campaign_lens.operators.pricing import ENRICHED_SUMMARY_WITH

    rows_cte = (
        "params AS (SELECT max(date) AS as_of FROM postbacks),\n"
        "report_rows AS (SELECT e.* FROM enriched e, params WHERE e.date BETWEEN params.as_of - 6 AND params.as_of)"
    )
    head = f"WITH {ENRICHED_SUMMARY_WITH},\n{rows_cte}"
    aggs = f"{q.money_total('revenue')} AS _rev, {q.money_total('cost')} AS _cost"
    pnl = (
        f"{q.money_out('_rev')} AS revenue, {q.money_out('_cost')} AS cost, "
        f"{q.money_out('(_rev - _cost)')} AS profit, {q.pct_or_zero('(_rev - _cost)', '_rev', 2)} AS margin_pct"
    )
    inst = "CAST(coalesce(sum(unique_installs), 0) AS BIGINT)"
    conv = "CAST(coalesce(sum(conversions), 0) AS BIGINT)"
    valid = "CAST(coalesce(sum(valid_conversions), 0) AS BIGINT)"
    action = (
        "CASE WHEN margin_pct < 0 THEN 'Pause' WHEN margin_pct < 15 THEN 'Optimize' "
        "WHEN margin_pct <= 30 THEN 'Monitor' ELSE 'Scale' END"
    )
    out = {}
    out["overview_kpis"] = f"""{head}
SELECT {pnl}, installs, active_offers, active_publishers FROM (
  SELECT {aggs}, {inst} AS installs,
         count(DISTINCT CASE WHEN unique_installs > 0 THEN offerName END) AS active_offers,
         count(DISTINCT CASE WHEN unique_installs > 0 THEN partner END) AS active_publishers
  FROM report_rows)"""
    out["offer_metrics"] = f"""{head}
SELECT {pnl}, conversions, valid, conversions - valid AS invalid, {q.pct_or_zero('valid', 'conversions', 2)} AS conv_rate,
       installs, conversions - installs AS events, active_offers, active_publishers FROM (
  SELECT {aggs}, {conv} AS conversions, {valid} AS valid, {inst} AS installs,
         count(DISTINCT offerName) AS active_offers, count(DISTINCT partner) AS active_publishers
  FROM report_rows)"""
    out["daily_trend"] = f"""{head}
SELECT date, {pnl}, installs, conversions FROM (
  SELECT date, {aggs}, {inst} AS installs, {conv} AS conversions FROM report_rows GROUP BY date)"""
    out["entity_daily_trend"] = f"""{head}
SELECT entity_type, name, date, {pnl}, conversions, installs FROM (
  SELECT entity_type, name, date, {aggs}, {conv} AS conversions, {inst} AS installs FROM (
    SELECT 'publisher' AS entity_type, partner AS name, * FROM report_rows
    UNION ALL SELECT 'offer', offerName, * FROM report_rows) GROUP BY 1, 2, 3)"""
    out["publishers_summary"] = f"""{head}
SELECT partner, {pnl}, conversions, valid_conversions, {q.pct_or_zero('valid_conversions', 'conversions', 2)} AS conv_rate,
       installs, offers FROM (
  SELECT partner, {aggs}, {conv} AS conversions, {valid} AS valid_conversions, {inst} AS installs,
         count(DISTINCT offerName) AS offers FROM report_rows GROUP BY partner)"""
    out["publisher_offer_matrix"] = f"""{head}
SELECT partner, offerName, {pnl}, conversions, valid_conversions,
       {q.pct_or_zero('valid_conversions', 'conversions', 2)} AS conv_rate FROM (
  SELECT partner, offerName, {aggs}, {conv} AS conversions, {valid} AS valid_conversions
  FROM report_rows GROUP BY 1, 2)"""
    out["pair_detail"] = f"""{head}
SELECT partner, offerName, {pnl}, conversions, valid_conversions, installs, first_day, last_day, active_days FROM (
  SELECT partner, offerName, {aggs}, {conv} AS conversions, {valid} AS valid_conversions, {inst} AS installs,
         min(date) AS first_day, max(date) AS last_day, count(DISTINCT date) AS active_days
  FROM report_rows GROUP BY 1, 2)"""
    out["operations_recommendations"] = f"""{head}
SELECT *, CASE action WHEN 'Pause' THEN 'critical' WHEN 'Optimize' THEN 'warning' WHEN 'Monitor' THEN 'info' ELSE 'success' END AS severity
FROM (SELECT *, {action} AS action FROM (
  SELECT partner, offerName, {pnl}, conversions, installs FROM (
    SELECT partner, offerName, {aggs}, {conv} AS conversions, {inst} AS installs FROM report_rows GROUP BY 1, 2)))"""
    board = f"""board AS (
  SELECT dimension, name, {pnl}, installs FROM (
    SELECT dimension, name, {aggs}, {inst} AS installs FROM (
      SELECT 'partner' AS dimension, partner AS name, * FROM report_rows
      UNION ALL SELECT 'offer', offerName, * FROM report_rows) GROUP BY 1, 2)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY revenue DESC, margin_pct DESC, name) AS rank FROM board
)"""
    out["leaderboards"] = f"""{head},
{board}
SELECT dimension, CAST(rank AS INTEGER) AS rank, name, revenue, cost, profit, margin_pct, installs FROM ranked WHERE rank <= 10"""
    share = "CASE WHEN top10 > 0 THEN 100.0 * revenue / top10 ELSE 0.0 END"
    out["leaderboard_concentration"] = f"""{head},
{board},
top AS (SELECT *, sum(revenue) OVER (PARTITION BY dimension) AS top10 FROM ranked WHERE rank <= 10)
SELECT dimension, CAST(rank AS INTEGER) AS rank, name, {q.round_half_up(share, 1)} AS share_pct,
       {q.pct_or_zero('profit', 'revenue', 1, positive_only=True)} AS margin_pct,
       CASE WHEN {share} >= 40 THEN 'high' WHEN {share} >= 20 THEN 'medium' ELSE 'low' END AS risk
FROM top WHERE rank <= 8"""
    out["top_n_dimension"] = f"""{head}
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, name) AS INTEGER) AS rank, name, revenue, conversions FROM (
  SELECT offerName AS name, {q.money_out(q.money_total('revenue'))} AS revenue, {conv} AS conversions
  FROM report_rows GROUP BY 1)
ORDER BY revenue DESC, name LIMIT 15"""
    offers = f"""offer_rows AS (
  SELECT e.*, e.date BETWEEN params.as_of - 6 AND params.as_of AS in_range FROM enriched e, params
),
offer_agg AS (
  SELECT offerName, bool_or(in_range) AS active,
         {q.money_total('CASE WHEN in_range THEN revenue END')} AS _rev,
         {q.money_total('CASE WHEN in_range THEN cost END')} AS _cost,
         CAST(coalesce(sum(CASE WHEN in_range THEN conversions END), 0) AS BIGINT) AS _conv,
         CAST(coalesce(sum(CASE WHEN in_range THEN valid_conversions END), 0) AS BIGINT) AS _valid,
         CAST(coalesce(sum(CASE WHEN in_range THEN unique_installs END), 0) AS BIGINT) AS _inst,
         count(DISTINCT CASE WHEN in_range THEN goal END) AS _goals_in,
         count(DISTINCT CASE WHEN in_range THEN partner END) AS _pubs_in,
         min(CASE WHEN in_range THEN date END) AS _first_in, max(CASE WHEN in_range THEN date END) AS _last_in,
         count(DISTINCT goal) AS _goals_all, count(DISTINCT partner) AS _pubs_all,
         min(date) AS _first_all, max(date) AS _last_all
  FROM offer_rows GROUP BY offerName
),
offers_table AS (
  SELECT *, CASE WHEN status = 'active' THEN {action} ELSE 'Pause' END AS action FROM (
    SELECT offerName, CASE WHEN active THEN 'active' ELSE 'paused' END AS status,
           CASE WHEN active THEN {q.money_out('_rev')} ELSE 0.0 END AS revenue,
           CASE WHEN active THEN {q.money_out('_cost')} ELSE 0.0 END AS cost,
           CASE WHEN active THEN {q.money_out('(_rev - _cost)')} ELSE 0.0 END AS profit,
           CASE WHEN active THEN {q.pct_or_zero('(_rev - _cost)', '_rev', 2)} ELSE 0.0 END AS margin_pct,
           CASE WHEN active THEN _conv ELSE 0 END AS conversions,
           CASE WHEN active THEN {q.pct_or_zero('_valid', '_conv', 2)} ELSE 0.0 END AS valid_pct,
           CASE WHEN active THEN _inst ELSE 0 END AS installs,
           CASE WHEN active THEN _goals_in ELSE _goals_all END AS goals,
           CASE WHEN active THEN _pubs_in ELSE _pubs_all END AS publishers,
           CASE WHEN active THEN _first_in ELSE _first_all END AS first_day,
           CASE WHEN active THEN _last_in ELSE _last_all END AS last_day
    FROM offer_agg)
)"""
    out["offers_summary"] = f"""{head},
{offers}
SELECT * FROM offers_table"""

    def act(a):
        return f"count(*) FILTER (WHERE status = 'active' AND action = '{a}') AS {a.lower()}"

    out["offers_summary_kpis"] = f"""{head},
{offers}
SELECT total, active, paused, {q.money_out('_r')} AS revenue, {q.money_out('_c')} AS cost, {q.money_out('_p')} AS profit,
       installs, {q.round_half_up('CAST(installs AS DOUBLE) / 7.0', 1)} AS installs_per_day, scale, monitor, optimize, pause
FROM (
  SELECT count(*) AS total, count(*) FILTER (WHERE status = 'active') AS active,
         count(*) FILTER (WHERE status <> 'active') AS paused,
         {q.money_total('revenue')} AS _r, {q.money_total('cost')} AS _c, {q.money_total('profit')} AS _p,
         CAST(coalesce(sum(installs), 0) AS BIGINT) AS installs,
         {act('Scale')}, {act('Monitor')}, {act('Optimize')}, {act('Pause')}
  FROM offers_table)"""
    out["publisher_activity"] = f"""{head},
agg AS (SELECT partner, {aggs}, {conv} AS conversions FROM report_rows GROUP BY partner)
SELECT p.publisher_id, CASE WHEN a.partner IS NOT NULL THEN 'active' ELSE 'paused' END AS status,
       coalesce(a.conversions, 0) AS conversions,
       coalesce({q.money_out('a._rev')}, 0.0) AS revenue,
       coalesce({q.money_out('(a._rev - a._cost)')}, 0.0) AS profit,
       coalesce(CASE WHEN a.partner IS NOT NULL THEN {q.pct_or_zero('(a._rev - a._cost)', 'a._rev', 2)} END, 0.0) AS profit_pct
FROM publishers p LEFT JOIN agg a ON a.partner = trim(p.publisher_id)"""
    out["publisher_offer_detail"] = f"""{head}
SELECT partner, offerName, {pnl}, conversions, installs, revenue_source FROM (
  SELECT partner, offerName, {aggs}, {conv} AS conversions, {inst} AS installs,
         first(revenue_source ORDER BY date, offerName, goal) AS revenue_source,
         GROUPING(partner, offerName) AS _gid
  FROM report_rows GROUP BY ROLLUP (partner, offerName))
WHERE _gid < 3 AND partner IS NOT NULL"""
    out["top_n_with_others"] = f"""{head},
pubs AS (
  SELECT partner AS name, {q.money_out(q.money_total('revenue'))} AS revenue FROM report_rows GROUP BY partner
),
ranked AS (SELECT name, revenue AS value, row_number() OVER (ORDER BY revenue DESC, name) AS rank FROM pubs)
SELECT CAST(rank AS INTEGER) AS rank, name, value FROM ranked WHERE rank <= 10
UNION ALL
SELECT 11, 'Others', {q.money_out('s')} FROM (SELECT {q.money_total('value')} AS s FROM ranked WHERE rank > 10) WHERE s > 0"""
    return out


REFERENCE_SQL = _reference_sql()

OVERVIEW_KPIS_SQL = REFERENCE_SQL["overview_kpis"]
OFFER_METRICS_SQL = REFERENCE_SQL["offer_metrics"]
DAILY_TREND_SQL = REFERENCE_SQL["daily_trend"]
ENTITY_DAILY_TREND_SQL = REFERENCE_SQL["entity_daily_trend"]
PUBLISHERS_SUMMARY_SQL = REFERENCE_SQL["publishers_summary"]
PUBLISHER_OFFER_MATRIX_SQL = REFERENCE_SQL["publisher_offer_matrix"]
PAIR_DETAIL_SQL = REFERENCE_SQL["pair_detail"]
OPERATIONS_RECOMMENDATIONS_SQL = REFERENCE_SQL["operations_recommendations"]
LEADERBOARDS_SQL = REFERENCE_SQL["leaderboards"]
LEADERBOARD_CONCENTRATION_SQL = REFERENCE_SQL["leaderboard_concentration"]
TOP_N_DIMENSION_SQL = REFERENCE_SQL["top_n_dimension"]
OFFERS_SUMMARY_SQL = REFERENCE_SQL["offers_summary"]
OFFERS_SUMMARY_KPIS_SQL = REFERENCE_SQL["offers_summary_kpis"]
PUBLISHER_ACTIVITY_SQL = REFERENCE_SQL["publisher_activity"]
PUBLISHER_OFFER_DETAIL_SQL = REFERENCE_SQL["publisher_offer_detail"]
TOP_N_WITH_OTHERS_SQL = REFERENCE_SQL["top_n_with_others"]
