"""Health rules: margin and drop alerts, revenue at risk, scale opportunities,
entity health, valid-rate drops, anomaly groups, the priority list and tallies.

All rules run on per-offer or per-entity aggregates of the enriched summary,
so the unpartitioned windows used for ranking see one row per entity only.
Margins are compared after rounding to 2 places, as the dashboards show them.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaign_lens.functions.money import money_out, money_total, pct_or_zero, round_half_up
from campaign_lens.functions.rules import health_status
from campaign_lens.operators.reports import conversions_sum, installs_sum, pnl_aggs, pnl_columns
from campaign_lens.operators.slices import Slice


@dataclass(frozen=True)
class HealthThresholds:
    """Rule thresholds with the platform's defaults."""

    alert_critical_margin: float = 5.0
    alert_warning_margin: float = 20.0
    alert_revenue_drop: float = 0.8
    alert_traffic_drop: float = 0.7
    risk_min_revenue: float = 100.0
    risk_critical_margin: float = 5.0
    risk_low_margin: float = 15.0
    risk_drop_ratio: float = 0.6
    risk_drop_base: float = 100.0
    scale_min_margin: float = 30.0
    scale_min_revenue: float = 500.0
    scale_high_margin: float = 50.0
    scale_high_revenue: float = 3000.0
    scale_top: int = 10
    health_top: int = 25
    spike_ratio: float = 1.5
    install_drop_base: float = 10.0
    valid_min_conversions: int = 10
    valid_drop_ratio: float = 0.7
    valid_top: int = 15
    examples: int = 3


DEFAULT = HealthThresholds()


def day_over_day(enriched: DataFrame, slc: Slice, as_of: date) -> DataFrame:
    """Per offer, yesterday (as_of - 1) against the day before; the date filter is ignored."""
    y, p = as_of - timedelta(days=1), as_of - timedelta(days=2)
    rows = slc.without_dates().apply(enriched).where(F.col("date").isin([y, p]))
    on_y, on_p = F.col("date") == F.lit(y), F.col("date") == F.lit(p)

    def side(cond: Column, col: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0)).cast("bigint")

    agg = rows.groupBy("offerName").agg(
        money_total(F.when(on_y, F.col("revenue"))).alias("_ry"),
        money_total(F.when(on_p, F.col("revenue"))).alias("_rp"),
        side(on_y, "unique_installs").alias("installs_y"),
        side(on_p, "unique_installs").alias("installs_p"),
        side(on_y, "conversions").alias("conversions_y"),
        side(on_p, "conversions").alias("conversions_p"),
        side(on_y, "valid_conversions").alias("valid_y"),
        side(on_p, "valid_conversions").alias("valid_p"),
    )
    return agg.select(
        "offerName",
        money_out(F.col("_ry")).alias("revenue_y"),
        money_out(F.col("_rp")).alias("revenue_p"),
        "installs_y",
        "installs_p",
        "conversions_y",
        "conversions_p",
        "valid_y",
        "valid_p",
    )


def _drop_pct(prev: Column, curr: Column) -> Column:
    return round_half_up(F.lit(100.0) * (prev.cast("double") - curr.cast("double")) / prev.cast("double"), 1)


def margin_drop_alerts(enriched: DataFrame, slc: Slice, as_of: date, t: HealthThresholds = DEFAULT) -> DataFrame:
    """Per-offer margin alerts for the slice, plus whole-slice revenue and traffic drops."""
    per_offer = slc.apply(enriched).groupBy("offerName").agg(*pnl_aggs())
    profit = F.col("_rev") - F.col("_cost")
    margin = pct_or_zero(profit, F.col("_rev"), 2)
    rule = (
        F.when(profit < 0, F.struct(F.lit("negative_margin").alias("type"), F.lit("critical").alias("severity")))
        .when(margin < t.alert_critical_margin, F.struct(F.lit("margin_below_5").alias("type"), F.lit("critical").alias("severity")))
        .when(margin < t.alert_warning_margin, F.struct(F.lit("margin_below_20").alias("type"), F.lit("warning").alias("severity")))
    )
    margin_rows = (
        per_offer.withColumn("_rule", rule)
        .where(F.col("_rule").isNotNull())
        .select(
            F.col("_rule.type").alias("type"),
            F.col("_rule.severity").alias("severity"),
            "offerName",
            pct_or_zero(profit, F.col("_rev"), 1).alias("margin_pct"),
            F.lit(None).cast("double").alias("drop_pct"),
        )
    )
    y, p = as_of - timedelta(days=1), as_of - timedelta(days=2)
    whole = slc.without_dates().apply(enriched).where(F.col("date").isin([y, p]))
    totals = whole.agg(
        money_total(F.when(F.col("date") == F.lit(y), F.col("revenue"))).cast("double").alias("ry"),
        money_total(F.when(F.col("date") == F.lit(p), F.col("revenue"))).cast("double").alias("rp"),
        F.coalesce(F.sum(F.when(F.col("date") == F.lit(y), F.col("conversions"))), F.lit(0)).alias("cy"),
        F.coalesce(F.sum(F.when(F.col("date") == F.lit(p), F.col("conversions"))), F.lit(0)).alias("cp"),
    )
    drops = totals.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("revenue_drop").alias("type"),
                    ((F.col("rp") > 0) & (F.col("ry") < F.lit(t.alert_revenue_drop) * F.col("rp"))).alias("hit"),
                    F.when(F.col("rp") > 0, _drop_pct(F.col("rp"), F.col("ry"))).alias("drop_pct"),
                ),
                F.struct(
                    F.lit("traffic_drop").alias("type"),
                    ((F.col("cp") > 0) & (F.col("cy") < F.lit(t.alert_traffic_drop) * F.col("cp"))).alias("hit"),
                    F.when(F.col("cp") > 0, _drop_pct(F.col("cp"), F.col("cy"))).alias("drop_pct"),
                ),
            )
        ).alias("d")
    ).where("d.hit")
    drop_rows = drops.select(
        F.col("d.type").alias("type"),
        F.lit("warning").alias("severity"),
        F.lit(None).cast("string").alias("offerName"),
        F.lit(None).cast("double").alias("margin_pct"),
        F.col("d.drop_pct").alias("drop_pct"),
    )
    return margin_rows.unionByName(drop_rows)


def offer_measures(enriched: DataFrame, slc: Slice) -> DataFrame:
    """Per-offer revenue, cost, profit, margin (2 places) and installs over the slice,
    with the exact totals kept in ``_rev`` and ``_cost``."""
    agg = slc.apply(enriched).groupBy("offerName").agg(*pnl_aggs(), installs_sum().alias("installs"))
    return agg.select("offerName", "_rev", "_cost", *pnl_columns(), "installs")


def revenue_at_risk(enriched: DataFrame, slc: Slice, as_of: date, t: HealthThresholds = DEFAULT) -> DataFrame:
    """Offers with meaningful revenue whose margin is low or whose revenue fell sharply yesterday."""
    m = offer_measures(enriched, slc).where(F.col("_rev") >= F.lit(t.risk_min_revenue))
    dod = day_over_day(enriched, slc, as_of).select("offerName", "revenue_y", "revenue_p")
    joined = m.join(dod, on="offerName", how="left")
    profit = F.col("_rev") - F.col("_cost")
    margin = F.col("margin_pct")
    margin_reason = (
        F.when(profit < 0, F.lit("negative_margin"))
        .when(margin < t.risk_critical_margin, F.lit("critical_margin"))
        .when(margin < t.risk_low_margin, F.lit("low_margin"))
    )
    dropped = F.coalesce(
        (F.col("revenue_p") >= t.risk_drop_base) & (F.col("revenue_y") < F.lit(t.risk_drop_ratio) * F.col("revenue_p")),
        F.lit(False),
    )
    reasons = F.array_compact(F.array(margin_reason, F.when(dropped, F.lit("revenue_drop"))))
    out = joined.select(
        "offerName",
        "revenue",
        "profit",
        "margin_pct",
        "installs",
        reasons.alias("reasons"),
        F.when(dropped, _drop_pct(F.col("revenue_p"), F.col("revenue_y"))).alias("drop_pct"),
        F.when(margin_reason.isin("negative_margin", "critical_margin"), "critical").otherwise("warning").alias("severity"),
    ).where(F.size("reasons") > 0)
    return out.orderBy(F.when(F.col("severity") == "critical", 0).otherwise(1), F.col("revenue").desc(), "offerName")


def scale_opportunities(enriched: DataFrame, slc: Slice, as_of: date, t: HealthThresholds = DEFAULT) -> DataFrame:
    """Top healthy high-margin offers, with confidence."""
    m = offer_measures(enriched, slc)
    risky = revenue_at_risk(enriched, slc, as_of, t).select("offerName")
    cands = m.where(
        (F.col("margin_pct") > t.scale_min_margin) & (F.col("_rev") >= F.lit(t.scale_min_revenue))
    ).join(risky, on="offerName", how="left_anti")
    score = F.col("revenue") * F.col("margin_pct") / F.lit(100.0)
    w = Window.orderBy(score.desc(), F.col("offerName"))
    ranked = cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= t.scale_top)
    confidence = F.when(
        (F.col("margin_pct") > t.scale_high_margin) & (F.col("_rev") >= F.lit(t.scale_high_revenue)), "high"
    ).otherwise("medium")
    return ranked.select("rank", "offerName", "revenue", "profit", "margin_pct", "installs", confidence.alias("confidence"))


def entity_health(enriched: DataFrame, slc: Slice, t: HealthThresholds = DEFAULT) -> DataFrame:
    """Health of the top publishers and offers by revenue."""
    rows = slc.apply(enriched)
    both = rows.select(
        F.explode(
            F.array(
                F.struct(F.lit("publisher").alias("entity_type"), F.col("partner").alias("name")),
                F.struct(F.lit("offer").alias("entity_type"), F.col("offerName").alias("name")),
            )
        ).alias("e"),
        "offerName",
        "revenue",
        "cost",
        "unique_installs",
    )
    agg = both.groupBy(F.col("e.entity_type").alias("entity_type"), F.col("e.name").alias("name")).agg(
        *pnl_aggs(), installs_sum().alias("installs"), F.count_distinct("offerName").alias("_offers")
    )
    out = agg.select(
        "entity_type",
        "name",
        *pnl_columns(),
        "installs",
        F.when(F.col("entity_type") == "publisher", F.col("_offers")).alias("active_offers"),
    )
    w = Window.partitionBy("entity_type").orderBy(F.col("revenue").desc(), F.col("name"))
    ranked = out.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= t.health_top)
    return ranked.select(
        "entity_type",
        "rank",
        "name",
        "revenue",
        "profit",
        "margin_pct",
        "installs",
        "active_offers",
        health_status(F.col("margin_pct")).alias("status"),
    )


def valid_rate_drops(enriched: DataFrame, slc: Slice, as_of: date, t: HealthThresholds = DEFAULT) -> DataFrame:
    """Offers whose valid-conversion rate fell sharply yesterday against the day before."""
    dod = day_over_day(enriched, slc, as_of).where(
        (F.col("conversions_p") >= t.valid_min_conversions) & (F.col("conversions_y") >= t.valid_min_conversions)
    )
    prev = F.lit(100.0) * F.col("valid_p").cast("double") / F.col("conversions_p").cast("double")
    curr = F.lit(100.0) * F.col("valid_y").cast("double") / F.col("conversions_y").cast("double")
    hits = dod.where((prev > 0) & (curr < F.lit(t.valid_drop_ratio) * prev)).select(
        "offerName",
        round_half_up(prev, 2).alias("prev_rate"),
        round_half_up(curr, 2).alias("curr_rate"),
        round_half_up(F.lit(100.0) * (prev - curr) / prev, 1).alias("drop_pct"),
        "conversions_y",
    )
    w = Window.orderBy(F.col("drop_pct").desc(), F.col("offerName"))
    ranked = hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= t.valid_top)
    return ranked.select("rank", "offerName", "prev_rate", "curr_rate", "drop_pct", "conversions_y")


def anomaly_groups(enriched: DataFrame, slc: Slice, as_of: date, t: HealthThresholds = DEFAULT) -> DataFrame:
    """Four anomaly groups, each with its member count and first three examples."""
    m = offer_measures(enriched, slc)
    collapse = m.where((F.col("margin_pct") < t.risk_critical_margin) & (F.col("_rev") >= F.lit(t.risk_min_revenue))).select(
        F.lit("margin_collapse").alias("type"),
        "offerName",
        pct_or_zero(F.col("_rev") - F.col("_cost"), F.col("_rev"), 1).alias("value"),
        F.col("revenue").alias("base"),
        F.col("margin_pct").alias("_order"),
    )
    dod = day_over_day(enriched, slc, as_of)
    ry, rp = F.col("revenue_y"), F.col("revenue_p")
    iy, ip = F.col("installs_y").cast("double"), F.col("installs_p").cast("double")
    drop = dod.where((rp >= t.risk_drop_base) & (ry < F.lit(t.risk_drop_ratio) * rp)).select(
        F.lit("revenue_drop").alias("type"), "offerName", _drop_pct(rp, ry).alias("value"), rp.alias("base"), (-rp).alias("_order")
    )
    spike = dod.where((rp >= t.risk_drop_base) & (ry > F.lit(t.spike_ratio) * rp)).select(
        F.lit("revenue_spike").alias("type"),
        "offerName",
        round_half_up(F.lit(100.0) * (ry - rp) / rp, 1).alias("value"),
        ry.alias("base"),
        (-ry).alias("_order"),
    )
    inst = dod.where((ip >= t.install_drop_base) & (iy < F.lit(t.risk_drop_ratio) * ip)).select(
        F.lit("install_drop").alias("type"), "offerName", _drop_pct(ip, iy).alias("value"), ip.alias("base"), (-ip).alias("_order")
    )
    members = collapse.unionByName(drop).unionByName(spike).unionByName(inst)
    w = Window.partitionBy("type").orderBy(F.col("_order"), F.col("offerName"))
    counted = members.withColumn("rank", F.row_number().over(w)).withColumn(
        "count", F.count(F.lit(1)).over(Window.partitionBy("type"))
    )
    return counted.where(F.col("rank") <= t.examples).select(
        "type", "rank", "offerName", "value", F.col("base").cast("double").alias("base"), F.col("count").cast("bigint")
    )


def priority_list(enriched: DataFrame, slc: Slice, as_of: date, t: HealthThresholds = DEFAULT, top: int = 10) -> DataFrame:
    """The most pressing actions merged from risk, drops, at-risk publishers and scale opportunities."""
    risk = revenue_at_risk(enriched, slc, as_of, t).where(F.col("severity") == "critical")
    wr = Window.orderBy(F.when(F.col("severity") == "critical", 0).otherwise(1), F.col("revenue").desc(), "offerName")
    risk = risk.withColumn("_o", F.row_number().over(wr)).where(F.col("_o") <= 5).select(
        F.lit(1).alias("_src"), "_o", F.lit("critical").alias("severity"), F.lit("margin_risk").alias("type"),
        F.lit("offer").alias("entity_type"), F.col("offerName").alias("entity"), "revenue", "margin_pct",
    )
    drops = anomaly_groups(enriched, slc, as_of, t).where(F.col("type") == "revenue_drop").select(
        F.lit(2).alias("_src"), F.col("rank").alias("_o"), F.lit("warning").alias("severity"),
        F.lit("revenue_drop").alias("type"), F.lit("offer").alias("entity_type"), F.col("offerName").alias("entity"),
        F.col("base").alias("revenue"), F.lit(None).cast("double").alias("margin_pct"),
    )
    pubs = entity_health(enriched, slc, t).where((F.col("entity_type") == "publisher") & (F.col("status") == "at_risk"))
    wp = Window.orderBy("rank")
    pubs = pubs.withColumn("_o", F.row_number().over(wp)).where(F.col("_o") <= 2).select(
        F.lit(3).alias("_src"), "_o", F.lit("critical").alias("severity"), F.lit("publisher_risk").alias("type"),
        F.lit("publisher").alias("entity_type"), F.col("name").alias("entity"), "revenue", "margin_pct",
    )
    scale = scale_opportunities(enriched, slc, as_of, t).where(F.col("rank") <= 3).select(
        F.lit(4).alias("_src"), F.col("rank").alias("_o"), F.lit("success").alias("severity"),
        F.lit("scale_opportunity").alias("type"), F.lit("offer").alias("entity_type"), F.col("offerName").alias("entity"),
        "revenue", "margin_pct",
    )
    cands = risk.unionByName(drops).unionByName(pubs).unionByName(scale)
    first = Window.partitionBy("entity").orderBy("_src", "_o")
    kept = cands.withColumn("_first", F.row_number().over(first)).where(F.col("_first") == 1)
    sev = F.when(F.col("severity") == "critical", 0).when(F.col("severity") == "warning", 1).otherwise(2)
    order = Window.orderBy(sev, F.coalesce(F.col("revenue"), F.lit(0.0)).desc(), "_src", "_o")
    ranked = kept.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
    return ranked.select("position", "severity", "type", "entity_type", "entity", "revenue", "margin_pct")


def health_digest_tallies(enriched: DataFrame, slc: Slice, as_of: date, t: HealthThresholds = DEFAULT) -> DataFrame:
    """Severity, exposure, confidence, health and drop-band tallies over the digest lists."""
    risk = revenue_at_risk(enriched, slc, as_of, t).agg(
        F.count_if(F.col("severity") == "critical").cast("double").alias("critical"),
        F.count_if(F.col("severity") == "warning").cast("double").alias("warning"),
        money_out(money_total("revenue")).alias("exposed_revenue"),
    )
    scale = scale_opportunities(enriched, slc, as_of, t).agg(
        F.count_if(F.col("confidence") == "high").cast("double").alias("high"),
        F.count_if(F.col("confidence") == "medium").cast("double").alias("medium"),
        F.coalesce(round_half_up(F.avg("margin_pct"), 1), F.lit(0.0)).alias("mean_margin"),
    )
    health = entity_health(enriched, slc, t)

    def health_of(kind: str) -> DataFrame:
        return health.where(F.col("entity_type") == kind).agg(
            *[F.count_if(F.col("status") == s).cast("double").alias(s) for s in ("healthy", "watchlist", "at_risk")]
        )

    drops = valid_rate_drops(enriched, slc, as_of, t).agg(
        F.count_if(F.col("drop_pct") > 60).cast("double").alias("severe"),
        F.count_if((F.col("drop_pct") > 40) & (F.col("drop_pct") <= 60)).cast("double").alias("moderate"),
        F.count_if(F.col("drop_pct") <= 40).cast("double").alias("minor"),
    )

    def tall(df: DataFrame, section: str, items: list[str]) -> DataFrame:
        pairs = ", ".join(f"'{i}', `{i}`" for i in items)
        return df.selectExpr(f"'{section}' AS section", f"stack({len(items)}, {pairs}) AS (item, value)")

    return (
        tall(risk, "risk", ["critical", "warning", "exposed_revenue"])
        .unionByName(tall(scale, "scale", ["high", "medium", "mean_margin"]))
        .unionByName(tall(health_of("publisher"), "publisher_health", ["healthy", "watchlist", "at_risk"]))
        .unionByName(tall(health_of("offer"), "offer_health", ["healthy", "watchlist", "at_risk"]))
        .unionByName(tall(drops, "valid_rate_drops", ["severe", "moderate", "minor"]))
    )


def _day_over_day_sql() -> str:
    from campaign_lens.functions import sqltext as q
    from campaign_lens.operators.pricing import ENRICHED_SUMMARY_WITH

    def side(col: str, day: str) -> str:
        return f"CAST(coalesce(sum(CASE WHEN date = {day} THEN {col} END), 0) AS BIGINT)"

    y, p = "(params.as_of - 1)", "(params.as_of - 2)"
    return f"""WITH {ENRICHED_SUMMARY_WITH},
params AS (SELECT max(date) AS as_of FROM postbacks)
SELECT offerName,
       {q.money_out(q.money_total(f'CASE WHEN date = {y} THEN revenue END'))} AS revenue_y,
       {q.money_out(q.money_total(f'CASE WHEN date = {p} THEN revenue END'))} AS revenue_p,
       {side('unique_installs', y)} AS installs_y, {side('unique_installs', p)} AS installs_p,
       {side('conversions', y)} AS conversions_y, {side('conversions', p)} AS conversions_p,
       {side('valid_conversions', y)} AS valid_y, {side('valid_conversions', p)} AS valid_p
FROM enriched, params
WHERE date IN ({y}, {p})
GROUP BY offerName"""


# Reference SQL (DuckDB) of day_over_day for the latest stored day.
DAY_OVER_DAY_SQL = _day_over_day_sql()
