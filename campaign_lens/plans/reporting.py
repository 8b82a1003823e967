"""Standard runs of the summary-based reports over a folder of stored tables.

Each function takes ``(spark, root)``, reads the tables under ``root`` and
returns the report for the default request: the seven days ending on the
latest stored day, with no partner, offer or goal filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_lens.operators import health, periods, pricing, profiles, reports
from campaign_lens.operators.slices import Slice
from campaign_lens.operators.summary import build_daily_summary, write_daily_summary, read_daily_summary
from campaign_lens.plans.context import RunContext
from campaign_lens.session import new_work_dir


def daily_summary_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the daily summary from all raw days, write it partitioned by day and read it back."""
    ctx = RunContext(spark, root)
    path = new_work_dir(spark, "daily-summary")
    write_daily_summary(build_daily_summary(ctx.tables.postbacks), path)
    return read_daily_summary(spark, path)


def enriched_summary_table(spark: SparkSession, root: str) -> DataFrame:
    return RunContext(spark, root).enriched


def eligible_offer_flags(spark: SparkSession, root: str) -> DataFrame:
    return pricing.eligible_offers(RunContext(spark, root).tables.game_configs)


def offer_name_ids(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return pricing.name_to_offer_id(ctx.summary, ctx.tables.game_configs)


def overview_kpis_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return reports.overview_kpis(ctx.enriched, ctx.week_slice())


def offer_metrics_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return reports.offer_metrics(ctx.enriched, ctx.week_slice())


def daily_trend_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return reports.daily_trend(ctx.enriched, ctx.week_slice(), ctx.as_of, days=0)


def entity_daily_trend_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return reports.entity_daily_trend(ctx.enriched, ctx.week_slice())


def publishers_summary_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return reports.publishers_summary(ctx.enriched, ctx.week_slice())


def publisher_offer_matrix_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return reports.publisher_offer_matrix(ctx.enriched, ctx.week_slice())


def pair_detail_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return reports.pair_detail(ctx.enriched, ctx.week_slice())


def operations_recommendations_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return reports.operations_recommendations(ctx.enriched, ctx.week_slice())


def leaderboards_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return reports.leaderboards(ctx.enriched, ctx.week_slice())


def leaderboard_concentration_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return reports.leaderboard_concentration(ctx.enriched, ctx.week_slice())


def top_offers_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return reports.top_n_dimension(ctx.enriched, ctx.week_slice(), "offerName")


def offers_summary_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root).with_stored_summary()
    return reports.offers_summary(ctx.enriched, ctx.week_slice())


def offers_summary_kpis_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root).with_stored_summary()
    return reports.offers_summary_kpis(ctx.enriched, ctx.week_slice())


def publisher_activity_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return reports.publisher_activity(ctx.enriched, ctx.tables.publishers, ctx.week_slice())


def publisher_offer_detail_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return reports.publisher_offer_detail(ctx.enriched, ctx.week_slice())


def top_partners_with_others_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return reports.top_n_with_others(ctx.enriched, ctx.week_slice(), "partner", "revenue", 10)


def publisher_roas_report(spark: SparkSession, root: str) -> DataFrame:
    """Publisher ROAS of the offer with the most revenue over the last 31 days."""
    from datetime import timedelta

    from pyspark.sql import functions as F

    ctx = RunContext(spark, root)
    window = Slice(ctx.as_of - timedelta(days=30), ctx.as_of)
    top = (
        window.apply(ctx.enriched)
        .groupBy("offerName")
        .agg(F.sum("revenue").alias("r"))
        .orderBy(F.col("r").desc(), "offerName")
        .limit(1)
        .collect()
    )
    offer = top[0]["offerName"] if top else ""
    return reports.publisher_roas(ctx.enriched, offer, ctx.as_of)


# Health digest -------------------------------------------------------------


def day_over_day_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return health.day_over_day(ctx.enriched, ctx.week_slice(), ctx.as_of)


def margin_drop_alerts_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return health.margin_drop_alerts(ctx.enriched, ctx.week_slice(), ctx.as_of)


def revenue_at_risk_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return health.revenue_at_risk(ctx.enriched, ctx.week_slice(), ctx.as_of)


def scale_opportunities_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root).with_stored_summary()
    return health.scale_opportunities(ctx.enriched, ctx.week_slice(), ctx.as_of)


def entity_health_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return health.entity_health(ctx.enriched, ctx.week_slice())


def valid_rate_drops_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return health.valid_rate_drops(ctx.enriched, ctx.week_slice(), ctx.as_of)


def anomaly_groups_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root).with_stored_summary()
    return health.anomaly_groups(ctx.enriched, ctx.week_slice(), ctx.as_of)


def priority_list_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root).with_stored_summary()
    return health.priority_list(ctx.enriched, ctx.week_slice(), ctx.as_of)


def health_digest_tallies_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root).with_stored_summary()
    return health.health_digest_tallies(ctx.enriched, ctx.week_slice(), ctx.as_of)


# Periods ---------------------------------------------------------------------


def period_comparisons_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return periods.period_comparisons(ctx.enriched, ctx.week_slice(), ctx.as_of)


def weekly_report_run(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return periods.weekly_report(ctx.enriched, ctx.week_slice(), ctx.as_of)


def monthly_report_run(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return periods.monthly_report(ctx.enriched, ctx.week_slice(), ctx.as_of, merge_current=False)


def trimmed_weekly_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    weekly = periods.weekly_report(ctx.enriched, ctx.week_slice(), ctx.as_of)
    return periods.trim_idle_periods(weekly, "week_start", keep_if_idle=4)


def drivers_report_run(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return periods.drivers_report(ctx.enriched, ctx.week_slice(), ctx.as_of)


def gainers_decliners_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return periods.gainers_decliners(periods.drivers_report(ctx.enriched, ctx.week_slice(), ctx.as_of))


def new_vs_existing_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return periods.new_vs_existing(periods.drivers_report(ctx.enriched, ctx.week_slice(), ctx.as_of))


# Profiles --------------------------------------------------------------------


def publisher_profiles_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return profiles.publisher_profiles(ctx.enriched, ctx.week_slice())


def offer_profiles_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return profiles.offer_profiles(ctx.enriched, ctx.week_slice())


def publisher_profile_offers_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return profiles.publisher_profile_offers(ctx.enriched, ctx.week_slice())


def action_queue_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return profiles.action_queue(ctx.enriched, ctx.week_slice())


def profile_concentration_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return profiles.profile_concentration(ctx.enriched, ctx.week_slice())


def breakdown_filter_report(spark: SparkSession, root: str) -> DataFrame:
    """First page of all pairs over all stored days, highest revenue first."""
    ctx = RunContext(spark, root)
    return profiles.breakdown_filter(ctx.enriched, Slice(to_date=ctx.as_of))


def pair_daily_trend_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return reports.pair_daily_trend(ctx.enriched, ctx.week_slice())


def publisher_roas_all_offers_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    return reports.publisher_roas_all_offers(ctx.enriched, ctx.as_of)
