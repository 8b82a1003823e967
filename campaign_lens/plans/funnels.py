"""Standard runs of the cohort funnel over a folder of stored tables.

The default cohort is the two weeks ending two weeks before the latest stored
day, so every cohort has two later weeks of stored data to mature in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_lens.operators import funnel
from campaign_lens.operators.kpi import kpi_target_check
from campaign_lens.plans.context import RunContext

FUNNEL_COLUMNS = ["step", "goal", "count", "funnel_pct", "expected_pct", "deviation_pct", "expected_time", "payout", "total_cost"]


def _request(ctx: RunContext, scope=funnel.OFFER_SCOPE) -> funnel.FunnelRequest:
    lo, hi = ctx.cohort_window()
    return funnel.FunnelRequest(lo, hi, scope=scope)


def funnel_base_goal_run(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    req = _request(ctx)
    reduced = funnel.reduced_events(ctx.tables.postbacks, ctx.tables.game_configs, req)
    return funnel.base_goals(reduced, funnel.configured_steps(ctx.tables.game_configs), req.scope)


def cohort_funnel_run(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    rows = funnel.cohort_funnel(ctx.tables.postbacks, ctx.tables.game_configs, _request(ctx))
    return rows.select("offerName", *FUNNEL_COLUMNS)


def funnel_time_to_complete_run(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    _, timed = funnel.cohort_funnel(ctx.tables.postbacks, ctx.tables.game_configs, _request(ctx), with_timings=True)
    return timed


def funnel_summary_run(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    rows = funnel.cohort_funnel(ctx.tables.postbacks, ctx.tables.game_configs, _request(ctx))
    return funnel.funnel_summary(rows)


def funnel_by_publisher_offer_run(spark: SparkSession, root: str) -> DataFrame:
    ctx = RunContext(spark, root)
    rows = funnel.cohort_funnel(ctx.tables.postbacks, ctx.tables.game_configs, _request(ctx, funnel.PAIR_SCOPE))
    return rows.select("partner", "offerName", *[c for c in FUNNEL_COLUMNS if c != "expected_time"])


def kpi_target_check_run(spark: SparkSession, root: str) -> DataFrame:
    """All stored targets against the install cohorts of all stored days."""
    t = RunContext(spark, root).tables
    return kpi_target_check(t.postbacks, t.game_configs)


def pair_time_to_complete_run(spark: SparkSession, root: str) -> DataFrame:
    """Median time to each funnel step for every publisher and offer pair; no users means no time."""
    ctx = RunContext(spark, root)
    _, timed = funnel.cohort_funnel(ctx.tables.postbacks, ctx.tables.game_configs, _request(ctx, funnel.PAIR_SCOPE), with_timings=True)
    return timed.fillna(0, subset=["users"])
