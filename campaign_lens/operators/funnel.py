"""Cohort funnels for every eligible offer (or every publisher x offer pair) at once.

A cohort is the set of users (``cid``) with the base goal in the date range.
A user reaches a step if they have that goal in the range or on any stored day
after it (maturation), never before the range.  Counts can rise down the list:
this is a cohort funnel, not a sequence.

The raw scan is reduced first to one row per (scope, cid, goal) holding the
earliest event time and whether the user had the goal in range.  Every later
step (cohort, reach, timings) works on that reduction, so a heavily shared
device id or a huge offer is collapsed map-side before any shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaign_lens.functions.money import round_half_up
from campaign_lens.functions.timefmt import parse_utc
from campaign_lens.operators.pricing import chosen_configs, dimension_join, eligible_offer_ids
from campaign_lens.operators.summary import UNKNOWN
from campaign_lens.session import staged

OFFER_SCOPE = ("offerName",)
PAIR_SCOPE = ("partner", "offerName")


@dataclass(frozen=True)
class FunnelRequest:
    from_date: date
    to_date: date
    partners: tuple[str, ...] = ()
    scope: tuple[str, ...] = OFFER_SCOPE


def eligible_offer_names(game_configs: DataFrame) -> DataFrame:
    """Offer names that price to an eligible config, as in the enriched summary."""
    names = chosen_configs(game_configs).select(F.col("name_key").alias("offerName"), "offer_id")
    return names.join(eligible_offer_ids(game_configs), on="offer_id", how="left_semi").select("offerName").distinct()


def configured_steps(game_configs: DataFrame) -> DataFrame:
    """Expected-funnel steps per offer name (exact name), blank goals skipped, numbered from 1."""
    w_cfg = Window.partitionBy("offer_name").orderBy(F.col("updated_at").desc_nulls_last(), F.col("id").desc())
    with_funnel = (
        game_configs.where(F.coalesce(F.size("expected_funnel"), F.lit(0)) > 0)
        .withColumn("_rn", F.row_number().over(w_cfg))
        .where("_rn = 1")
    )
    steps = with_funnel.select(
        F.col("offer_name").alias("offerName"), F.posexplode("expected_funnel").alias("pos", "s")
    ).where(F.trim(F.col("s.goal")) != "")
    w = Window.partitionBy("offerName").orderBy("pos")
    return steps.select(
        "offerName",
        F.row_number().over(w).cast("int").alias("step"),
        F.trim(F.col("s.goal")).alias("goal"),
        F.col("s.pct").alias("pct"),
        F.col("s.time_val").alias("time_val"),
        F.col("s.time_unit").alias("time_unit"),
        F.col("s.payout").alias("step_payout"),
    )


def reduced_events(postbacks: DataFrame, game_configs: DataFrame, req: FunnelRequest) -> DataFrame:
    """One row per (scope, cid, goal): earliest event time (µs) and whether it occurred in range."""
    rows = postbacks.where(F.col("date") >= F.lit(req.from_date))
    rows = dimension_join(rows, eligible_offer_names(game_configs), on="offerName", how="left_semi")
    if req.partners:
        rows = rows.where(F.col("partner").isin(list(req.partners)))
    if "partner" in req.scope:
        rows = rows.withColumn("partner", F.coalesce(F.col("partner"), F.lit(UNKNOWN)))
    return rows.groupBy(
        *req.scope,
        F.coalesce(F.col("cid"), F.lit("")).alias("cid"),
        F.coalesce(F.col("goal"), F.lit("")).alias("goal"),
    ).agg(
        F.min(F.unix_micros(parse_utc("time"))).alias("first_us"),
        F.max(F.col("date") <= F.lit(req.to_date)).alias("in_range"),
    )


def base_goals(reduced: DataFrame, steps: DataFrame, scope: tuple[str, ...]) -> DataFrame:
    """Mode, base goal and cohort size per scope with in-range rows."""
    in_range = reduced.where("in_range")
    goal_users = in_range.groupBy(*scope, "goal").agg(F.count(F.lit(1)).alias("users"))
    g = F.col("goal")
    prio = (
        F.when(g == "1", 0)
        .when(F.lower(g).contains("install"), 1)
        .when(g == "session", 2)
        .otherwise(3)
    )
    rank_key = F.struct(prio.alias("p"), F.when(prio == 3, -F.col("users")).otherwise(0).alias("u"), g.alias("g"))
    fallback = goal_users.groupBy(*scope).agg(F.min_by("goal", rank_key).alias("_fallback"))
    first_step = steps.where(F.col("step") == 1).select("offerName", F.col("goal").alias("_configured"))
    chosen = dimension_join(fallback, first_step, on="offerName", how="left").select(
        *scope,
        F.when(F.col("_configured").isNotNull(), "configured").otherwise("fallback").alias("mode"),
        F.coalesce(F.col("_configured"), F.col("_fallback")).alias("base_goal"),
    )
    cohort_sizes = (
        in_range.join(chosen, on=list(scope))
        .where(F.col("goal") == F.col("base_goal"))
        .groupBy(*scope)
        .agg(F.count(F.lit(1)).alias("cohort"))
    )
    return chosen.join(cohort_sizes, on=list(scope), how="left").select(
        *scope, "mode", "base_goal", F.coalesce(F.col("cohort"), F.lit(0)).cast("bigint").alias("cohort")
    )


def _cohort(reduced: DataFrame, bases: DataFrame, scope: tuple[str, ...]) -> DataFrame:
    """Cohort members with their first base-goal time."""
    return (
        reduced.where("in_range")
        .join(bases.select(*scope, "base_goal"), on=list(scope))
        .where(F.col("goal") == F.col("base_goal"))
        .select(*scope, "cid", F.col("first_us").alias("base_us"))
    )


def _expected_time(value: Column, unit: Column) -> Column:
    u = F.lower(unit)
    suffix = F.when(u.contains("minute"), "m").when(u.contains("hour"), "h").otherwise("d")
    return F.when(value > 0, F.concat(F.floor(value).cast("bigint").cast("string"), suffix))


def cohort_funnel(postbacks: DataFrame, game_configs: DataFrame, req: FunnelRequest, with_timings: bool = False):
    """Funnel rows per scope and step; with ``with_timings`` also the step timings.

    The events are reduced once, when this is called, and staged for all that follows.
    """
    scope = req.scope
    reduced = staged(reduced_events(postbacks, game_configs, req), "funnel-events")
    steps = configured_steps(game_configs)
    bases = base_goals(reduced, steps, scope)
    cohort = _cohort(reduced, bases, scope)
    members = reduced.join(cohort, on=[*scope, "cid"], how="inner")
    reach = members.groupBy(*scope, "goal").agg(F.count(F.lit(1)).alias("reached"))

    configured = dimension_join(bases.where(F.col("mode") == "configured"), steps, on="offerName", how="inner")
    configured = configured.join(reach, on=[*scope, "goal"], how="left").select(
        *scope,
        "mode",
        "cohort",
        "step",
        "goal",
        F.when(F.col("step") == 1, F.col("cohort")).otherwise(F.coalesce(F.col("reached"), F.lit(0))).alias("count"),
        F.coalesce(F.col("pct"), F.lit(0.0)).alias("expected_pct"),
        _expected_time(F.col("time_val"), F.col("time_unit")).alias("expected_time"),
        F.coalesce(F.col("step_payout"), F.lit(0.0)).alias("payout"),
    )
    scope_goals = reduced.select(*scope, "goal").distinct()
    fb = bases.where(F.col("mode") == "fallback")
    others = (
        scope_goals.join(fb, on=list(scope))
        .where(F.col("goal") != F.col("base_goal"))
        .join(reach, on=[*scope, "goal"], how="left")
        .select(*scope, "mode", "cohort", "goal", F.coalesce(F.col("reached"), F.lit(0)).alias("count"))
    )
    w = Window.partitionBy(*scope).orderBy(F.col("count").desc(), F.col("goal"))
    others = others.withColumn("step", (F.row_number().over(w) + 1).cast("int"))
    base_rows = fb.select(*scope, "mode", "cohort", F.lit(1).alias("step"), F.col("base_goal").alias("goal"), F.col("cohort").alias("count"))
    fallback = base_rows.unionByName(others).select(
        *scope, "mode", "cohort", "step", "goal", "count",
        F.lit(None).cast("double").alias("expected_pct"),
        F.lit(None).cast("string").alias("expected_time"),
        F.lit(None).cast("double").alias("payout"),
    )
    rows = configured.unionByName(fallback)
    funnel_pct = round_half_up(
        F.lit(100.0) * F.col("count").cast("double") / F.greatest(F.col("cohort"), F.lit(1)).cast("double"), 2
    )
    out = rows.select(
        *scope,
        "mode",
        "step",
        "goal",
        F.col("count").cast("bigint").alias("count"),
        funnel_pct.alias("funnel_pct"),
        "expected_pct",
        F.when(F.col("mode") == "configured", round_half_up(funnel_pct - F.col("expected_pct"), 2)).alias("deviation_pct"),
        "expected_time",
        "payout",
        F.when(F.col("mode") == "configured", round_half_up(F.col("count") * F.col("payout"), 2)).alias("total_cost"),
    )
    if not with_timings:
        return out
    delays = members.where(F.col("first_us").isNotNull() & F.col("base_us").isNotNull()).select(
        *scope, "goal", F.floor((F.col("first_us") - F.col("base_us")).cast("double") / F.lit(1e6)).cast("bigint").alias("d")
    ).where(F.col("d") >= 0)
    timed = out.join(upper_medians(delays, [*scope, "goal"], "d").withColumnRenamed("median", "median_seconds"), on=[*scope, "goal"], how="left")
    is_base = F.col("step") == 1
    timed = timed.select(
        *scope,
        "step",
        "goal",
        F.when(~is_base, F.col("median_seconds")).alias("median_seconds"),
        F.when(~is_base, duration_text(F.col("median_seconds"))).alias("time_to_complete"),
        F.when(~is_base, F.col("users")).cast("bigint").alias("users"),
    )
    return out, timed


def upper_medians(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys``, ``median`` and ``users`` (rows): the value at half the rows, counted from 0, rounded down.

    Equal values are counted before the shuffle and the counts are added up in order, so no list
    of a group's values is held anywhere.
    """
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy(*keys).agg(F.sum("_n").alias("users"))
    up_to = F.sum("_n").over(Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reached = counts.withColumn("_up_to", up_to).join(totals, on=keys).where(F.col("_up_to") > F.floor(F.col("users") / 2))
    return reached.groupBy(*keys).agg(F.min(value).alias("median"), F.first("users").alias("users"))


def duration_text(seconds: Column) -> Column:
    """45s, 2m 5s, 3h 4m, 2d 1h."""
    s = seconds.cast("bigint")

    def part(v: Column, unit: str) -> Column:
        return F.concat(v.cast("string"), F.lit(unit))

    return F.when(
        s.isNotNull(),
        F.when(s < 60, part(s, "s"))
        .when(s < 3600, F.concat_ws(" ", part(F.floor(s / 60), "m"), part(s % 60, "s")))
        .when(s < 86400, F.concat_ws(" ", part(F.floor(s / 3600), "h"), part(F.floor((s % 3600) / 60), "m")))
        .otherwise(F.concat_ws(" ", part(F.floor(s / 86400), "d"), part(F.floor((s % 86400) / 3600), "h"))),
    )


def funnel_summary(funnel_rows: DataFrame, scope: tuple[str, ...] = OFFER_SCOPE) -> DataFrame:
    """Cohort size, final step count, overall rate and drop-off per scope."""
    agg = funnel_rows.groupBy(*scope).agg(
        F.max("mode").alias("mode"),
        F.count(F.lit(1)).cast("int").alias("steps"),
        F.max(F.when(F.col("step") == 1, F.col("count"))).alias("total_users"),
        F.max_by("count", "step").alias("final_count"),
    )
    drop = F.col("total_users") - F.col("final_count")

    def rate(num: Column) -> Column:
        return F.when(
            F.col("total_users") > 0,
            round_half_up(F.lit(100.0) * num.cast("double") / F.col("total_users").cast("double"), 2),
        ).otherwise(F.lit(0.0))

    return agg.select(
        *scope,
        "mode",
        "steps",
        F.col("total_users").cast("bigint"),
        F.col("final_count").cast("bigint"),
        rate(F.col("final_count")).alias("overall_rate"),
        drop.cast("bigint").alias("total_dropoff"),
        rate(drop).alias("dropoff_pct"),
    )
