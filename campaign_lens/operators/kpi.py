"""Stored retention and ROAS targets against what install cohorts really did."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_lens.functions.money import money, pct
from campaign_lens.functions.text import is_install
from campaign_lens.operators.pricing import chosen_configs, dimension_join, goal_bids
from campaign_lens.operators.summary import UNKNOWN, current_rows

SIDES, METRICS = ("publisher", "client"), ("retention", "roas")


def kpi_targets(game_configs: DataFrame) -> DataFrame:
    """offerName, side, metric, dn and target of the configs that reports use; of a repeated day the last entry counts."""
    chosen = chosen_configs(game_configs).select(F.col("name_key").alias("offerName"), F.col("config_id").alias("id"))
    lists = [
        F.struct(F.lit(side).alias("side"), F.lit(metric).alias("metric"), F.col(f"{side}_kpi.{metric}").alias("entries"))
        for side in SIDES for metric in METRICS
    ]
    entries = game_configs.join(chosen, on="id").select("offerName", F.inline(F.array(*lists))).select(
        "offerName", "side", "metric", F.posexplode("entries").alias("place", "entry")
    )
    usable = entries.where("entry.dn >= 1 and entry.val is not null")
    return usable.groupBy("offerName", "side", "metric", F.col("entry.dn").alias("dn")).agg(F.max_by("entry.val", "place").alias("target"))


def cohort_days(postbacks: DataFrame, game_configs: DataFrame) -> DataFrame:
    """Per offer, install day and day since then: users with an event on that day, their revenue and cost.

    Events are first summed by user and day, so a device id that many users share is small
    before its first install is looked up.
    """
    rows = current_rows(postbacks).where("cid is not null").withColumn("offerName", F.coalesce("offerName", F.lit(UNKNOWN)))
    priced = dimension_join(rows, goal_bids(game_configs), on=["offerName", "goal"])
    user = ["offerName", "cid"]
    days = priced.groupBy(*user, "date").agg(
        F.bool_or(is_install("goal")).alias("installed"), F.sum(money("bid")).alias("revenue"), F.sum(money("payout")).alias("cost")
    )
    installs = days.where("installed").groupBy(*user).agg(F.min("date").alias("day_0"))
    since = days.join(installs, on=user).where("date >= day_0").withColumn("day", F.date_diff("date", "day_0"))
    return since.groupBy("offerName", "day_0", "day").agg(F.count("*").alias("users"), F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"))


def kpi_target_check(postbacks: DataFrame, game_configs: DataFrame) -> DataFrame:
    """Every target of offers with traffic, with the users old enough to judge it, what they did, and whether it was met.

    Retention is the share of users with an event on day ``dn``; ROAS is revenue over cost up to
    that day, 100 without cost.  Users whose day ``dn`` lies after the last stored day are left out.
    """
    seen = postbacks.select(F.coalesce("offerName", F.lit(UNKNOWN)).alias("offerName")).distinct()
    targets = kpi_targets(game_configs).join(seen, on="offerName", how="left_semi")
    last_day = postbacks.agg(F.max("date")).scalar()
    due = F.date_add("day_0", F.col("dn")) <= last_day
    key = ["offerName", "side", "metric", "dn"]
    judged = dimension_join(cohort_days(postbacks, game_configs), targets, on="offerName", how="inner").where(due & (F.col("day") <= F.col("dn")))
    sums = judged.groupBy(*key).agg(
        F.sum(F.when(F.col("day") == 0, F.col("users"))).alias("users"),
        F.sum(F.when(F.col("day") == F.col("dn"), F.col("users")).otherwise(0)).alias("active"),
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"),
    )
    roas = F.when(F.col("cost") == 0, F.lit(100.0)).otherwise(pct(F.col("revenue"), F.col("cost"), 1))
    actual = F.when(F.col("metric") == "retention", pct(F.col("active"), F.col("users"), 1)).otherwise(roas)
    found = targets.join(sums, on=key, how="left").withColumn("actual", F.when(F.col("users") > 0, actual))
    return found.select(*key, "target", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"), "actual", (F.col("actual") >= F.col("target")).alias("met"))
