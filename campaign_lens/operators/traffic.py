"""What is wrong with traffic: why conversions are rejected, and which ones no bid pays for."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaign_lens.functions.money import money, money_out, round_half_up
from campaign_lens.functions.text import normalise_offer_id
from campaign_lens.operators.pricing import dimension_join, has_positive_bid, is_configured
from campaign_lens.operators.summary import UNKNOWN, current_rows, daily_summary

NO_REASON = "none given"


def rejection_reasons(postbacks: DataFrame, from_date: date | None = None, to_date: date | None = None) -> DataFrame:
    """Per publisher, offer and reason: rejected conversions, their payout, and their share of all of the pair's conversions.

    A row counts once under each of its reasons.  Missing names are 'Unknown'.
    """
    rows = current_rows(postbacks)
    if from_date is not None:
        rows = rows.where(F.col("date") >= F.lit(from_date))
    if to_date is not None:
        rows = rows.where(F.col("date") <= F.lit(to_date))
    given = F.array_distinct(F.filter(F.transform("errors", lambda e: F.trim(e)), lambda e: e != ""))
    reasons = F.when(F.coalesce(F.size(given), F.lit(0)) > 0, given).otherwise(F.array(F.lit(NO_REASON)))
    rejected = ~F.coalesce("valid", F.lit(False))
    # every row also counts under no reason, which gives the pair's total in the same pass
    labels = F.concat(F.when(rejected, reasons).otherwise(F.array().cast("array<string>")), F.array(F.lit(None).cast("string")))
    pair = [F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in ("partner", "offerName")]
    counts = rows.select(*pair, money("payout").alias("payout"), F.explode(labels).alias("reason")).groupBy("partner", "offerName", "reason").agg(
        F.count("*").alias("rejected"), F.sum("payout").alias("payout")
    )
    total = F.max(F.when(F.col("reason").isNull(), F.col("rejected"))).over(Window.partitionBy("partner", "offerName"))
    share = round_half_up(F.lit(100.0) * F.col("rejected").cast("double") / F.col("_total").cast("double"), 2)
    found = counts.withColumn("_total", total).where("reason is not null")
    return found.select("partner", "offerName", "reason", "rejected", money_out(F.col("payout")).alias("payout"), share.alias("share_pct"))


def _best_configs(game_configs: DataFrame, key: Column, name: str) -> DataFrame:
    """The config to show for each ``key``: one that is not pending, then the latest updated, then the largest id."""
    order = Window.partitionBy("key").orderBy(is_configured(F.col("campaign_status")).desc(), F.col("updated_at").desc_nulls_last(), F.col("id").desc())
    ranked = game_configs.withColumn("key", key).where("key is not null").withColumn("_rn", F.row_number().over(order)).where("_rn = 1")
    return ranked.select("key", F.struct("offer_name", "campaign_status", "payable_goals").alias(name))


def unpaid_traffic(postbacks: DataFrame, game_configs: DataFrame) -> DataFrame:
    """Offers and goals that earn nothing, why, and what they would earn at the bid they seem to mean.

    A config is looked for by name, then by offer id.  The missed revenue takes the last bid whose
    goal differs from the event's at most in case and outer spaces.
    """
    rows = current_rows(postbacks).withColumn("offer_id", F.coalesce(normalise_offer_id("offer"), F.lit("")))
    daily = daily_summary(rows, "offer_id")
    by_name = _best_configs(game_configs, F.trim("offer_name"), "named").withColumnRenamed("key", "offerName")
    by_id = _best_configs(game_configs, normalise_offer_id("offer_id"), "numbered").withColumnRenamed("key", "offer_id")
    found = dimension_join(dimension_join(daily, by_name, on="offerName"), by_id, on="offer_id").withColumn("config", F.coalesce("named", "numbered"))

    goals = F.col("config.payable_goals")
    priced = F.filter(goals, lambda g: g["bid"] > 0)
    alike = F.filter(priced, lambda g: F.lower(F.trim(g["name"])) == F.lower(F.trim(F.col("goal"))))
    reason = (
        F.when(F.col("config").isNull(), "no_config")
        .when(F.col("named").isNull(), "name_mismatch")
        .when(~is_configured(F.col("config.campaign_status")), "pending")
        .when(~has_positive_bid(goals), "no_bid")
        .when(~F.coalesce(F.exists(priced, lambda g: g["name"] == F.col("goal")), F.lit(False)), "unpriced_goal")
    )
    events = F.when(F.col("unique_installs") > 0, F.col("unique_installs")).otherwise(F.col("conversions"))
    bid = F.coalesce(F.try_element_at(alike, F.lit(-1))["bid"], F.lit(0.0)).cast("decimal(18,6)")
    unpaid = found.withColumn("reason", reason).where("reason is not null").withColumn("missed", F.round(events.cast("decimal(18,0)") * bid, 4))
    return unpaid.groupBy("offer_id", "offerName", "goal").agg(
        F.first("config.offer_name").alias("config_name"),
        F.first("reason").alias("reason"),
        F.sum("conversions").alias("conversions"),
        money_out(F.sum("payout")).alias("cost"),
        money_out(F.sum("missed")).alias("missed_revenue"),
    )
