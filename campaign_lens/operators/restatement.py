"""Reported figures before and after a change of their inputs: a sync, or edited configs.

Revenue is priced when reporting, so re-fetched events and new bids both restate history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_lens.functions.money import money, money_out
from campaign_lens.operators.pricing import enriched_summary

PAIR_DAY = ("date", "partner", "offerName")
FIGURES = ("revenue", "cost", "conversions")


def reported_figures(enriched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Revenue and cost to the cent, and conversions, by ``keys``."""
    return enriched.groupBy(*keys).agg(
        money_out(F.sum(money("revenue"))).alias("revenue"),
        money_out(F.sum(money("cost"))).alias("cost"),
        F.sum("conversions").alias("conversions"),
    )


def compared_figures(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every key of either side with its figures on both, 0 where a side lacks it, and the change in profit."""
    sides = [
        side.select(*keys, *[F.col(c).alias(f"{c}_{name}") for c in FIGURES], F.lit(True).alias(f"in_{name}"))
        for side, name in ((before, "before"), (after, "after"))
    ]
    both = sides[0].join(sides[1], on=list(keys), how="full_outer")
    both = both.fillna(0, subset=[f"{c}_{name}" for c in FIGURES for name in ("before", "after")]).fillna(False, subset=["in_before", "in_after"])
    profit = (F.col("revenue_after") - F.col("cost_after")) - (F.col("revenue_before") - F.col("cost_before"))
    return both.withColumn("profit_change", F.round(profit, 2))


def sync_restatement(summary_before: DataFrame, summary_after: DataFrame, game_configs: DataFrame, overrides: DataFrame) -> DataFrame:
    """The day, publisher and offer figures that differ between two daily summaries."""
    sides = [reported_figures(enriched_summary(s, game_configs, overrides), PAIR_DAY) for s in (summary_before, summary_after)]
    both = compared_figures(*sides, PAIR_DAY)
    differs = " or ".join(f"{c}_before <> {c}_after" for c in FIGURES)
    return both.where(differs).select(*PAIR_DAY, *[f"{c}_{name}" for c in FIGURES for name in ("before", "after")], "profit_change")


def config_change_impact(summary: DataFrame, configs_before: DataFrame, configs_after: DataFrame, overrides: DataFrame) -> DataFrame:
    """Every offer's revenue and cost over one daily summary, priced with two versions of the configs."""
    sides = [reported_figures(enriched_summary(summary, configs, overrides), ["offerName"]) for configs in (configs_before, configs_after)]
    both = compared_figures(*sides, ["offerName"])
    outcome = (
        F.when(~F.col("in_after"), "dropped")
        .when(~F.col("in_before"), "added")
        .when((F.col("revenue_before") != F.col("revenue_after")) | (F.col("cost_before") != F.col("cost_after")), "repriced")
        .otherwise("same")
    )
    return both.select(
        "offerName", outcome.alias("outcome"), "revenue_before", "revenue_after", "cost_before", "cost_after", "profit_change"
    )
