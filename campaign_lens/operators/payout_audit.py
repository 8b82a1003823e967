"""What publishers were paid per goal, against the payouts agreed in their live reward structures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_lens.functions.money import money, money_out
from campaign_lens.functions.text import normalise_offer_id
from campaign_lens.functions.timefmt import ist_day
from campaign_lens.operators.pricing import dimension_join
from campaign_lens.operators.summary import current_rows

PAIR = ("publisher_id", "offer_id")


def live_terms(structures: DataFrame) -> DataFrame:
    """Per pair the live structure with the highest version, with the day from which it holds (null: always)."""
    newest = Window.partitionBy(*PAIR).orderBy(F.col("version").desc(), F.col("id").desc())
    live = structures.where("status = 'live'").withColumn("_rn", F.row_number().over(newest)).where("_rn = 1")
    return live.select(*PAIR, "version", "reward_steps", ist_day("live_at").alias("from_day"))


def structure_payout_audit(postbacks: DataFrame, structures: DataFrame) -> DataFrame:
    """Per pair with a live structure and goal: agreed payout, valid events since it went live, and what they were paid.

    Goals of the structure without events, and goals that were paid but never agreed, are listed too.
    """
    terms = live_terms(structures)
    valid = current_rows(postbacks).where("valid").select(
        "date", F.col("partner").alias("publisher_id"), normalise_offer_id("offer").alias("offer_id"),
        F.coalesce("goal", F.lit("")).alias("goal"), money("payout").alias("payout"),
    )
    due = dimension_join(valid, terms.select(*PAIR, "from_day"), on=list(PAIR), how="inner")
    paid = due.where("from_day is null or date >= from_day").groupBy(*PAIR, "goal").agg(
        F.count("*").alias("events"), F.sum("payout").alias("paid")
    )
    steps = terms.select(*PAIR, F.posexplode("reward_steps").alias("place", "step"))
    agreed = steps.groupBy(*PAIR, F.coalesce("step.goal", F.lit("")).alias("goal")).agg(
        F.min_by(F.coalesce("step.payout", F.lit(0.0)), "place").alias("agreed_payout")
    )
    both = agreed.join(paid, on=[*PAIR, "goal"], how="full_outer").join(terms.select(*PAIR, "version"), on=list(PAIR))
    both = both.withColumn("events", F.coalesce("events", F.lit(0)).cast("bigint"))
    expected = F.round(F.col("events").cast("decimal(18,0)") * F.col("agreed_payout").cast("decimal(20,6)"), 2)
    total = F.round(F.coalesce("paid", F.lit(0)), 2)
    return both.select(
        *PAIR, "goal", "version", "agreed_payout", "events",
        money_out(total).alias("paid"), expected.cast("double").alias("expected"), (total - expected).cast("double").alias("difference"),
    )
