"""Pricing the daily summary: configs, eligibility, bids and manual overrides.

Revenue is never taken from the events.  It is the count of a summary row
times the configured bid of its goal, gated on the offer being eligible, and
then scaled by manual overrides per (day, publisher, offer).

Config tables are dimensions: they are joined through :func:`dimension_join`,
which broadcasts only when the optimiser's size estimate is under a limit and
falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaign_lens.functions.money import MONEY, round_half_up

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_size(df: DataFrame) -> int | None:
    """The optimiser's size estimate of a plan in bytes, or None if unavailable."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def dimension_join(
    fact: DataFrame,
    dim: DataFrame,
    on,
    how: str = "left",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join a dimension, broadcasting it only when its estimated size is under ``limit_bytes``."""
    size = estimated_size(dim)
    side = F.broadcast(dim) if size is not None and size <= limit_bytes else dim
    return fact.join(side, on=on, how=how)


def is_configured(status: Column) -> Column:
    """Configured unless the status is exactly 'pending' (null, paused, ended all pass)."""
    return ~status.eqNullSafe(F.lit("pending"))


def has_positive_bid(goals: Column) -> Column:
    return F.coalesce(F.exists(goals, lambda g: g["bid"] > 0), F.lit(False))


def eligible_offers(game_configs: DataFrame) -> DataFrame:
    """One row per config: configured, revenue-eligible, and the number of priced goals."""
    configured = is_configured(F.col("campaign_status"))
    priced = F.filter("payable_goals", lambda g: (g["bid"] > 0) & g["name"].isNotNull())
    return game_configs.select(
        "offer_id",
        "offer_name",
        "campaign_status",
        configured.alias("configured"),
        (configured & has_positive_bid(F.col("payable_goals"))).alias("eligible"),
        F.coalesce(F.size(F.array_distinct(F.transform(priced, lambda g: g["name"]))), F.lit(0))
        .cast("int")
        .alias("priced_goals"),
    )


def chosen_configs(game_configs: DataFrame) -> DataFrame:
    """Per trimmed name, the configured config that reports use.

    Among several configs with one name: latest ``updated_at``, then the later edit (largest
    ``change_id``, where the table has one), then largest id.
    Output: ``name_key, offer_id, config_id, payable_goals, expected_funnel``.
    """
    latest = [F.col(c).desc_nulls_last() for c in ("updated_at", "change_id", "id") if c in game_configs.columns]
    w = Window.partitionBy("name_key").orderBy(*latest)
    return (
        game_configs.where(is_configured(F.col("campaign_status")))
        .withColumn("name_key", F.trim("offer_name"))
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select(
            "name_key",
            "offer_id",
            F.col("id").alias("config_id"),
            "payable_goals",
            "expected_funnel",
        )
    )


def eligible_offer_ids(game_configs: DataFrame) -> DataFrame:
    """Distinct offer ids of configured configs with some positive bid."""
    return (
        game_configs.where(is_configured(F.col("campaign_status")) & has_positive_bid(F.col("payable_goals")))
        .select("offer_id")
        .distinct()
    )


def offer_name_map(game_configs: DataFrame) -> DataFrame:
    """``offerName -> offer_id`` as used by pricing (names matched exactly)."""
    return chosen_configs(game_configs).select(F.col("name_key").alias("offerName"), "offer_id")


def goal_bids(game_configs: DataFrame) -> DataFrame:
    """``(offerName, goal) -> bid``: the last positive entry of the chosen config's list."""
    steps = chosen_configs(game_configs).select(
        F.col("name_key").alias("offerName"), F.posexplode("payable_goals").alias("pos", "g")
    )
    priced = steps.where((F.col("g.bid") > 0) & F.col("g.name").isNotNull())
    return priced.groupBy("offerName", F.col("g.name").alias("goal")).agg(
        F.max_by(F.col("g.bid"), F.col("pos")).alias("bid")
    )


def current_overrides(manual_overrides: DataFrame) -> DataFrame:
    """One override per (date, publisher, offer): the latest updated one."""
    w = Window.partitionBy("date", "publisher_id", "offer_id").orderBy(
        F.col("updated_at").desc_nulls_last(), F.col("id").desc()
    )
    return (
        manual_overrides.withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select(
            "date",
            F.col("publisher_id").alias("partner"),
            "offer_id",
            F.col("revenue_override").alias("_rev_override"),
            F.col("cost_override").alias("_cost_override"),
        )
    )


def _split_override(override: Column, own: Column, total: Column, rows: Column) -> Column:
    """Share of an override for one row: proportional to ``own``, or even when total is 0."""
    o = override.cast("double")
    share = F.when(total != 0, o * own.cast("double") / total.cast("double")).otherwise(o / rows.cast("double"))
    return round_half_up(share, 4)


def enriched_summary(summary: DataFrame, game_configs: DataFrame, manual_overrides: DataFrame, *more: str) -> DataFrame:
    """Priced, eligibility-gated and override-adjusted daily summary (no date filter).

    Columns: date, partner, offerName, goal, offer_id, conversions,
    valid_conversions, unique_installs, config_revenue, revenue, cost,
    revenue_source, and the columns of the summary named in ``more``.  Filter the result, never the input: a goal filter below
    the override split would hand one goal the whole override.
    """
    names = offer_name_map(game_configs)
    priced = dimension_join(summary, names, on="offerName", how="left").withColumn(
        "offer_id", F.coalesce(F.col("offer_id"), F.lit(""))
    )
    priced = dimension_join(priced, eligible_offer_ids(game_configs), on="offer_id", how="left_semi")
    priced = dimension_join(priced, goal_bids(game_configs), on=["offerName", "goal"], how="left")
    n = F.when(F.col("unique_installs") > 0, F.col("unique_installs")).otherwise(F.col("conversions"))
    bid = F.coalesce(F.col("bid"), F.lit(0.0)).try_cast("decimal(24,6)")
    config_revenue = F.round(n.cast("decimal(20,0)") * F.coalesce(bid, F.lit(0).cast("decimal(24,6)")), 4)
    priced = priced.withColumn("_cr", config_revenue.cast(MONEY))

    joined = dimension_join(priced, current_overrides(manual_overrides), on=["date", "partner", "offer_id"])
    w = Window.partitionBy("date", "partner", "offer_id")
    total_rev = F.sum("_cr").over(w)
    total_cost = F.sum("payout").over(w)
    rows = F.count(F.lit(1)).over(w)
    has_rev = F.col("_rev_override").isNotNull()
    has_cost = F.col("_cost_override").isNotNull()
    revenue = F.when(has_rev, _split_override(F.col("_rev_override"), F.col("_cr"), total_rev, rows)).otherwise(
        F.col("_cr").cast("double")
    )
    cost = F.when(has_cost, _split_override(F.col("_cost_override"), F.col("payout"), total_cost, rows)).otherwise(
        F.col("payout").cast("double")
    )
    return joined.select(
        "date",
        "partner",
        "offerName",
        "goal",
        "offer_id",
        "conversions",
        "valid_conversions",
        "unique_installs",
        F.col("_cr").cast("double").alias("config_revenue"),
        revenue.alias("revenue"),
        cost.alias("cost"),
        F.when(has_rev, F.lit("override")).otherwise(F.lit("config")).alias("revenue_source"),
        *more,
    )


def name_to_offer_id(summary: DataFrame, game_configs: DataFrame) -> DataFrame:
    """Every distinct summary offer name with its configured offer id, or '' when none."""
    names = summary.select("offerName").distinct()
    return dimension_join(names, offer_name_map(game_configs), on="offerName", how="left").select(
        "offerName", F.coalesce(F.col("offer_id"), F.lit("")).alias("offer_id")
    )


# Reference SQL (DuckDB): the enriched summary as a chain of CTEs ending in
# ``enriched``; it follows DAILY_SUMMARY_CTE.
ENRICHED_CTES = """chosen_configs AS (
  SELECT * FROM (
    SELECT *, trim(offer_name) AS name_key,
           row_number() OVER (PARTITION BY trim(offer_name) ORDER BY updated_at DESC NULLS LAST, id DESC) AS _rn
    FROM game_configs WHERE campaign_status IS DISTINCT FROM 'pending'
  ) WHERE _rn = 1
),
eligible_ids AS (
  SELECT DISTINCT offer_id FROM game_configs
  WHERE campaign_status IS DISTINCT FROM 'pending'
    AND coalesce(len([g FOR g IN payable_goals IF g.bid > 0]) > 0, false)
),
goal_bids AS (
  SELECT name_key AS offerName, g.name AS goal, arg_max(g.bid, pos) AS bid FROM (
    SELECT name_key, unnest(payable_goals) AS g, generate_subscripts(payable_goals, 1) AS pos FROM chosen_configs
  ) WHERE g.bid > 0 AND g.name IS NOT NULL
  GROUP BY 1, 2
),
priced AS (
  SELECT s.*, coalesce(c.offer_id, '') AS offer_id,
         CAST(round(CAST(CASE WHEN s.unique_installs > 0 THEN s.unique_installs ELSE s.conversions END AS DECIMAL(20,0))
                    * coalesce(TRY_CAST(b.bid AS DECIMAL(18,6)), 0), 4) AS DECIMAL(18,4)) AS cr
  FROM daily_summary s
  LEFT JOIN chosen_configs c ON c.name_key = s.offerName
  LEFT JOIN goal_bids b ON b.offerName = s.offerName AND b.goal = s.goal
  WHERE coalesce(c.offer_id, '') IN (SELECT offer_id FROM eligible_ids)
),
current_overrides AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, publisher_id, offer_id ORDER BY updated_at DESC NULLS LAST, id DESC) AS _rn
    FROM manual_overrides
  ) WHERE _rn = 1
),
override_split AS (
  SELECT p.*, o.revenue_override AS ro, o.cost_override AS co,
         CAST(sum(p.cr) OVER w AS DOUBLE) AS tot_rev,
         CAST(sum(p.payout) OVER w AS DOUBLE) AS tot_cost,
         count(*) OVER w AS n_rows
  FROM priced p
  LEFT JOIN current_overrides o ON o.date = p.date AND o.publisher_id = p.partner AND o.offer_id = p.offer_id
  WINDOW w AS (PARTITION BY p.date, p.partner, p.offer_id)
),
enriched AS (
  SELECT date, partner, offerName, goal, offer_id, conversions, valid_conversions, unique_installs,
         CAST(cr AS DOUBLE) AS config_revenue,
         CASE WHEN ro IS NULL THEN CAST(cr AS DOUBLE)
              WHEN tot_rev <> 0 THEN (floor((CAST(ro AS DOUBLE) * CAST(cr AS DOUBLE) / tot_rev) * 10000.0 + 0.5) / 10000.0)
              ELSE (floor((CAST(ro AS DOUBLE) / CAST(n_rows AS DOUBLE)) * 10000.0 + 0.5) / 10000.0) END AS revenue,
         CASE WHEN co IS NULL THEN CAST(payout AS DOUBLE)
              WHEN tot_cost <> 0 THEN (floor((CAST(co AS DOUBLE) * CAST(payout AS DOUBLE) / tot_cost) * 10000.0 + 0.5) / 10000.0)
              ELSE (floor((CAST(co AS DOUBLE) / CAST(n_rows AS DOUBLE)) * 10000.0 + 0.5) / 10000.0) END AS cost,
         CASE WHEN ro IS NULL THEN 'config' ELSE 'override' END AS revenue_source
  FROM override_split
)"""


def _enriched_sql() -> str:
    from campaign_lens.operators.summary import CURRENT_ROWS_CTE, DAILY_SUMMARY_CTE

    return f"{CURRENT_ROWS_CTE},\n{DAILY_SUMMARY_CTE},\n{ENRICHED_CTES}"


ENRICHED_SUMMARY_WITH = _enriched_sql()
ENRICHED_SUMMARY_SQL = f"WITH {ENRICHED_SUMMARY_WITH}\nSELECT * FROM enriched"

ELIGIBLE_OFFERS_SQL = """SELECT offer_id, offer_name, campaign_status,
       campaign_status IS DISTINCT FROM 'pending' AS configured,
       (campaign_status IS DISTINCT FROM 'pending')
         AND coalesce(len([g FOR g IN payable_goals IF g.bid > 0]) > 0, false) AS eligible,
       CAST(coalesce(len(list_distinct([g.name FOR g IN payable_goals IF g.bid > 0 AND g.name IS NOT NULL])), 0) AS INTEGER) AS priced_goals
FROM game_configs"""

OFFER_NAME_TO_ID_SQL = f"""WITH {ENRICHED_SUMMARY_WITH}
SELECT n.offerName, coalesce(c.offer_id, '') AS offer_id
FROM (SELECT DISTINCT offerName FROM daily_summary) n
LEFT JOIN chosen_configs c ON c.name_key = n.offerName"""
