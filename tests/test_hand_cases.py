"""Hand-worked cases for thresholds, pricing, overrides, funnels, sheets and merges.

Every table here is made up for the test: a few rows built in place, with the
odd values (null ids, null cids, zero revenue) each rule has to handle.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from campaign_lens.functions.money import pct, round_half_up
from campaign_lens.functions.timefmt import ist_text
from campaign_lens.operators import funnel, health, periods, pricing, reports, structures
from campaign_lens.operators.funnel import duration_text
from campaign_lens.operators.slices import Slice
from campaign_lens.operators.summary import build_daily_summary
from campaign_lens.sources.tables import schema_of

D = date(2024, 1, 20)


def postbacks(spark, rows):
    """Raw rows from dicts; unspecified columns are null."""
    schema = schema_of("postbacks")
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def configs(spark, rows):
    schema = schema_of("game_configs")
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def overrides(spark, rows):
    schema = schema_of("manual_overrides")
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def one_config(spark, bids, name="Game_A", offer_id="1", funnel_steps=None):
    return configs(
        spark,
        [
            {
                "id": "c1",
                "offer_id": offer_id,
                "offer_name": name,
                "campaign_status": "live",
                "payable_goals": [{"name": g, "bid": b} for g, b in bids],
                "expected_funnel": funnel_steps,
                "updated_at": "2024-01-01T00:00:00Z",
            }
        ],
    )


def row(i, goal, cid, day=D, partner="1101", offer="Game_A", seq=None, time=None, payout=1.0):
    return {
        "_id": f"id{i}",
        "goal": goal,
        "cid": cid,
        "partner": partner,
        "offerName": offer,
        "offer": "1",
        "payout": payout,
        "valid": True,
        "date": day,
        "ingest_seq": seq if seq is not None else i,
        "time": time or f"{day.isoformat()}T10:00:00Z",
    }


def test_installs_count_distinct_non_null_cids_and_price_installs(spark):
    pb = postbacks(spark, [row(1, "install", "a"), row(2, "install", "a"), row(3, "install", "b"), row(4, "install", None)])
    s = build_daily_summary(pb).collect()[0]
    assert (s.conversions, s.unique_installs) == (4, 2)
    enriched = pricing.enriched_summary(build_daily_summary(pb), one_config(spark, [("install", 2.0)]), overrides(spark, []))
    assert enriched.collect()[0].revenue == 4.0


def test_installs_with_only_null_cids_price_conversions(spark):
    pb = postbacks(spark, [row(1, "install", None), row(2, "install", None)])
    e = pricing.enriched_summary(build_daily_summary(pb), one_config(spark, [("install", 2.0)]), overrides(spark, []))
    r = e.collect()[0]
    assert (r.unique_installs, r.revenue) == (0, 4.0)


def _override_case(spark, goal_counts, bids, override):
    rows, i = [], 0
    for goal, n in goal_counts:
        for _ in range(n):
            i += 1
            rows.append(row(i, goal, f"u{i}"))
    pb = postbacks(spark, rows)
    ov = overrides(
        spark,
        [{"id": "o1", "date": D, "publisher_id": "1101", "offer_id": "1", "revenue_override": override,
          "created_at": "x", "updated_at": "x"}],
    )
    return pricing.enriched_summary(build_daily_summary(pb), one_config(spark, bids), ov)


def test_override_scales_goal_rows_to_the_total(spark):
    e = _override_case(spark, [("session", 30), ("purchase", 10)], [("session", 1.0), ("purchase", 1.0)], 100.0)
    got = {r.goal: r.revenue for r in e.collect()}
    assert got == {"session": 75.0, "purchase": 25.0}
    only_first = reports.overview_kpis(e, Slice(goals=("session",))).collect()[0]
    assert only_first.revenue == 75.0


def test_override_on_zero_revenue_splits_evenly_without_redistribution(spark):
    e = _override_case(spark, [("a", 1), ("b", 1), ("c", 1)], [("install", 5.0)], 10.0)
    assert sorted(r.revenue for r in e.collect()) == [3.3333, 3.3333, 3.3333]
    assert {r.revenue_source for r in e.collect()} == {"override"}


def test_zero_revenue_with_cost_has_zero_margin_and_negative_alert(spark):
    pb = postbacks(spark, [row(1, "unpriced_goal", "a", payout=5.0)])
    e = pricing.enriched_summary(build_daily_summary(pb), one_config(spark, [("install", 1.0)]), overrides(spark, []))
    rec = reports.operations_recommendations(e, Slice()).collect()[0]
    assert (rec.margin_pct, rec.action) == (0.0, "Optimize")
    alerts = health.margin_drop_alerts(e, Slice(), date(2030, 1, 1)).collect()
    assert [(a.type, a.severity) for a in alerts] == [("negative_margin", "critical")]


def test_pct_change_is_null_on_zero_base_and_divides_by_signed_base(spark):
    df = spark.createDataFrame([(50.0, 0.0), (50.0, -100.0)], "c double, p double")
    got = [r[0] for r in df.select(pct(F.col("c") - F.col("p"), F.col("p"), 1)).collect()]
    assert got == [None, -150.0]


def test_ist_text_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2024-01-01T18:30:00Z",), ("2024-01-01 18:30:00",), ("0000-00-00T00:00:00Z",)], "t string")
        got = [r[0] for r in df.select(ist_text("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["2024-01-02 00:00:00", "2024-01-02 00:00:00", None]


def test_month_week_ranges():
    assert periods.month_week_range(date(2024, 3, 3)) == (date(2024, 3, 1), date(2024, 3, 7))
    assert periods.prev_month_week_range(date(2024, 3, 3)) == (date(2024, 2, 22), date(2024, 2, 29))
    assert periods.month_week_range(date(2024, 1, 30)) == (date(2024, 1, 22), date(2024, 1, 31))


def test_weekly_and_monthly_buckets():
    weeks = periods.weekly_buckets(date(2024, 1, 30))
    assert (weeks[0][0], weeks[-1][1], len(weeks)) == (date(2023, 12, 4), date(2024, 1, 28), 8)
    months = periods.monthly_buckets(date(2024, 1, 30), merge_current=True)
    assert [m[2] for m in months] == ["Jul 2023", "Aug 2023", "Sep 2023", "Oct 2023", "Nov 2023", "Dec 2023"]
    assert months[-1][:2] == (date(2023, 12, 1), date(2024, 1, 30))


def test_revenue_drop_alert_boundary(spark):
    as_of = date(2024, 2, 1)
    for y_rev, expect in ((80.0, []), (79.0, [21.0])):
        pb = postbacks(
            spark,
            [row(1, "g", "a", day=date(2024, 1, 30), payout=0.0), row(2, "g", "b", day=date(2024, 1, 31), payout=0.0)],
        )
        cfg = one_config(spark, [("g", 1.0)])
        ov = overrides(
            spark,
            [
                {"id": "o1", "date": date(2024, 1, 30), "publisher_id": "1101", "offer_id": "1", "revenue_override": 100.0,
                 "created_at": "x", "updated_at": "x"},
                {"id": "o2", "date": date(2024, 1, 31), "publisher_id": "1101", "offer_id": "1", "revenue_override": y_rev,
                 "created_at": "x", "updated_at": "x"},
            ],
        )
        e = pricing.enriched_summary(build_daily_summary(pb), cfg, ov)
        drops = [a.drop_pct for a in health.margin_drop_alerts(e, Slice(), as_of).collect() if a.type == "revenue_drop"]
        assert drops == expect


def test_roas_is_100_when_cost_is_zero(spark):
    pb = postbacks(spark, [row(i, "g", f"u{i}", payout=0.0) for i in range(10)])
    e = pricing.enriched_summary(build_daily_summary(pb), one_config(spark, [("g", 1.0)]), overrides(spark, []))
    r = reports.publisher_roas(e, "Game_A", D).collect()[0]
    assert (r.revenue, r.margin_pct, r.roas) == (10.0, 100.0, 100.0)


def test_cohort_matures_after_range_and_ignores_non_cohort_users(spark):
    after = date(2024, 1, 25)
    steps = [{"goal": "install", "pct": 100.0, "time_val": 0.0, "time_unit": "Minutes", "payout": 1.0},
             {"goal": "purchase", "pct": 40.0, "time_val": 2.0, "time_unit": "Hours", "payout": 3.0}]
    pb = postbacks(
        spark,
        [
            row(1, "install", "a", time="2024-01-20T10:00:00Z"),
            row(2, "install", "b", time="2024-01-20T11:00:00Z"),
            row(3, "purchase", "a", day=after, time="2024-01-25T10:00:00Z"),
            row(4, "purchase", "c", day=after),
        ],
    )
    cfg = one_config(spark, [("install", 1.0)], funnel_steps=steps)
    req = funnel.FunnelRequest(D, D)
    rows = {r.goal: r for r in funnel.cohort_funnel(pb, cfg, req).collect()}
    assert (rows["install"]["count"], rows["purchase"]["count"], rows["purchase"].funnel_pct) == (2, 1, 50.0)
    assert rows["purchase"].expected_time == "2h"
    assert rows["purchase"].total_cost == 3.0


def test_time_to_complete_takes_upper_median_of_non_negative_delays(spark):
    delays = [-5, 1, 2, 3, 10]
    rows = []
    for i, d in enumerate(delays):
        rows.append(row(2 * i, "install", f"u{i}", time="2024-01-20T10:00:00Z"))
        t = datetime(2024, 1, 20, 10, 0, 0).timestamp() + d
        rows.append(row(2 * i + 1, "level", f"u{i}", time=datetime.utcfromtimestamp(t).strftime("%Y-%m-%dT%H:%M:%SZ")))
    pb = postbacks(spark, rows)
    _, timed = funnel.cohort_funnel(pb, one_config(spark, [("install", 1.0)]), funnel.FunnelRequest(D, D), with_timings=True)
    level = [r for r in timed.collect() if r.goal == "level"][0]
    assert (level.median_seconds, level.time_to_complete, level.users) == (3, "3s", 4)


def test_duration_text(spark):
    df = spark.createDataFrame([(59,), (60,), (3600,), (90000,)], "s bigint")
    assert [r[0] for r in df.select(duration_text(F.col("s"))).collect()] == ["59s", "1m 0s", "1h 0m", "1d 1h"]


def _uploads(spark, rows):
    schema = schema_of("sheet_uploads")
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def test_lifecycle_promotion_pauses_the_old_live_and_refuses_to_delete_live(spark):
    schema = schema_of("publisher_structures")

    def s(i, v, status):
        r = {"id": i, "publisher_id": "1101", "offer_id": "1", "version": v, "status": status, "reward_steps": [],
             "created_at": "x"}
        return tuple(r.get(f.name) for f in schema.fields)

    st = spark.createDataFrame([s("v1", 1, "live"), s("v2", 2, "pending")], schema)
    cmds = spark.createDataFrame(
        [(1, "v2", " Make_Live", datetime(2024, 1, 1, 1), "t"), (2, "v2", "delete", datetime(2024, 1, 1, 2), "t"),
         (2, "v2", "delete", datetime(2024, 1, 1, 2), "t"), (3, "ghost", "pause", datetime(2024, 1, 1, 3), "t")],
        schema_of("structure_commands"),
    )
    final, rejected = structures.structure_lifecycle(st, cmds)
    assert {r.id: (r.status, r.live_changes) for r in final.collect()} == {"v1": ("paused", 0), "v2": ("live", 1)}
    assert sorted((r.command_id, r.reason) for r in rejected.collect()) == [(2, "live"), (3, "not_found")]


def _pages(spark, day, objects_json, page_id=10):
    body = '{"total": 9, "payload": [' + ",".join(objects_json) + "]}"
    return spark.createDataFrame(
        [(page_id, 1, day, 0, 500, 9, datetime(2024, 1, 21), body)], schema_of("postback_pages")
    )


def test_round_half_up_matches_the_reference_sql_engine(spark):
    import duckdb

    from campaign_lens.functions import sqltext

    values = [2.675, 1.005, -2.5, 0.125, 1234.565, 0.0049999, 99.995]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_up(F.col("x"), 2)).collect()]
    sql = f"SELECT {sqltext.round_half_up('x', 2)} FROM (SELECT unnest(?::DOUBLE[]) AS x)"
    want = [r[0] for r in duckdb.execute(sql, [values]).fetchall()]
    assert got == want


@pytest.mark.parametrize("grain,keep", [("week", 4)])
def test_trim_keeps_last_periods_when_all_idle(spark, grain, keep):
    from datetime import timedelta

    rows = [(date(2024, 1, 1) + timedelta(days=7 * i), f"W{i}", 0.0, 0.0, 0.0) for i in range(8)]
    df = spark.createDataFrame(rows, "week_start date, label string, revenue double, cost double, profit double")
    out = periods.trim_idle_periods(df, "week_start", keep)
    assert [r.label for r in out.collect()] == ["W4", "W5", "W6", "W7"]


def test_upsert_rejects_negative_amounts_and_later_rows_win(spark):
    from campaign_lens.operators import overrides as ledger

    # Made-up ledger and sheet: one existing key, a repeated key and a negative amount.
    ts = datetime(2024, 1, 3, 0, 0, 0)
    existing = overrides(
        spark,
        [{"id": "o1", "date": date(2024, 1, 2), "publisher_id": "1101", "offer_id": "1", "revenue_override": 5.0,
          "cost_override": 1.0, "created_at": "c", "updated_at": "u"}],
    )
    up = _uploads(
        spark,
        [{"upload_id": 7, "kind": "overrides", "file_name": "o.csv", "uploaded_at": ts, "uploaded_by": "t",
          "content": "Date,Publisher ID,Offer ID,Revenue Override,Cost Override\n"
                     "2024-01-02,1101,1,10,2\n2024-01-02,1101,1,11,\n2024-01-05,1102,2,-3,1\n"}],
    )
    result, table, rejected = ledger.upsert_overrides(existing, up)
    got = {(r.date, r.publisher_id): (r.revenue_override, r.cost_override, r.existed, r.updated) for r in result.collect()}
    assert got == {(date(2024, 1, 2), "1101"): (11.0, None, True, True)}
    assert table.collect()[0].id == "o1"
    assert [(r.line, r.reason) for r in rejected.collect()] == [(4, "negative_amount")]
