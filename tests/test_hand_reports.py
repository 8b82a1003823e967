"""Health, profile and period rules on one small hand-worked table.  All rows are made up for the test."""

from __future__ import annotations

from datetime import date

import pytest

from campaign_lens.operators import health, periods
from campaign_lens.operators.slices import Slice

TODAY = date(2024, 1, 20)
WEEK = Slice.last_days(TODAY, 7)


@pytest.fixture(scope="module")
def enriched(spark):
    rows = [  # day of January, partner, offer, revenue, cost, installs, conversions, valid ones
        (18, "p1", "Loss", 200.0, 300.0, 20, 20, 20), (19, "p1", "Loss", 100.0, 100.0, 5, 20, 10),
        (17, "p1", "Critical", 150.0, 147.0, 0, 1, 1), (17, "p1", "Small", 50.0, 100.0, 0, 1, 1),
        (17, "p2", "Thin", 200.0, 180.0, 0, 1, 1), (18, "p2", "Star", 1000.0, 100.0, 0, 1, 1), (19, "p2", "Star", 3000.0, 100.0, 0, 1, 1),
        (17, "p3", "Good", 600.0, 300.0, 0, 1, 1), (10, "p2", "Thin", 100.0, 50.0, 0, 1, 1), (10, "p4", "Old", 70.0, 0.0, 0, 1, 1),
    ]
    return spark.createDataFrame(
        [(date(2024, 1, day), *row, "config") for day, *row in rows],
        "date date, partner string, offerName string, revenue double, cost double, unique_installs bigint, conversions bigint, "
        "valid_conversions bigint, revenue_source string",
    )


def tuples(df):
    return [tuple(row) for row in df.collect()]


def test_revenue_at_risk(enriched):
    assert tuples(health.revenue_at_risk(enriched, WEEK, TODAY)) == [
        ("Loss", 300.0, -100.0, -33.33, 25, ["negative_margin", "revenue_drop"], 50.0, "critical"),
        ("Critical", 150.0, 3.0, 2.0, 0, ["critical_margin"], None, "critical"),
        ("Thin", 200.0, 20.0, 10.0, 0, ["low_margin"], None, "warning"),
    ]


def test_scale_opportunities_and_valid_rate_drops(enriched):
    assert tuples(health.scale_opportunities(enriched, WEEK, TODAY)) == [
        (1, "Star", 4000.0, 3800.0, 95.0, 0, "high"), (2, "Good", 600.0, 300.0, 50.0, 0, "medium"),
    ]
    assert tuples(health.valid_rate_drops(enriched, WEEK, TODAY)) == [(1, "Loss", 100.0, 50.0, 50.0, 20)]


def test_entity_health(enriched):
    found = {(r.entity_type, r.name): (r["rank"], r.margin_pct, r.active_offers, r.status) for r in health.entity_health(enriched, WEEK).collect()}
    assert {name: v for (kind, name), v in found.items() if kind == "publisher"} == {
        "p2": (1, 90.95, 2, "healthy"), "p3": (2, 50.0, 1, "healthy"), "p1": (3, -29.4, 3, "at_risk"),
    }
    assert found["offer", "Thin"] == (4, 10.0, None, "watchlist")


def test_anomaly_groups(enriched):
    assert sorted(tuples(health.anomaly_groups(enriched, WEEK, TODAY))) == [
        ("install_drop", 1, "Loss", 75.0, 20.0, 1),
        ("margin_collapse", 1, "Loss", -33.3, 300.0, 2), ("margin_collapse", 2, "Critical", 2.0, 150.0, 2),
        ("revenue_drop", 1, "Loss", 50.0, 200.0, 1),
        ("revenue_spike", 1, "Star", 200.0, 3000.0, 1),
    ]


def test_priority_list_names_each_entity_once(enriched):
    assert sorted(tuples(health.priority_list(enriched, WEEK, TODAY))) == [
        (1, "critical", "publisher_risk", "publisher", "p1", 500.0, -29.4),
        (2, "critical", "margin_risk", "offer", "Loss", 300.0, -33.33),
        (3, "critical", "margin_risk", "offer", "Critical", 150.0, 2.0),
        (4, "success", "scale_opportunity", "offer", "Star", 4000.0, 95.0),
        (5, "success", "scale_opportunity", "offer", "Good", 600.0, 50.0),
    ]


def test_health_digest_tallies(enriched):
    assert {(r.section, r.item): r.value for r in health.health_digest_tallies(enriched, WEEK, TODAY).collect()} == {
        ("risk", "critical"): 2, ("risk", "warning"): 1, ("risk", "exposed_revenue"): 650,
        ("scale", "high"): 1, ("scale", "medium"): 1, ("scale", "mean_margin"): 72.5,
        ("publisher_health", "healthy"): 2, ("publisher_health", "watchlist"): 0, ("publisher_health", "at_risk"): 1,
        ("offer_health", "healthy"): 2, ("offer_health", "watchlist"): 2, ("offer_health", "at_risk"): 2,
        ("valid_rate_drops", "severe"): 0, ("valid_rate_drops", "moderate"): 1, ("valid_rate_drops", "minor"): 0,
    }


def test_drivers_and_what_follows_from_them(enriched):
    drivers = periods.drivers_report(enriched, WEEK, TODAY)
    found = {(r.dimension, r.name): tuple(r)[2:] for r in drivers.collect()}
    assert found["partner", "p2"] == (4200.0, 100.0, 4100.0, 3820.0, 50.0, 3770.0, 91.0, 50.0, 41.0)
    assert found["offer", "Old"] == (0.0, 70.0, -70.0, 0.0, 70.0, -70.0, 0.0, 100.0, -100.0)
    split = {r.dimension: tuple(r)[1:] for r in periods.new_vs_existing(drivers).collect()}
    assert split["partner"] == (1100.0, 4200.0, 5300.0, 20.8, 79.2, ["p1", "p3"])
    lists = {}
    for r in periods.gainers_decliners(drivers).orderBy("rank").collect():
        lists.setdefault((r.kind, "" if r.kind == "merged" else r.dimension), []).append(r.name)
    assert lists == {
        ("gainer", "partner"): ["p2", "p3", "p1"], ("decliner", "partner"): ["p4"],
        ("gainer", "offer"): ["Star", "Good", "Loss", "Critical", "Thin"], ("decliner", "offer"): ["Old"],
        ("merged", ""): ["p2", "Star", "Good", "p3", "p1", "Loss"],
    }


def test_periods_are_compared_with_those_before(enriched):
    found = {(r.period, r.metric): tuple(r)[2:] for r in periods.period_comparisons(enriched, WEEK, TODAY).collect()}
    assert len(found) == 15
    assert found["day", "revenue"] == (0.0, 3100.0, -3100.0, -100.0)
    assert found["week", "revenue"] == (5300.0, 170.0, 5130.0, 3017.6)
    assert found["week", "profit"] == (3973.0, 120.0, 3853.0, 3210.8)
    assert found["week", "installs"] == (25.0, 0.0, 25.0, None)
    assert found["month", "conversions"] == (48.0, 0.0, 48.0, None)


def test_weekly_report_ends_with_the_last_whole_week(enriched):
    weeks = tuples(periods.weekly_report(enriched, WEEK, date(2024, 1, 22)))
    assert len(weeks) == 8 and weeks[0][:3] == (date(2023, 11, 27), "W48", 0.0)
    assert weeks[-2] == (date(2024, 1, 8), "W2", 170.0, 50.0, 120.0, 70.59, 2, 0, None, None)
    assert weeks[-1] == (date(2024, 1, 15), "W3", 5300.0, 1327.0, 3973.0, 74.96, 46, 25, 3017.6, 3210.8)


def test_monthly_report_ends_with_the_month_to_date(enriched):
    months = tuples(periods.monthly_report(enriched, WEEK, TODAY))
    assert len(months) == 6 and months[0][:3] == (date(2023, 8, 1), date(2023, 8, 31), "Aug 2023")
    money = (5470.0, 1377.0, 4093.0, 74.83, 48, 25, None, None)
    assert months[-1] == (date(2024, 1, 1), TODAY, "Jan 2024", *money)
    merged = tuples(periods.monthly_report(enriched, WEEK, TODAY, merge_current=True))
    assert merged[-1] == (date(2023, 12, 1), TODAY, "Dec 2023", *money)
