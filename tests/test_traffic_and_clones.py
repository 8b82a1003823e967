"""Rejected and unpaid traffic, margin forecasts, structure copies and pair reports.  All rows are made up for the test."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from campaign_lens.operators import reports
from campaign_lens.operators.funnel import upper_medians
from campaign_lens.operators.slices import Slice
from campaign_lens.operators.structures import clone_structures
from campaign_lens.operators.traffic import rejection_reasons, unpaid_traffic
from campaign_lens.sources.tables import schema_of

DAY = date(2024, 1, 10)


def rows_of(spark, table, rows):
    schema = schema_of(table)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def events(spark, *rows):
    base = {"date": DAY, "partner": "p", "offer": "7.0", "offerName": "Game", "payout": 1.005}
    return rows_of(spark, "postbacks", [base | {"_id": str(i), "ingest_seq": i} | row for i, row in enumerate(rows)])


def test_each_reason_counts_once_a_row(spark):
    rows = events(
        spark,
        {"valid": True, "errors": ["late"]}, {"errors": [" late", "late", "geo", " ", None]}, {"valid": False, "errors": ["Late"]},
        {"valid": False, "errors": []}, {"errors": None, "payout": float("nan")}, {"partner": None, "errors": ["geo"], "date": date(2024, 1, 9)},
    )
    found = {tuple(r) for r in rejection_reasons(rows).collect()}
    assert found == {
        ("p", "Game", "late", 1, 1.01, 20.0), ("p", "Game", "geo", 1, 1.01, 20.0), ("p", "Game", "Late", 1, 1.01, 20.0),
        ("p", "Game", "none given", 2, 1.01, 40.0), ("Unknown", "Game", "geo", 1, 1.01, 100.0),
    }
    assert {r.partner for r in rejection_reasons(rows, DAY).collect()} == {"p"}


def test_unpaid_traffic_names_the_first_fault(spark):
    def config(i, name, status=None, bids=(("buy", 2.0),), at="1"):
        return {"id": i, "offer_id": i, "offer_name": name, "campaign_status": status, "payable_goals": list(bids), "updated_at": at}

    configs = rows_of(spark, "game_configs", [
        config("1", "Paid "), config("2", "Waiting", "pending"), config("3", "Free", bids=[("buy", 0.0)]), config("4", "Other name"),
        config("5", "Paid", "pending", at="2"), config("6", "Typo", bids=[("Buy ", 1.0), (" BUY", 3.0), ("x", 9.0)]),
    ])
    rows = events(
        spark,
        {"offer": "1", "offerName": "Paid", "goal": "buy"}, {"offer": "2", "offerName": "Waiting", "goal": "buy"}, {"offer": "3", "offerName": "Free", "goal": "buy"},
        {"offer": "4.0", "offerName": "Old name", "goal": "buy"}, {"offer": None, "offerName": "Nowhere", "goal": None},
        {"offer": "6", "offerName": "Typo", "goal": "buy"}, {"offer": "6", "offerName": "Typo", "goal": "buy", "partner": "q"}, {"offer": "6", "offerName": "Typo", "goal": "other"},
    )
    assert {tuple(r) for r in unpaid_traffic(rows, configs).collect()} == {
        ("2", "Waiting", "buy", "Waiting", "pending", 1, 1.01, 2.0),
        ("3", "Free", "buy", "Free", "no_bid", 1, 1.01, 0.0),
        ("4", "Old name", "buy", "Other name", "name_mismatch", 1, 1.01, 2.0),
        ("", "Nowhere", "Unknown", None, "no_config", 1, 1.01, 0.0),
        ("6", "Typo", "buy", "Typo", "unpriced_goal", 2, 2.01, 6.0),
        ("6", "Typo", "other", "Typo", "unpriced_goal", 1, 1.01, 0.0),
    }


def test_copies_continue_the_versions_of_their_pair(spark):
    source = {"id": "s", "publisher_id": "p", "offer_id": "o", "offer_name": "Game", "version": 3, "status": "live", "live_at": "then",
              "reward_steps": [("“x”", "g", 1.0, 2.0, 3.0)], "iap_events": ["b", "a"], "tracking_link": "t"}
    requests = [(1, " s ", " p ", "o", None, 5), (2, "s", "p", "o", " New ", 4), (3, "s", "q", "o", " ", 5), (4, "x", "p", "o", None, 5), (5, "s", " ", "o", None, 5), (6, "s", "p", None, None, 5)]
    clones = rows_of(spark, "structure_clones", [
        {"clone_id": i, "source_id": s, "target_publisher_id": p, "target_offer_id": o, "target_offer_name": n, "requested_by": "me",
         "requested_at": datetime(2024, 1, 1, 0, m, tzinfo=timezone.utc)} for i, s, p, o, n, m in requests
    ])
    copies, rejected = clone_structures(rows_of(spark, "publisher_structures", [source]), clones)
    found = {r.clone_id: r for r in copies.collect()}
    assert {i: (r.publisher_id, r.version, r.offer_name) for i, r in found.items()} == {1: ("p", 5, "Game"), 2: ("p", 4, "New"), 3: ("q", 1, "Game")}
    copy = found[1]
    assert (copy.status, copy.live_at, copy.created_by, copy.tracking_link, copy.iap_events, copy.reward_steps[0].description) == ("pending", None, "me", "t", ["b", "a"], "“x”")
    assert {r.clone_id: r.reason for r in rejected.collect()} == {4: "unknown_source", 5: "missing_publisher_id", 6: "missing_offer_id"}


def test_pair_reports_and_medians(spark):
    enriched = spark.createDataFrame(
        [(DAY, "p", "Game", 10.0, 4.0, 2), (DAY, "p", "Game", 0.005, 0.0, 1), (DAY, "q", "Game", 0.0, 1.0, 0), (date(2023, 1, 1), "p", "Game", 9.0, 9.0, 9)],
        "date date, partner string, offerName string, revenue double, cost double, unique_installs bigint",
    )
    assert {tuple(r) for r in reports.pair_daily_trend(enriched, Slice.last_days(DAY, 7)).collect()} == {
        ("p", "Game", DAY, 10.01, 4.0, 6.01, 60.02, 3), ("q", "Game", DAY, 0.0, 1.0, -1.0, 0.0, 0),
    }
    assert {tuple(r) for r in reports.publisher_roas_all_offers(enriched, DAY).collect()} == {("Game", "p", 10.01, 4.0, 3, 60.0, 250.1), ("Game", "q", 0.0, 1.0, 0, 0.0, 0.0)}
    assert [r.partner for r in reports.publisher_roas(enriched, "Game", DAY).collect()] == ["p", "q"]
    values = [("a", v) for v in (5, 1, 9, 9)] + [("b", 3)] + [("c", v) for v in (2, 4)]
    medians = upper_medians(spark.createDataFrame(values, "k string, v bigint"), ["k"], "v")
    assert {tuple(r) for r in medians.collect()} == {("a", 9, 4), ("b", 3, 1), ("c", 4, 2)}
