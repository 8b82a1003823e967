"""Offers seen in traffic, gaps in their configs, labels, and reward structures by version.  All rows are made up for the test."""

from __future__ import annotations

from datetime import date

import pytest

from campaign_lens.operators import structures
from campaign_lens.sources.tables import schema_of


def rows_of(spark, table, *rows):
    schema = schema_of(table)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


@pytest.fixture(scope="module")
def traffic(spark):
    rows = [  # day of January, place in the day, offer, name, partner
        (2, 1, "7.0", "Later Name", "b"), (1, 9, "7", " Big_Game  CPE ", "a "), (1, 10, "7", "Later Name", "a"),
        (1, 2, " x1 ", "Plain", "a"), (1, 1, " ", "Nameless", "a"), (1, 3, "8", None, "a"), (1, 4, "9", "No partner", None),
    ]
    names = ("ingest_seq", "offer", "offerName", "partner")
    return rows_of(spark, "postbacks", *[{"_id": str(i), "date": date(2024, 1, day)} | dict(zip(names, row)) for i, (day, *row) in enumerate(rows)])


@pytest.fixture(scope="module")
def versions(spark):
    def step(goal, payout):
        return {"goal": goal, "description": None, "expected_percent": None, "time_minutes": 5.0, "payout": payout}

    rows = [
        ("p", "1", 1, "paused", [step("a", 1.0), step("b", 2.0), step("c", None)]),
        ("p", "1", 3, "live", [step("a", 1.0), step("b", 2.5), step("d", 4.0), step("a", 9.0)]),
        ("p", "1", 4, "pending", None),
        ("p", "2", 1, "live", [step("a", None)]), ("p", "2", 2, "live", []), ("q", "1", 1, "pending", [step("a", 0.5)]),
    ]
    names = ("publisher_id", "offer_id", "version", "status", "reward_steps")
    return rows_of(spark, "publisher_structures", *[{"id": str(i)} | dict(zip(names, r)) for i, r in enumerate(rows)])


def test_the_highest_live_version_is_current(versions):
    found = {(r.publisher_id, r.offer_id): tuple(r)[2:] for r in structures.structure_catalogue(versions).collect()}
    assert found == {
        ("p", "1"): ([1, 3, 4], 3, "live", 4, 16.5, 0),
        ("p", "2"): ([1, 2], 2, "live", 0, 0.0, 0),
        ("q", "1"): ([1], 1, "pending", 1, 0.5, 0),
    }


def test_live_games_count_each_offer_once(spark, versions):
    publishers = rows_of(spark, "publishers", {"publisher_id": "p ", "partner_name": "Pea"}, {"publisher_id": "z", "partner_name": "Zed"})
    found = [tuple(r) for r in structures.structure_stats_by_publisher(versions, publishers).collect()]
    assert found == [("p", "Pea", 2, 1, 1, 5), ("q", None, 0, 1, 0, 1), ("z", "Zed", 0, 0, 0, 0)]


def test_goals_are_compared_with_the_version_before(versions):
    found = {(r.offer_id, r.from_version, r.to_version, r.goal): r.change for r in structures.structure_version_diff(versions).collect()}
    assert found == {
        ("1", 1, 3, "a"): "same", ("1", 1, 3, "b"): "changed", ("1", 1, 3, "c"): "removed", ("1", 1, 3, "d"): "added",
        ("1", 3, 4, "a"): "removed", ("1", 3, 4, "b"): "removed", ("1", 3, 4, "d"): "removed",
        ("2", 1, 2, "a"): "removed",
    }
