"""Replays of the structure command log and the override edit log.  All rows are made up for the test."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

import pytest
from campaign_lens.operators.structures import apply_structure_commands, structure_lifecycle
from campaign_lens.sources.tables import schema_of


def rows_of(spark, table, rows):
    schema = schema_of(table)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def at(minute):
    return datetime(2024, 2, 1, 10, minute, 30, 999_000, tzinfo=timezone.utc)


def text(minute):
    return f"2024-02-01T10:{minute:02d}:30Z"


@pytest.fixture
def structures(spark):
    step = ("“Up” — 1", "level", None, 5.0, 0.25)
    base = {"publisher_id": "p", "offer_id": "o", "created_at": "c", "reward_steps": [step], "iap_events": ["b", "a"]}
    return rows_of(spark, "publisher_structures", [
        base | {"id": "a", "version": 1, "status": "live", "live_at": "old", "paused_at": None},
        base | {"id": "b", "version": 2, "status": "pending"},
        base | {"id": "c", "version": 3, "status": "paused", "paused_at": "before"},
        base | {"id": "d", "offer_id": "other", "version": 1, "status": "live", "live_at": "kept"},
    ])


def test_commands_set_times_only_when_they_change_something(spark, structures):
    log = [
        (1, "b", " Make_Live ", 1), (2, "b", "make_live", 2), (3, "a", "pause", 3), (4, "b", "delete", 4),
        (5, "c", "delete", 5), (6, "c", "make_live", 6), (7, "b", "pause", 7), (7, "b", "pause", 7), (8, "b", "pause", 8),
        (9, "x", "pause", 9), (10, "d", "explode", 10), (11, "a", "make_live", 11), (12, "a", "pause", 12),
    ]
    commands = rows_of(spark, "structure_commands", [
        {"command_id": i, "structure_id": s, "command": c, "issued_at": at(m), "issued_by": "me"} for i, s, c, m in reversed(log)
    ])
    table, rejected = apply_structure_commands(structures, commands)
    assert table.schema == structures.schema
    found = {r.id: r for r in table.collect()}
    assert {i: (r.status, r.live_at, r.paused_at) for i, r in found.items()} == {
        "a": ("paused", text(11), text(12)),
        "b": ("paused", text(1), text(7)),
        "d": ("live", "kept", None),
    }
    assert found["a"].reward_steps == structures.first().reward_steps and found["a"].iap_events == ["b", "a"]
    assert {(r.command_id, r.reason) for r in rejected.collect()} == {(4, "live"), (6, "not_found"), (9, "not_found"), (10, "unknown_command")}
    final, _ = structure_lifecycle(structures, commands)
    assert {r.id: (r.status, r.live_changes) for r in final.collect()} == {"a": ("paused", 1), "b": ("paused", 1), "c": ("deleted", 0), "d": ("live", 0)}


def test_promotion_pauses_the_live_version_at_that_time(spark, structures):
    commands = rows_of(spark, "structure_commands", [{"command_id": 1, "structure_id": "c", "command": "make_live", "issued_at": at(5)}])
    found = {r.id: (r.status, r.live_at, r.paused_at) for r in apply_structure_commands(structures, commands)[0].collect()}
    assert found["a"] == ("paused", "old", text(5)) and found["c"] == ("live", text(5), "before")


DAY = date(2024, 1, 5)


def stored(i, offer, revenue=1.0, cost=None):
    return {"id": i, "date": DAY, "publisher_id": "p", "offer_id": offer, "revenue_override": revenue, "cost_override": cost,
            "reason": "r", "notes": "n", "created_at": "c", "updated_at": "u", "created_by": "first", "publisher_name": "P"}


def save(i, offer, revenue="5", cost=" ", day="2024-01-05", publisher=" p ", **more):
    return {"edit_id": i, "op": " save", "date": day, "publisher_id": publisher, "offer_id": offer, "revenue_override": revenue,
            "cost_override": cost, "edited_at": at(i), "edited_by": "later"} | more


def delete(i, stored_id):
    return {"edit_id": i, "op": "delete", "override_id": f" {stored_id} ", "edited_at": at(i), "edited_by": "later"}
