"""CSV exports, the payout audit and the target check.  All rows are made up for the test."""

from __future__ import annotations

import csv
import glob
import random
import struct
from datetime import date, timedelta
from decimal import Decimal


from campaign_lens.functions.text import plain_number
from campaign_lens.operators import exports
from campaign_lens.operators.kpi import kpi_target_check
from campaign_lens.operators.payout_audit import structure_payout_audit
from campaign_lens.sources.tables import schema_of

DAY = date(2024, 1, 10)


def rows_of(spark, table, rows):
    schema = schema_of(table)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_numbers_are_the_shortest_plain_decimals(spark):
    draw = random.Random(2)
    values = [0.0, 5000.0, 12.5, 98.33, 0.1, -3.0, 1e-7, 1.25e22, 2e-3, 1e23, 8.41e21, 0.1 + 0.2, 123456789.125, 5e-324, 1.7976931348623157e308]
    values += [struct.unpack("d", draw.randbytes(8))[0] for _ in range(300)] + [draw.randrange(10**6) / 100 for _ in range(300)]
    values = [v for v in values if v == v and abs(v) != float("inf")]
    found = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_number("v").alias("t")).collect()
    for row in found:
        want = format(Decimal(repr(row.v)), "f")
        want = want.rstrip("0").rstrip(".") if "." in want else want
        assert float(row.t) == row.v
        assert row.t == want or 0 < abs(row.v) < 1e-300


def test_reward_sheets_are_written_as_one_file_each(spark, tmp_path):
    content = [("s1", "a\nb\n"), ("s2", "a\n")]
    exports.write_reward_sheets(spark.createDataFrame(content, "structure_id string, content string"), f"{tmp_path}/out")
    for structure, text in content:
        [file] = glob.glob(f"{tmp_path}/out/structure_id={structure}/*.txt")
        with open(file, newline="") as written:
            assert written.read() == text


def test_ledger_file_holds_every_value_in_order(spark, tmp_path):
    rows = [
        {"id": f"i{i:03}", "date": DAY - timedelta(i % 5), "publisher_id": str(i % 3), "offer_id": str(i % 7), "revenue_override": i / 4 if i % 2 else None,
         "cost_override": 0.0, "reason": ' say "hi", ok ', "notes": "two\nlines", "created_at": "c", "updated_at": "u"}
        for i in range(200)
    ]
    stored = rows_of(spark, "manual_overrides", rows).repartition(7)
    records = exports.ledger_records(stored, f"{tmp_path}/sorted")
    found = [(r.line, r.record) for r in records.orderBy("line").collect()]
    assert [line for line, _ in found] == list(range(1, 202))
    exports.write_ledger_csv(records, f"{tmp_path}/csv")
    [file] = glob.glob(f"{tmp_path}/csv/*.txt")
    with open(file, newline="") as written:
        header, *read = csv.reader(written)
    assert header[:2] == ["Date", "Publisher ID"] and len(header) == 12
    rows.sort(key=lambda r: r["id"])
    rows.sort(key=lambda r: (r["date"], r["publisher_id"], r["offer_id"]), reverse=True)
    assert read == [
        [str(r["date"]), r["publisher_id"], "", r["offer_id"], "", "" if r["revenue_override"] is None else f"{r['revenue_override']:g}", "0",
         r["reason"], r["notes"], "", "c", "u"]
        for r in rows
    ]
    empty = exports.ledger_records(stored.limit(0), f"{tmp_path}/none")
    assert [r.line for r in empty.collect()] == [1]


def event(i, goal="buy", day=DAY, **more):
    return {"_id": str(i), "ingest_seq": i, "date": day, "goal": goal, "partner": "p", "offer": "7.0", "offerName": "Game", "valid": True, "payout": 1.5} | more


def test_payout_audit_counts_from_the_day_a_structure_went_live(spark):
    def steps(*goals):
        return [(None, goal, None, None, payout) for goal, payout in goals]

    base = {"publisher_id": "p", "offer_id": "7", "status": "live"}
    structures = rows_of(spark, "publisher_structures", [
        base | {"id": "a", "version": 1, "reward_steps": steps(("old", 9.0))},
        base | {"id": "b", "version": 2, "live_at": "2024-01-09T19:00:00Z", "reward_steps": steps(("buy", 1.25), ("buy", 7.0), ("never", None), (None, 2.0))},
        base | {"id": "c", "version": 3, "status": "pending", "reward_steps": steps(("later", 1.0))},
        base | {"id": "d", "version": 1, "offer_id": "8", "live_at": "soon", "reward_steps": []},
    ])
    events = rows_of(spark, "postbacks", [
        event(1), event(2, payout=None), event(3, day=DAY - timedelta(1)), event(4, valid=None), event(5, "extra", payout=float("nan")),
        event(6, None, payout=2.0), event(7, partner="q"), event(8, offer="8", day=date(2020, 1, 1)),
    ])
    assert {tuple(r) for r in structure_payout_audit(events, structures).collect()} == {
        ("p", "7", "buy", 2, 1.25, 2, 1.5, 2.5, -1.0),
        ("p", "7", "never", 2, 0.0, 0, 0.0, 0.0, 0.0),
        ("p", "7", "", 2, 2.0, 1, 2.0, 2.0, 0.0),
        ("p", "7", "extra", 2, None, 1, 0.0, None, None),
        ("p", "8", "buy", 1, None, 1, 1.5, None, None),
    }


def test_targets_are_judged_by_users_old_enough(spark):
    kpi = ([(1, 50.0), (0, 1.0), (None, 1.0), (1, 60.0), (30, 5.0)], [(1, 100.0), (2, None)])
    configs = rows_of(spark, "game_configs", [
        {"id": "1", "offer_id": "7", "offer_name": "Game ", "payable_goals": [("install", 3.0), ("buy", 1.0)], "publisher_kpi": kpi, "client_kpi": (None, [(1, 500.0)])},
        {"id": "2", "offer_id": "8", "offer_name": "Unseen", "publisher_kpi": kpi},
        {"id": "3", "offer_id": "9", "offer_name": "Free", "client_kpi": (None, [(1, 100.0)])},
    ])
    day = [DAY + timedelta(i) for i in range(4)]
    rows = [
        event(1, "install", day[0], cid="a"), event(2, "buy", day[1], cid="a"), event(3, "buy", day[3], cid="a"),
        event(4, "install", day[1], cid="b"), event(5, "buy", day[0], cid="b"), event(6, "install", day[3], cid="b"),
        event(7, "install", day[2], cid=""), event(8, "buy", day[3], cid=""), event(9, "install", day[3], cid="young"),
        event(10, "buy", day[1], cid="never installed"), event(11, "install", day[1], cid=None),
        event(12, "install", day[0], cid="a", offerName="Free", payout=0.0),
    ]
    found = {tuple(r) for r in kpi_target_check(rows_of(spark, "postbacks", rows), configs).collect()}
    # a, b and the empty id are old enough for day 1: two came back; revenue 3+1, 3, 3+1 over payouts of 5 x 1.5
    assert found == {
        ("Game", "publisher", "retention", 1, 60.0, 3, 66.7, True),
        ("Game", "publisher", "retention", 30, 5.0, 0, None, None),
        ("Game", "publisher", "roas", 1, 100.0, 3, 146.7, True),
        ("Game", "client", "roas", 1, 500.0, 3, 146.7, False),
        ("Free", "client", "roas", 1, 100.0, 1, 100.0, True),
    }
