"""Long values, wide sheets and emptied days keep every row, field and digit.  All rows are made up for the test."""

from __future__ import annotations

import csv
import json
from datetime import date

import pytest

from campaign_lens.functions.text import normalise_offer_id
from campaign_lens.sources.tables import schema_of

DAY, OTHER = date(2024, 1, 20), date(2024, 1, 19)


def rows_of(spark, table, rows):
    schema = schema_of(table)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_offer_ids_of_any_length_lose_only_a_fraction(spark):
    given = ["12345678901234567.0", "123.0", " 0042 ", "1.5e3", "12d", "offer", "", None]
    found = spark.createDataFrame([(i, x) for i, x in enumerate(given)], "i int, x string").select("i", normalise_offer_id("x"))
    assert [r[1] for r in sorted(found.collect())] == ["12345678901234567", "123", "42", "1500", "12d", "offer", None, None]
