"""Properties of the writing jobs on the smallest stored tables: the stream's final
summary equals a full rebuild, and a refresh of some days equals the rebuild there."""

from __future__ import annotations
from campaign_lens.plans.context import RunContext
from table_comparison import rows_of_spark, sf_dir


def test_reports_over_a_stored_summary_leave_the_raw_rows_alone(spark):
    plain = RunContext(spark, sf_dir("0.001"))
    stored = plain.with_stored_summary()
    assert "postbacks.parquet" not in stored.enriched._jdf.queryExecution().toString()
    assert rows_of_spark(stored.enriched) == rows_of_spark(plain.enriched)
