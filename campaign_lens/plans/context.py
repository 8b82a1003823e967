"""Shared inputs of the standard job runs: tables, the report day and the enriched summary.

The report day (``as_of``, "today" of the dashboards) defaults to the latest
stored raw day, so a run over any snapshot reports on its most recent data.
It is read with one small aggregate over the ``date`` column only.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lens.operators.pricing import enriched_summary
from campaign_lens.operators.slices import Slice
from campaign_lens.operators.summary import build_daily_summary, read_daily_summary
from campaign_lens.session import new_work_dir
from campaign_lens.sources.tables import Tables

EPOCH_DAY = date(1970, 1, 1)


def latest_day(postbacks: DataFrame) -> date:
    row = postbacks.agg(F.max("date").alias("d")).collect()[0]
    return row["d"] or EPOCH_DAY


@dataclass
class RunContext:
    spark: SparkSession
    root: str
    as_of_override: date | None = None
    #: Where a daily summary is stored, as syncs and streams keep it; without one it is built from the raw rows.
    summary_path: str | None = None
    tables: Tables = field(init=False)

    def __post_init__(self):
        self.tables = Tables(self.spark, self.root)

    @cached_property
    def as_of(self) -> date:
        return self.as_of_override or latest_day(self.tables.postbacks)

    @cached_property
    def summary(self) -> DataFrame:
        if self.summary_path:
            return read_daily_summary(self.spark, self.summary_path)
        return build_daily_summary(self.tables.postbacks)

    def with_stored_summary(self) -> RunContext:
        """This context over a summary that is built and stored now, for reports that read it several times."""
        path = self.summary_path or f"{new_work_dir(self.spark, 'report-summary')}/days"
        if not self.summary_path:
            self.summary.write.parquet(path)
        return replace(self, summary_path=path)

    @cached_property
    def enriched(self) -> DataFrame:
        return enriched_summary(self.summary, self.tables.game_configs, self.tables.manual_overrides)

    def week_slice(self) -> Slice:
        """The reports' default slice: the seven days ending on ``as_of``, no lists."""
        return Slice.last_days(self.as_of, 7)

    def cohort_window(self) -> tuple[date, date]:
        """Default funnel cohort: two weeks ending two weeks before ``as_of``, so
        the cohort has two later weeks to mature in."""
        return self.as_of - timedelta(days=27), self.as_of - timedelta(days=14)
