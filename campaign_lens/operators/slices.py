"""Report slices: the date range and the partner, offer and goal lists of a request."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Slice:
    """Inclusive dates plus three IN lists; ``None`` dates and empty lists mean no filter.

    Apply it to the enriched summary *after* overrides, so an override is split
    over all goals of its key before any goal is filtered away.
    """

    from_date: date | None = None
    to_date: date | None = None
    partners: tuple[str, ...] = ()
    offers: tuple[str, ...] = ()
    goals: tuple[str, ...] = ()

    @classmethod
    def last_days(cls, as_of: date, days: int = 7, **lists) -> Slice:
        """The ``days`` days ending on ``as_of`` (the reports' default is 7)."""
        return cls(as_of - timedelta(days=days - 1), as_of, **_tuples(lists))

    def without_dates(self) -> Slice:
        return Slice(None, None, self.partners, self.offers, self.goals)

    def with_dates(self, from_date: date | None, to_date: date | None) -> Slice:
        return Slice(from_date, to_date, self.partners, self.offers, self.goals)

    def condition(self) -> Column:
        cond = F.lit(True)
        if self.from_date is not None:
            cond = cond & (F.col("date") >= F.lit(self.from_date))
        if self.to_date is not None:
            cond = cond & (F.col("date") <= F.lit(self.to_date))
        if self.partners:
            cond = cond & F.col("partner").isin(list(self.partners))
        if self.offers:
            cond = cond & F.col("offerName").isin(list(self.offers))
        if self.goals:
            cond = cond & F.col("goal").isin(list(self.goals))
        return cond

    def apply(self, df: DataFrame) -> DataFrame:
        return df.where(self.condition())

    def day_count(self) -> int:
        if self.from_date is None or self.to_date is None:
            return 0
        return (self.to_date - self.from_date).days + 1


def _tuples(lists: dict) -> dict:
    return {k: tuple(v or ()) for k, v in lists.items()}
