"""Money and ratio expressions.

Money is summed as DECIMAL(18,4) so totals are exact and independent of the
order in which partitions are combined; totals are cast to DOUBLE only for
output and for ratios.  Ratios are rounded half up with
``floor(x * 10^n + 0.5) / 10^n`` on doubles, which gives the same answer on
every engine that follows IEEE arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 4)


def money(c: Column | str) -> Column:
    """A money value as DECIMAL(18,4); null, NaN and unrepresentable values become 0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.nanvl(c.cast("double"), F.lit(0.0)).try_cast(MONEY), F.lit(0).cast(MONEY))


def amount(c: Column | str) -> Column:
    """A money value as it is, in DOUBLE; null and NaN become 0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.nanvl(c.cast("double"), F.lit(0.0)), F.lit(0.0))


def rounded_total(c: Column | str) -> Column:
    """Sum of money values as DECIMAL(18,4), rounded once at the end; a total that does not fit is an error."""
    return F.sum(amount(c).cast("decimal(28,10)")).cast(MONEY)


def money_total(c: Column | str) -> Column:
    """Exact sum of a money column (each value first read as DECIMAL(18,4))."""
    return F.coalesce(F.sum(money(c)), F.lit(0).cast(MONEY))


def money_out(dec: Column, places: int = 2) -> Column:
    """Round an exact decimal total half away from zero and return it as DOUBLE."""
    return F.round(dec, places).cast("double")


def round_half_up(c: Column, places: int) -> Column:
    """Round a DOUBLE half up (towards +inf on ties) to ``places`` decimals."""
    scale = float(10**places)
    return (F.floor(c * F.lit(scale) + F.lit(0.5)) / F.lit(scale)).cast("double")


def pct(num: Column, den: Column, places: int) -> Column:
    """100 * num / den rounded half up; null when den is 0 or null."""
    ratio = F.lit(100.0) * num.cast("double") / den.cast("double")
    return F.when(den.cast("double") != 0, round_half_up(ratio, places))


def pct_or_zero(num: Column, den: Column, places: int, positive_only: bool = False) -> Column:
    """100 * num / den rounded half up; 0 when den is 0 (or not positive, if asked)."""
    ratio = F.lit(100.0) * num.cast("double") / den.cast("double")
    guard = den.cast("double") > 0 if positive_only else den.cast("double") != 0
    return F.when(guard, round_half_up(ratio, places)).otherwise(F.lit(0.0))
