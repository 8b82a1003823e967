"""SQL text builders for the reference queries that test the operators.

The reference queries are written for DuckDB over the same tables.  These
helpers spell the shared money and ratio rules once, with the same operation
order as the Column expressions in :mod:`campaign_lens.functions.money`, so
the two engines produce bit-identical doubles.
"""

from __future__ import annotations


def money(expr: str) -> str:
    """A money value as DECIMAL(18,4), null and NaN as 0."""
    return f"coalesce(TRY_CAST(CASE WHEN isnan(CAST({expr} AS DOUBLE)) THEN 0 ELSE CAST({expr} AS DOUBLE) END AS DECIMAL(18,4)), 0)"


def rounded_total(expr: str) -> str:
    """Sum of money values as DECIMAL(18,4), rounded once at the end."""
    value = f"CASE WHEN isnan(CAST({expr} AS DOUBLE)) THEN 0 ELSE coalesce(CAST({expr} AS DOUBLE), 0) END"
    return f"CAST(sum(CAST({value} AS DECIMAL(28,10))) AS DECIMAL(18,4))"


def money_total(expr: str) -> str:
    return f"coalesce(sum({money(expr)}), 0)"


def money_out(dec: str, places: int = 2) -> str:
    return f"CAST(round({dec}, {places}) AS DOUBLE)"


def round_half_up(expr: str, places: int) -> str:
    scale = float(10**places)
    return f"(floor(({expr}) * {scale!r} + 0.5) / {scale!r})"


def ratio(num: str, den: str) -> str:
    return f"(100.0 * CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE))"


def pct_or_zero(num: str, den: str, places: int, positive_only: bool = False) -> str:
    guard = f"CAST({den} AS DOUBLE) > 0" if positive_only else f"CAST({den} AS DOUBLE) <> 0"
    return f"(CASE WHEN {guard} THEN {round_half_up(ratio(num, den), places)} ELSE 0.0 END)"


def pct(num: str, den: str, places: int) -> str:
    return f"(CASE WHEN CAST({den} AS DOUBLE) <> 0 THEN {round_half_up(ratio(num, den), places)} END)"


def is_install(goal: str) -> str:
    return f"coalesce({goal} = '1' OR contains(lower({goal}), 'install'), false)"
