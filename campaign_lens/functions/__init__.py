"""Column expressions shared by the operators: money, ratios, time, text and rules."""

from campaign_lens.functions.money import (
    money,
    money_total,
    money_out,
    round_half_up,
    pct,
    pct_or_zero,
)
from campaign_lens.functions.text import is_install, normalise_offer_id, all_digits
from campaign_lens.functions.timefmt import (
    parse_utc,
    parse_utc_ntz,
    ist_text,
    ist_day,
)

__all__ = [
    "money",
    "money_total",
    "money_out",
    "round_half_up",
    "pct",
    "pct_or_zero",
    "is_install",
    "normalise_offer_id",
    "all_digits",
    "parse_utc",
    "parse_utc_ntz",
    "ist_text",
    "ist_day",
]
