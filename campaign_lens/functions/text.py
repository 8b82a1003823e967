"""Text predicates and normalisations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_install(goal: Column | str) -> Column:
    """A goal is an install when it is exactly "1" or its lower case contains "install".

    "uninstall" and "re-install" therefore count, as in the tracking platform.
    Null goals are not installs.
    """
    g = _col(goal)
    return F.coalesce((g == F.lit("1")) | F.lower(g).contains("install"), F.lit(False))


def normalise_offer_id(offer: Column | str) -> Column:
    """An offer id as text: a value that reads as a number becomes its integer text
    ("123.0" -> "123"), whatever its length; other text is trimmed; empty results become null."""
    o = F.trim(_col(offer))
    plain = r"^[+]?0*([0-9]+)([.][0-9]*)?$"
    power = o.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")
    out = (
        F.when(o.rlike(plain), F.regexp_extract(o, plain, 1))
        .when(power, F.coalesce(o.try_cast("double").try_cast("decimal(38,0)").cast("string"), o))
        .otherwise(o)
    )
    return F.when(out != F.lit(""), out)


def all_digits(c: Column | str) -> Column:
    """True when the trimmed text is a non-empty run of ASCII digits."""
    return F.coalesce(F.trim(_col(c)).rlike("^[0-9]+$"), F.lit(False))


def clean_offer_label(name: Column | str) -> Column:
    """Offer name for display: underscores as spaces, runs of spaces collapsed, trimmed."""
    return F.trim(F.regexp_replace(F.regexp_replace(_col(name), "_", " "), " +", " "))


def title_words(c: Column | str) -> Column:
    """Underscores as spaces, then each word capitalised."""
    return F.initcap(F.regexp_replace(_col(c), "_", " "))


def blank_as_null(c: Column | str) -> Column:
    """Trimmed text; null when nothing is left."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def number_value(c: Column | str) -> Column:
    """A finite number written in digits, with an optional exponent; any other text is null."""
    text = F.trim(_col(c))
    value = F.when(text.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def iso_date_value(c: Column | str) -> Column:
    """The day of a text written yyyy-MM-dd; null for any other text and for days that do not exist."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def plain_number(c: Column | str) -> Column:
    """A DOUBLE as the shortest plain decimal that reads back as it: no exponent, no trailing zeros.

    Numbers closer to 0 than 1e-300 read back too, but may have a digit too many.
    """
    size = F.abs(_col(c))
    few, more, most = (F.format_string(f"%.{places}e", size) for places in (14, 15, 16))
    text = F.when(few.try_cast("double") == size, few).when(more.try_cast("double") == size, more).otherwise(most)
    digits = F.regexp_replace(F.replace(F.split_part(text, F.lit("e"), F.lit(1)), F.lit(".")), "0+$", "")
    point = F.split_part(text, F.lit("e"), F.lit(2)).try_cast("int") + 1  # digits before the decimal point
    plain = (
        F.when(digits == "", "0")
        .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= F.length(digits), F.rpad(digits, point, F.lit("0")))
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits))))
    )
    return F.concat(F.when(_col(c) < 0, "-").otherwise(""), plain)


def csv_quoted(c: Column) -> Column:
    """Text as a CSV field in double quotes; quotes inside are doubled."""
    return F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))


def csv_field(c: Column) -> Column:
    """Text as a CSV field, quoted only if it holds a comma, a double quote or a line break."""
    return F.when(c.rlike('[,"\\r\\n]'), csv_quoted(c)).otherwise(c)
