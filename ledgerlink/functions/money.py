"""Exact money handling.

Exports print money as text such as ``$1,002.01`` or ``-$3.00``; the ledger
stores integer milliunits with spending negative (``$10.00`` spent is -10000).
Values go text -> decimal -> integer, never through a float, so no amount is
off by a rounding step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used for dollar amounts: three places hold every milliunit.
DOLLARS = "decimal(20,3)"
DOLLARS_DISPLAY = "decimal(18,3)"

# A well-formed export amount: optional minus, a dollar sign, digits with
# optional thousands commas, and exactly two decimals.
MONEY_TEXT_PATTERN = r"^-?\$[0-9][0-9,]*\.[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dollars(c) -> Column:
    """Dollar text to an exact decimal; blank or unreadable text gives null."""
    return F.regexp_replace(_col(c), r"[$,]", "").try_cast(DOLLARS)


def to_milliunits(c) -> Column:
    """Dollar text to signed milliunits: ``$2.01`` -> -2010, ``-$3.00`` -> 3000."""
    return (parse_dollars(c) * F.lit(-1000)).try_cast("bigint")


def milliunits_to_dollars(c) -> Column:
    """Milliunits to dollars spent (spending positive) as an exact decimal."""
    return (_col(c).cast("decimal(20,0)") / F.lit(-1000)).cast(DOLLARS_DISPLAY)


def dollars_text(c) -> Column:
    """Dollars spent for milliunits, trimmed to at least one decimal place.

    -10000 -> ``10.0``, -5500 -> ``5.5``, -2010 -> ``2.01``; null stays null.
    """
    text = milliunits_to_dollars(c).cast("string")
    trimmed = F.regexp_replace(text, r"0+$", "")
    return F.regexp_replace(trimmed, r"\.$", ".0")


def is_money_text(c) -> Column:
    """True when the text is a well-formed export amount."""
    return F.coalesce(_col(c).rlike(MONEY_TEXT_PATTERN), F.lit(False))


def strict_sum(c) -> Column:
    """Sum that is null when any member is null (a missing line is not zero)."""
    c = _col(c)
    return F.when(F.count_if(c.isNull()) > 0, F.lit(None).cast("bigint")).otherwise(F.sum(c))
