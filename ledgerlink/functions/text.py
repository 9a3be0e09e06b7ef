"""Memo text built from an order's lines.

Every style works on ``lines``: an array of structs sorted in line order with
fields ``title`` (string), ``amount`` (milliunits) and ``amount_text`` (the
export's printed amount).  Arrays are rendered with higher-order functions so
the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .money import dollars_text

# Title of the net shipping-less-promotions line added to split charges.
ADJUSTMENT_TITLE = "Fees Promotions Coupons"
# Memo for a charge that no order explains, and the flag colour it gets.
NO_MATCH_MEMO = "No match found"
UNMATCHED_FLAG = "red"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def short_title(c, width: int = 35) -> Column:
    """First ``width`` characters followed by ``...`` (always); null stays null."""
    return F.concat(F.substring(_col(c), 1, width), F.lit("..."))


def _short_or_blank(title: Column, width: int) -> Column:
    return short_title(F.coalesce(title, F.lit("")), width)


def _join(arr: Column, fn, sep: str) -> Column:
    return F.array_join(F.transform(arr, fn), sep)


def _milli_text(x: Column) -> Column:
    return F.coalesce(x["amount"].cast("string"), F.lit(""))


def _dollar_text(x: Column) -> Column:
    return F.coalesce(dollars_text(x["amount"]), F.lit(""))


def _printed_amount(x: Column) -> Column:
    return F.coalesce(x["amount_text"], F.lit(""))


def memo_list(lines, unit: str = "milli", width: int = 35) -> Column:
    """List style: one line gives its short title; more give
    ``(n): [a1, a2] -- ['t1...', 't2...']``.

    ``unit`` is ``milli`` for integer milliunits or ``dollars`` for dollars
    spent trimmed to at least one decimal place.  A null title reads as empty
    and a null amount is written empty, so positions stay aligned.
    """
    lines = _col(lines)
    amount = _milli_text if unit == "milli" else _dollar_text

    def quoted(x: Column) -> Column:
        return F.concat(F.lit("'"), _short_or_blank(x["title"], width), F.lit("'"))

    n = F.size(lines)
    return F.when(n == 1, _short_or_blank(lines[0]["title"], width)).otherwise(
        F.concat(F.lit("("), n.cast("string"), F.lit("): ["), _join(lines, amount, ", "),
                 F.lit("] -- ["), _join(lines, quoted, ", "), F.lit("]")))


def memo_bracket(lines, width: int = 35) -> Column:
    """Bracket style with amounts as printed:
    ``(n): [$10.00; $5.50]; [t1...; t2...]``; one line gives its short title."""
    lines = _col(lines)

    def short(x: Column) -> Column:
        return _short_or_blank(x["title"], width)

    n = F.size(lines)
    return F.when(n == 1, _short_or_blank(lines[0]["title"], width)).otherwise(
        F.concat(F.lit("("), n.cast("string"), F.lit("): ["), _join(lines, _printed_amount, "; "),
                 F.lit("]; ["), _join(lines, short, "; "), F.lit("]")))


def memo_flat(lines, width: int = 50) -> Column:
    """Flat review style, always prefixed: ``(n) a1; a2; t1...; t2...`` with
    amounts in dollars spent."""
    lines = _col(lines)
    amounts = F.transform(lines, lambda x: F.coalesce(dollars_text(x["amount"]), F.lit("")))
    titles = F.transform(lines, lambda x: _short_or_blank(x["title"], width))
    return F.concat(F.lit("("), F.size(lines).cast("string"), F.lit(") "),
                    F.array_join(F.concat(amounts, titles), "; "))


def memo_count(lines) -> Column:
    """Count style: the full title of a single line, else ``(n items)``."""
    lines = _col(lines)
    n = F.size(lines)
    return F.when(n == 1, lines[0]["title"]).otherwise(
        F.concat(F.lit("("), n.cast("string"), F.lit(" items)")))


def split_lines(lines) -> Column:
    """``{amount, memo}`` per line for a split transaction; empty for one line."""
    lines = _col(lines)
    typed = F.transform(lines, lambda x: F.struct(x["amount"].alias("amount"),
                                                  x["title"].alias("memo")))
    return F.when(F.size(lines) > 1, typed).otherwise(empty_split_lines())


def empty_split_lines() -> Column:
    return F.array().cast("array<struct<amount:bigint,memo:string>>")
