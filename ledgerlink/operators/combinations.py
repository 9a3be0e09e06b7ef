"""Which sets of purchased items add up to a charge?

Candidates are each account's ``n`` newest item lines, so every account has a
bounded candidate list and a bounded table of subset sums (4,525 subsets of
up to three of 30 items).  Charges then meet the subsets in an equi join on
``(account_id, amount = total)``: the search is a join, not a loop, and a large
account costs no more than a small one beyond its charges.  A few numbers per
account mark the remainders of its amounts, which keeps most other subsets out of
the join.

For sets larger than three the subset table would grow quickly (174,436 sets
of up to five of 30 items), so the search splits each set into its first
``ceil(k/2)`` members (the head) and the rest (the tail): charges join heads
by account, and the remaining amount joins tails on ``(account_id, total)``
(Horowitz and Sahni's meet in the middle).  The split of a set is unique, so
no set is found twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .matching import day_bucket, near_day_buckets, within_days

RECENT_LIMIT = 30
MARKS, REMAINDERS = 16, 1021  # a prime below 16 * 64
CANDIDATE_COLUMNS = ["account_id", "position", "file_id", "line_no", "order_id", "order_date",
                     "title", "item_total"]


def recent_items(items: DataFrame, n: int = RECENT_LIMIT) -> DataFrame:
    """Each account's ``n`` newest priced item lines, position 0 the newest.

    Order: order_date descending, then order_id, then line_no.  The
    ``row_number() <= n`` filter lets Spark keep only ``n`` rows per account
    in every map task before the shuffle, so a large account sends at most
    ``n`` rows per task rather than all of its lines.
    """
    newest = Window.partitionBy("account_id").orderBy(
        F.col("order_date").desc(), F.col("order_id").asc(), F.col("line_no").asc())
    ranked = (items.where(F.col("item_total").isNotNull())
              .withColumn("_rn", F.row_number().over(newest)))
    return (ranked.where(F.col("_rn") <= n)
            .withColumn("position", (F.col("_rn") - 1).cast("int"))
            .select(*CANDIDATE_COLUMNS))


def member_lists(candidates: DataFrame, group=("account_id",), member: str = "position",
                 amount: str = "item_total", *more: Column) -> DataFrame:
    """One row per group with its priced members in order (``_list``), for :func:`subset_sums`, and the aggregates ``more``."""
    one = F.struct(F.col(member).alias("m"), F.col(amount).alias("a"))
    return candidates.groupBy(*group).agg(
        F.array_sort(F.collect_list(F.when(F.col(amount).isNotNull(), one))).alias("_list"), *more)


def subset_sums(lists: DataFrame, max_size: int) -> DataFrame:
    """All sets of 1 to ``max_size`` distinct members of each row's ``_list``,
    as (members array ascending, first, last, total, set_size) beside the row's other columns.

    Sets grow from the list by one member at a time, ascending, so each is
    built once and none is shuffled; a filter on them applies where they arise.
    """
    kept = [c for c in lists.columns if c != "_list"]
    chosen = [f"_c{i}" for i in range(max_size)]
    # a member knows its place; choosing null ends a set
    sets = lists.select(*kept, F.transform("_list", lambda x, i: F.struct(i.alias("i"), x["m"].alias("m"), x["a"].alias("a"))).alias("_list"))
    end = F.array(F.lit(None))
    sets = sets.select("*", F.explode("_list").alias(chosen[0]))
    for before, now in zip(chosen, chosen[1:]):
        later = F.slice("_list", F.col(before)["i"] + 2, F.size("_list"))
        sets = (sets.select("*", F.explode(F.coalesce(F.concat(end, later), end)).alias(now))
                .where(F.col(now).isNull() | (F.col(now)["m"] > F.col(before)["m"])))
    members = [F.col(c)["m"] for c in chosen]
    total, size = F.col(chosen[0])["a"], F.lit(1)
    for c in chosen[1:]:
        total, size = total + F.coalesce(F.col(c)["a"], F.lit(0)), size + F.col(c).isNotNull().cast("int")
    return sets.select(*kept, F.array_compact(F.array(*members)).alias("members"), members[0].alias("first"),
                       F.coalesce(*reversed(members)).alias("last"), total.alias("total"), size.alias("set_size"))


def _member_details(found: DataFrame, base: DataFrame, carry: tuple[str, ...]) -> DataFrame:
    """Attach, for each matched set, the ``carry`` columns of its members.

    Positions run 0..n-1 within an account, so each account's candidates
    form one short array indexed by position; it meets only the matched sets.
    """
    if not carry:
        return found
    details = base.groupBy("account_id").agg(F.array_sort(F.collect_list(
        F.struct("position", *carry))).alias("_cands"))
    joined = found.join(details, "account_id", "left")

    def pick(field):
        return F.transform("positions", lambda p: F.element_at("_cands", p + 1)[field])
    return joined.withColumns({x: pick(x) for x in carry}).drop("_cands")


def _mark(amount: Column) -> tuple[Column, Column]:
    """Which of ``MARKS`` numbers and which of its bits stand for an amount, by its remainder."""
    remainder = F.pmod(amount, F.lit(REMAINDERS)).cast("int")
    return F.floor(remainder / 64).cast("int"), F.call_function("shiftleft", F.lit(1).cast("long"), remainder % 64)


def sets_of_charged_amounts(charges: DataFrame, lists: DataFrame, max_size: int) -> DataFrame:
    """Sets from ``lists`` whose total may be one of the amounts charged to their account.

    Sets of other accounts and nearly all totals that were not charged are
    dropped where they arise; only the rest is shuffled to meet the charges.
    """
    number, bit = _mark(F.col("amount"))
    charged = charges.groupBy("account_id").agg(
        F.array(*[F.bit_or(F.when(number == i, bit).otherwise(0)) for i in range(MARKS)]).alias("_charged"))
    number, bit = _mark(F.col("total"))
    return (subset_sums(lists.join(charged, "account_id"), max_size)
            .where(F.get("_charged", number).bitwiseAND(bit) != 0).drop("_charged"))


def match_combinations(charges: DataFrame, candidates: DataFrame, max_size: int = 3,
                       carry: tuple[str, ...] = (), how: str = "inner") -> DataFrame:
    """Every (charge, set of 1..max_size candidate positions) whose prices sum
    exactly to the charge amount; ``charges`` has account_id, id, amount.

    Returns id, account_id, amount, set_size, positions and one array per
    ``carry`` column of the candidates.  With ``how='left'`` a charge without
    a set keeps one row with null set columns.  The charges are written once
    to the checkpoint folder, and so are the candidates where they are read
    again (they are bounded: ``n`` rows per account, and only accounts with charges).
    """
    c = cut_lineage(charges.select("id", "account_id", "amount"))
    base = candidates.select("account_id", "position", "item_total", *carry)
    if carry or max_size > 3:
        base = cut_lineage(base.join(c.select("account_id").distinct(), "account_id", "left_semi"))
    if max_size <= 3:
        sets = sets_of_charged_amounts(c, member_lists(base), max_size)
        s = sets.select(F.col("account_id").alias("_s_account"), F.col("total").alias("_s_total"),
                        "members", "set_size")
        cond = (c["account_id"] == s["_s_account"]) & (c["amount"] == s["_s_total"])
        found = c.join(s, cond, how).select("id", "account_id", "amount",
                                            F.col("set_size").cast("int").alias("set_size"),
                                            F.col("members").alias("positions"))
        return _member_details(found, base, carry)
    head_max = (max_size + 1) // 2
    parts = subset_sums(member_lists(base), head_max)
    heads = parts.select(F.col("account_id").alias("_h_account"), F.col("members").alias("_h_m"),
                         F.col("last").alias("_h_last"), F.col("total").alias("_h_total"),
                         F.col("set_size").alias("_h_size"))
    tails = parts.where(F.col("set_size") <= max_size // 2).select(
        F.col("account_id").alias("_t_account"), F.col("members").alias("_t_m"),
        F.col("first").alias("_t_first"), F.col("total").alias("_t_total"),
        F.col("set_size").alias("_t_size"))
    with_head = c.join(heads, c["account_id"] == heads["_h_account"]).withColumn(
        "_need", F.col("amount") - F.col("_h_total"))
    single = with_head.where((F.col("_h_size") == 1) & (F.col("_need") == 0)).select(
        "id", "account_id", "amount", F.lit(1).alias("set_size"), F.col("_h_m").alias("positions"))
    cond = ((with_head["account_id"] == tails["_t_account"])
            & (with_head["_need"] == tails["_t_total"])
            & (tails["_t_first"] > with_head["_h_last"])
            & ((tails["_t_size"] == with_head["_h_size"])
               | (tails["_t_size"] == with_head["_h_size"] - 1)))
    joined = with_head.join(tails, cond).select(
        "id", "account_id", "amount", (F.col("_h_size") + F.col("_t_size")).alias("set_size"),
        F.concat("_h_m", "_t_m").alias("positions"))
    found = single.unionByName(joined).withColumn("set_size", F.col("set_size").cast("int"))
    if how == "left":
        missing = c.join(found.select("id"), "id", "left_anti")
        found = found.unionByName(missing, allowMissingColumns=True)
    return _member_details(found, base, carry)


def explain_partial_charges(items: DataFrame, orders: DataFrame, ledger: DataFrame,
                            days: int = 5, max_size: int = 3) -> DataFrame:
    """Open shop-card charges that equal no order row, explained by sets of 1
    to ``max_size`` lines of one order (not all of its lines) summing to the
    charge, with the order dated within ``days`` of the charge.

    Subsets are built within each order, so their number is bounded by the
    order's own size.  Those whose total may have been charged to the account
    meet the charges on ``(account_id, amount)`` and the date's bucket.
    """
    from .filters import open_card_charges
    open_charges = open_card_charges(ledger).select("id", "account_id", "date", "amount")
    totals = orders.where(F.col("total_charged").isNotNull()).select(
        "account_id", F.col("total_charged").alias("amount"))
    open_charges = cut_lineage(open_charges.join(totals, ["account_id", "amount"], "left_anti"))
    lists = member_lists(items, ("account_id", "order_id"), "line_no", "item_total",
                         F.count(F.lit(1)).alias("_lines"), F.min("order_date").alias("_order_date"),
                         F.min("file_id").alias("file_id"))
    sets = sets_of_charged_amounts(open_charges, lists, max_size).where(F.col("set_size") < F.col("_lines"))
    s = sets.select(F.col("account_id").alias("_s_account"), "order_id", "file_id",
                    F.col("total").alias("_s_total"), "_order_date", day_bucket("_order_date", days).alias("_bucket"),
                    F.col("members").alias("lines"))
    c = open_charges.withColumn("_near", near_day_buckets("date", days))
    cond = ((c["account_id"] == s["_s_account"]) & (c["amount"] == s["_s_total"]) & (c["_near"] == s["_bucket"])
            & within_days(days, c["date"], s["_order_date"]))
    return c.join(s, cond).select("id", "account_id", "amount", "order_id", "file_id", "lines")


def rank_sets(sets: DataFrame) -> DataFrame:
    """1-based rank of each set by size, then positions, computed by slices
    (see :func:`ledgerlink.operators.ranking.position_within`)."""
    from .ranking import position_within
    ranked = position_within(sets.withColumn("_all", F.lit(0)), ["_all"],
                             ["set_size", "positions"], "_pos")
    return ranked.withColumn("rank", (F.col("_pos") + 1).cast("int")).drop("_all", "_pos")
