"""Runnable jobs over a data folder.

Each job takes a session and a folder holding the input tables
(``report_files``, ``report_items``, ``report_orders``, ``ledger_txns`` as
``<folder>/<name>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.dates import parse_iso_date
from .operators import checks, filters, itemized_parts, matching, part_payments, past_items, recurring, splits, statements, stats, summaries
from .plans import annotate, landed, suggest
from .plans.inputs import load_typed, typed_inputs
from .session import scratch_path
from .sources import reports
from .sources.ledger import current_ledger
from .sources.tables import load_tables, read_table


# --- ingestion ---------------------------------------------------------------

def ingest_item_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Typed item lines: newest export per order, exact money, parsed dates."""
    t = load_tables(spark, folder)
    return reports.ingest_item_reports(t.report_files, t.report_items)


def ingest_order_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order charge rows: newest export per order, milliunit money."""
    t = load_tables(spark, folder)
    return reports.ingest_order_reports(t.report_files, t.report_orders)


def ingest_ledger_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of each ledger transaction, deleted ones dropped."""
    return current_ledger(load_tables(spark, folder).ledger_txns)


def quarantine_bad_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines typed loading cannot use or must null out, with a reason."""
    t = load_tables(spark, folder)
    return reports.quarantine_bad_report_lines(t.report_items, t.report_orders)


def validate_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each export file checked against the period in its name."""
    t = load_tables(spark, folder)
    return reports.validate_report_files(t.report_files, t.report_items, t.report_orders)


def parse_money_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Orders-export money columns as exact signed milliunits."""
    return reports.parse_money_columns(load_tables(spark, folder).report_orders)


def parse_report_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Item-export order dates parsed from either export format."""
    return reports.parse_report_dates(load_tables(spark, folder).report_items)


def short_item_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Item titles shortened to 35 characters plus an ellipsis."""
    return reports.short_item_titles(load_tables(spark, folder).report_items)


# --- summaries ---------------------------------------------------------------

def order_item_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: ordered title and amount lists, line count and strict total."""
    return summaries.order_item_summaries(load_typed(spark, folder).items)


def order_item_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: printed amounts and short titles joined with '; ', and a count."""
    return summaries.order_item_concat(load_typed(spark, folder).items)


def order_memos_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: list-style memo in milliunits and in dollars."""
    return summaries.order_memos_list(load_typed(spark, folder).items)


def order_memos_bracket(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: bracket-style memo with amounts as the export printed them."""
    return summaries.order_memos_bracket(load_typed(spark, folder).items)


def order_memos_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: the single line's full title, or '(n items)'."""
    return summaries.order_memos_count(load_typed(spark, folder).items)


def review_order_memos(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: flat review memo and dollar total."""
    return summaries.review_order_memos(load_typed(spark, folder).items)


# --- splits ------------------------------------------------------------------

def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: summed charges, promotions and shipping, and charge row count."""
    return splits.order_totals(load_typed(spark, folder).orders)


def adjustment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: the net shipping-less-promotions line, when not zero."""
    return splits.adjustment_lines(load_typed(spark, folder).orders)


def items_with_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Item lines whose order has an order row."""
    t = load_typed(spark, folder)
    return splits.items_with_order_rows(t.items, t.orders).select(
        "account_id", "file_id", "line_no", "order_id", "title", "item_total")


def items_without_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Item lines whose order has no order row (itemisation drops them)."""
    t = load_typed(spark, folder)
    return splits.items_without_order_rows(t.items, t.orders).select(
        "account_id", "file_id", "line_no", "order_id", "order_date", "item_total")


def order_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: item lines plus adjustment, their sum, a count memo and split lines."""
    t = load_typed(spark, folder)
    return splits.order_splits(t.items, t.orders)


def orders_with_split_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Orders billed as two or more charges, with each charge amount."""
    return splits.orders_with_split_charges(load_typed(spark, folder).orders)


# --- ledger filters ----------------------------------------------------------

def open_card_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Unapproved shop-card transactions."""
    return filters.open_card_charges(load_typed(spark, folder).ledger).select(
        "id", "account_id", "date", "amount", "account_name", "payee_name", "memo")


def uncategorized_non_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Shop-card transactions still uncategorised and not transfers."""
    return filters.uncategorized_non_transfers(load_typed(spark, folder).ledger).select(
        "id", "account_id", "date", "amount", "category_name", "approved")


def ledger_read_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: earliest item date and that date less 7 and 10 days."""
    return filters.ledger_read_bounds(load_typed(spark, folder).items)


def ledger_since_bound(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions on or after their account's earliest item date less 7 days."""
    t = load_typed(spark, folder)
    return filters.since_bound(t.ledger, t.items, 7).select("id", "account_id", "date", "amount")


# --- joins -------------------------------------------------------------------

def attach_summary_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows with their order's list-style memo; rows without items drop."""
    t = load_typed(spark, folder)
    return annotate.memo_order_rows(t.items, t.orders, "list", "inner").select(
        "account_id", "file_id", "line_no", "order_id", "order_date", "total_charged", "memo")


def attach_summary_left(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows with their order's bracket-style memo, null when no items."""
    t = load_typed(spark, folder)
    return annotate.memo_order_rows(t.items, t.orders, "bracket", "left").select(
        "account_id", "file_id", "line_no", "order_id", "order_date", "total_charged", "memo")


def match_by_amount_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction with every equal-amount order row of its account."""
    t = load_typed(spark, folder)
    return matching.match_by_amount(t.ledger, t.orders, "inner")


def match_by_amount_left(spark: SparkSession, folder: str) -> DataFrame:
    """Like the inner amount match, keeping unpaired transactions."""
    t = load_typed(spark, folder)
    return matching.match_by_amount(t.ledger, t.orders, "left")


def match_in_date_window(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-amount order rows dated within five days; unpaired kept."""
    t = load_typed(spark, folder)
    return matching.match_in_window(t.ledger, t.orders, 5)


def match_splits_by_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction with every order split whose line sum equals it."""
    t = load_typed(spark, folder)
    return matching.match_splits(t.ledger, splits.order_splits(t.items, t.orders))


def orders_without_charge(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows no equal-amount shop-card charge within five days explains."""
    t = load_typed(spark, folder)
    charges = t.ledger.where(filters.shop_card())
    return matching.orders_without_charge(t.orders, charges, 5)


def near_amount_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Open charges no order equals, with the unpaid order nearest in amount."""
    t = load_typed(spark, folder)
    return matching.near_amount_matches(filters.open_card_charges(t.ledger), t.orders,
                                        t.ledger.where(filters.shop_card()))


def gift_card_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows paid wholly by gift card or points; they expect no card charge."""
    return filters.gift_card_orders(load_typed(spark, folder).orders, load_tables(spark, folder).report_orders)


def missing_export_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods an account still has to export, since open charges fall in them."""
    t = load_tables(spark, folder)
    return checks.missing_export_periods(filters.open_card_charges(current_ledger(t.ledger_txns)), t.report_files)


def orders_paid_in_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that two or three charges paid together, where no single one did."""
    t = load_typed(spark, folder)
    return part_payments.orders_paid_in_parts(t.orders, t.ledger.where(filters.shop_card()))


def itemize_charges_in_parts(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of each order that several charges paid, divided among those charges."""
    t = load_typed(spark, folder)
    payments = part_payments.orders_paid_in_parts(t.orders, t.ledger.where(filters.shop_card()))
    return itemized_parts.itemize_charges_in_parts(payments, splits.order_splits(t.items, t.orders))


def one_to_one_charge_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Charges assigned to order rows one to one, nearest date first."""
    t = load_typed(spark, folder)
    return matching.one_to_one_assignment(t.ledger.where(filters.shop_card()), t.orders, 5)


# --- memo matching and its updates -----------------------------------------

def annotate_and_flag_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Open shop-card charges with each equal-amount order's memo; unmatched flagged."""
    t = load_typed(spark, folder)
    return annotate.annotate_and_flag(t.items, t.orders, t.ledger)


def annotate_matched_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Open shop-card charges with each equal-amount order's dollar memo."""
    t = load_typed(spark, folder)
    return annotate.annotate_matched(t.items, t.orders, t.ledger)


def annotate_charges_in_window(spark: SparkSession, folder: str) -> DataFrame:
    """Open shop-card charges matched within five days, bracket memos, flags."""
    t = load_typed(spark, folder)
    return annotate.annotate_in_window(t.items, t.orders, t.ledger, 5)


def itemize_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Uncategorised shop-card charges split into an equal order's lines."""
    t = load_typed(spark, folder)
    return annotate.itemize_charges(t.items, t.orders, t.ledger)


def _annotations(spark: SparkSession, folder: str):
    t = load_typed(spark, folder)
    return t, annotate.annotate_and_flag(t.items, t.orders, t.ledger)


def _single_annotations(spark: SparkSession, folder: str):
    t = load_typed(spark, folder)
    return t, annotate.annotate_once(t.items, t.orders, t.ledger)


def review_view_dollars(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed memo updates as date, dollars spent and memo."""
    return annotate.review_view_dollars(_annotations(spark, folder)[1])


def ambiguous_charge_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Open charges equal to two or more orders."""
    t = load_typed(spark, folder)
    return annotate.ambiguous_charge_matches(t.items, t.orders, t.ledger)


def changed_memo_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Unambiguous updates that would change the current ledger."""
    t, a = _single_annotations(spark, folder)
    return annotate.changed_memo_updates(a, t.ledger)


def build_update_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Batched JSON update documents per account (500 per batch)."""
    return annotate.build_update_payloads(_single_annotations(spark, folder)[1], 500)


def apply_ledger_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The current ledger with unambiguous memo and flag updates merged by id."""
    t, a = _single_annotations(spark, folder)
    return annotate.apply_ledger_updates(a, t.ledger)


def publish_itemized_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Splits the ledger does not hold yet, as JSON documents per account (a dry run)."""
    t = load_typed(spark, folder)
    return annotate.publish_itemized_updates(annotate.itemize_charges(t.items, t.orders, t.ledger), t.ledger)


def match_coverage_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and month: charges matched once, ambiguously, or not."""
    return annotate.match_coverage_by_account(_single_annotations(spark, folder)[1])


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: lines and rows loaded, charges considered and updated."""
    raw = load_tables(spark, folder)
    t = typed_inputs(raw)
    a = annotate.annotate_once(t.items, t.orders, t.ledger)
    return annotate.run_counts(raw, t.items, t.orders, a)


def reconcile_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Annotations straight from unparsed exports and ledger responses (table
    ``landed_files``); typed tables, quarantine and updates go to a new shared folder."""
    return landed.reconcile_landed_files(read_table(spark, folder, "landed_files"), scratch_path(spark, "landed"))


# --- combination search ------------------------------------------------------

def recent_items_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's 30 newest priced item lines, position 0 the newest."""
    from .operators.combinations import recent_items
    return recent_items(load_typed(spark, folder).items, 30)


def explain_charges_by_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Unapproved charges with each set of up to 3 recent items summing to them."""
    t = load_typed(spark, folder)
    return suggest.explain_charges_by_combinations(t.items, t.ledger, 3)


def explain_past_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Open shop-card charges of any age with each set of up to 3 items of the
    15 days before that adds up to them."""
    t = load_typed(spark, folder)
    transfer = F.coalesce(F.col("payee_name").contains("Transfer"), F.lit(False))
    return past_items.explain_past_charges(t.items, filters.open_card_charges(t.ledger).where(~transfer))


def unexplained_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Unapproved charges no set of up to 3 recent items adds up to."""
    t = load_typed(spark, folder)
    return suggest.unexplained_charges(t.items, t.ledger, 3)


def explain_partial_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Open charges equal to part of one order, by sets of its lines."""
    from .operators.combinations import explain_partial_charges as partial
    t = load_typed(spark, folder)
    return partial(t.items, t.orders, t.ledger, 5, 3)


def cascade_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Each open shop-card charge with the first rule that explains it."""
    t = load_typed(spark, folder)
    return suggest.cascade_reconcile(t.items, t.orders, t.ledger)


def _as_of(ledger: DataFrame):
    """The run's reference date: the latest transaction date in the current
    ledger (the day the data describes), so repeated runs agree."""
    return ledger.agg(F.max("date").alias("d")).first()["d"]


def suggest_item_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Recent open card charges with every set of up to 3 recent items summing to them."""
    t = load_typed(spark, folder)
    return suggest.suggest_item_combinations(t.items, t.ledger, _as_of(t.ledger))


def find_combinations_for_charge(spark: SparkSession, folder: str) -> DataFrame:
    """Search up to five items for the largest open shop-card charge of the
    account with the most open shop-card charges (ties to smaller ids)."""
    t = load_typed(spark, folder)
    charges = filters.open_card_charges(t.ledger)
    busiest = (charges.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), F.col("account_id")).first())
    if busiest is None:
        return suggest.find_combinations_for_charge(t.items, -1, 0, 5)
    pick = (charges.where(F.col("account_id") == busiest["account_id"])
            .orderBy(F.col("amount").asc(), F.col("id")).first())
    return suggest.find_combinations_for_charge(t.items, busiest["account_id"],
                                                pick["amount"], 5)


def recurring_shop_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriptions: equal card charges in three or more successive months with no order behind them."""
    t = load_typed(spark, folder)
    return recurring.recurring_shop_charges(_card_charges(spark, folder, t.ledger), t.orders)


def _card_charges(spark: SparkSession, folder: str, ledger: DataFrame) -> DataFrame:
    """Shop-card transactions of saved responses and of the ledger's own register."""
    register = read_table(spark, folder, "ledger_register").withColumn("date", parse_iso_date("date"))
    return ledger.unionByName(register, allowMissingColumns=True).where(filters.shop_card())


def double_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Card charges for an order that another charge has already paid, to ask the money back."""
    t = load_typed(spark, folder)
    return statements.double_charges(_card_charges(spark, folder, t.ledger), t.orders)


def monthly_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and month: ordered, charged, and what explains the difference."""
    t = load_typed(spark, folder)
    return statements.monthly_statement(t.ledger.where(filters.shop_card()), t.orders)


# --- checks and statistics ---------------------------------------------------

def split_sum_check(spark: SparkSession, folder: str) -> DataFrame:
    """Split transactions whose lines do not add up to the amount."""
    return checks.split_sum_check(load_typed(spark, folder).ledger)


def order_total_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose charged total differs from items plus shipping less promotions."""
    t = load_typed(spark, folder)
    return checks.order_total_consistency(t.items, t.orders)


def duplicate_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines repeated inside one export file."""
    return checks.duplicate_export_lines(load_tables(spark, folder).report_items)


def changed_orders_between_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose lines differ between their two newest exports."""
    t = load_tables(spark, folder)
    return checks.changed_orders_between_exports(t.report_files, t.report_items)


def ledger_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction: versions, first and last seen, approval, deletion, category changes."""
    return checks.ledger_version_changes(load_tables(spark, folder).ledger_txns)


def charge_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: days from order to charge at the 50th, 90th and 99th percentiles."""
    t = load_typed(spark, folder)
    return stats.charge_lag_quantiles(t.orders, t.ledger)


def charge_lag_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Matched charges per day difference from order to charge, over all accounts."""
    t = load_typed(spark, folder)
    return stats.charge_lag_histogram(t.orders, t.ledger)


def latest_report_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and kind: the newest period export and its line count."""
    t = load_tables(spark, folder)
    return reports.latest_report_per_account(t.report_files, t.report_items, t.report_orders)


def review_open_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Open charges of the default card over the 40 days before the latest
    transaction date, leaving out marketplace sellers (payee `Shop Marketplace`)."""
    t = load_typed(spark, folder)
    since = F.date_sub(F.lit(_as_of(t.ledger)), 40)
    return filters.review_open_charges(t.ledger, since, filters.DEFAULT_CARD, "Shop Marketplace")


def lookback_items(spark: SparkSession, folder: str) -> DataFrame:
    """Item lines of the week before the latest item order date."""
    t = load_typed(spark, folder)
    as_of = t.items.agg(F.max("order_date").alias("d")).first()["d"]
    return filters.lookback_items(t.items, as_of, 7).select(
        "account_id", "file_id", "line_no", "order_id", "order_date", "item_total")


# --- learned suggestions -----------------------------------------------------

def learn_charge_category(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested categories for open uncategorised charges with one order."""
    from .operators.learning import learn_charge_category as learn
    t = load_typed(spark, folder)
    return learn(t.items, t.orders, t.ledger)


def learn_match_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Learned probability that each candidate order explains its charge."""
    from .operators.learning import learn_match_likelihood as learn
    t = load_typed(spark, folder)
    return learn(t.items, t.orders, t.ledger)


def refund_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Shop-card refunds with the item lines whose price they return."""
    t = load_typed(spark, folder)
    return matching.refund_matches(t.ledger, t.items)


def monthly_category_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Approved shop-card spending per account, month and category."""
    return stats.monthly_category_spend(load_typed(spark, folder).ledger)


def stale_open_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Open shop-card charges two weeks or more old that nothing explains."""
    t = load_typed(spark, folder)
    return suggest.stale_open_charges(t.items, t.orders, t.ledger, _as_of(t.ledger), 14)
