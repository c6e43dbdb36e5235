"""Report jobs over a table directory.

Each function takes ``(spark, tables_dir)`` plus report parameters and returns
a lazy DataFrame; nothing is collected.  Defaults are the month and year the
standard month-end pack is run for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kakeibo.operators import balances, categories, gains, reports
from kakeibo.sources.tables import read_table

REPORT_MONTH = "2025-07"
REPORT_YEAR = 2025


def dashboard_summary(spark: SparkSession, tables_dir: str, month: str = REPORT_MONTH) -> DataFrame:
    return reports.dashboard_summary(read_table(spark, tables_dir, "ledger"), month)


def dashboard_summary_all_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dashboard_summary_all_months(read_table(spark, tables_dir, "ledger"))


def monthly_series(spark: SparkSession, tables_dir: str, year: int = REPORT_YEAR, view: str = "total") -> DataFrame:
    return reports.monthly_series(read_table(spark, tables_dir, "ledger"), year, view)


def monthly_series_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_series_all_years(read_table(spark, tables_dir, "ledger"))


def account_totals(spark: SparkSession, tables_dir: str, month: str = REPORT_MONTH, view: str = "total") -> DataFrame:
    return reports.account_totals(read_table(spark, tables_dir, "ledger"), month, view)


def account_totals_in_usd(
    spark: SparkSession, tables_dir: str, month: str = REPORT_MONTH, view: str = "total"
) -> DataFrame:
    return reports.account_totals_in_usd(
        read_table(spark, tables_dir, "ledger"), read_table(spark, tables_dir, "fx_rates"), month, view
    )


def account_month_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.account_month_flows(read_table(spark, tables_dir, "ledger"))


def period_summary(
    spark: SparkSession, tables_dir: str, month: str = REPORT_MONTH, segment: str = "total",
    currency: str = "ALL", exclude_transfer: bool = True,
) -> DataFrame:
    return reports.period_summary(read_table(spark, tables_dir, "ledger"), month, segment, currency, exclude_transfer)


def flow_breakdown(
    spark: SparkSession, tables_dir: str, month: str = REPORT_MONTH, segment: str = "total",
    currency: str = "ALL", exclude_transfer: bool = True,
) -> DataFrame:
    return reports.flow_breakdown(read_table(spark, tables_dir, "ledger"), month, segment, currency, exclude_transfer)


def gross_totals(spark: SparkSession, tables_dir: str, year: int = REPORT_YEAR, segment: str = "total") -> DataFrame:
    return reports.gross_totals(read_table(spark, tables_dir, "ledger"), year, segment)


def list_entries(
    spark: SparkSession, tables_dir: str, month: str = REPORT_MONTH, segment: str = "total",
    currency: str = "ALL", exclude_transfer: bool = True,
) -> DataFrame:
    return reports.list_entries(read_table(spark, tables_dir, "ledger"), month, segment, currency, exclude_transfer)


def currency_exposure_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.currency_exposure_by_month(read_table(spark, tables_dir, "ledger"))


def currency_positions_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, fx, crypto = (read_table(spark, tables_dir, name) for name in ("ledger", "fx_rates", "crypto_rates"))
    return balances.currency_positions_by_month(ledger, fx, crypto)


def reconcile_month_end_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balances.reconcile_month_end_balances(read_table(spark, tables_dir, "ledger"))


def account_balances_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balances.account_balances_by_month(read_table(spark, tables_dir, "ledger"))


def match_manual_to_imported(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balances.match_manual_to_imported(read_table(spark, tables_dir, "ledger"))


def suggest_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.suggest_categories(read_table(spark, tables_dir, "ledger"))


def realised_gains_by_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gains.realised_gains_by_sale(read_table(spark, tables_dir, "ledger"))


def realised_gains_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly gains report: proceeds minus cost per year and currency."""
    return gains.gains_by_year(realised_gains_by_sale(spark, tables_dir))
