"""Rate jobs over a table directory: landing, monthly averages, merges and the monthly sync."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kakeibo.functions.codes import PRICED_COINS, STABLECOINS
from kakeibo.functions.dates import add_months, utc_instant
from kakeibo.operators import pricing as P
from kakeibo.operators import rates as R
from kakeibo.session import stored
from kakeibo.sources import providers
from kakeibo.sources.schemas import CRYPTO_RATE_FIELDS, FX_RATE_FIELDS
from kakeibo.sources.tables import empty_table, read_optional, read_table, write_ledger_by_month

# The 2025 backfill grid: currencies and inclusive month range.
BACKFILL_CURRENCIES = ["USD", "EUR", "GBP", "IDR", "EGP", "AED", "TWD"]
BACKFILL_MONTHS = ("2025-01", "2025-10")
MATRIX_YEAR = 2025
MATRIX_SYMBOLS = ["USD", "EUR", "GBP", "TWD", "IDR"]
TABLE_SYMBOLS = ["USD", "EUR", "BTC", "ETH"]
# A mid-month run date: the month it falls in has not ended yet.
MID_MONTH_AS_OF = dt.date(2025, 11, 15)


def _t(spark, tables_dir, *names):
    return [read_table(spark, tables_dir, n) for n in names]


def land_fx_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    (responses,) = _t(spark, tables_dir, "provider_responses")
    return providers.land_fx_quotes(responses)


def land_crypto_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    (responses,) = _t(spark, tables_dir, "provider_responses")
    return providers.land_crypto_ticks(responses)


def provider_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    (responses,) = _t(spark, tables_dir, "provider_responses")
    return providers.provider_failure_report(responses)


def fx_monthly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    (quotes,) = _t(spark, tables_dir, "fx_quotes")
    return R.fx_monthly_average(quotes)


def fx_monthly_average_reciprocal(spark: SparkSession, tables_dir: str) -> DataFrame:
    (quotes,) = _t(spark, tables_dir, "fx_quotes")
    return R.fx_monthly_average(quotes, method="mean_reciprocal").drop("days")


def fx_average_with_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    (quotes,) = _t(spark, tables_dir, "fx_quotes")
    return R.fx_average_with_fallback(quotes)


def cross_rates_from_eur(spark: SparkSession, tables_dir: str) -> DataFrame:
    (quotes,) = _t(spark, tables_dir, "fx_quotes")
    return R.cross_rates(quotes)


def month_end_rates(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    (quotes,) = _t(spark, tables_dir, "fx_quotes")
    return R.month_end_rates(quotes, as_of)


def month_end_rates_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date = MID_MONTH_AS_OF) -> DataFrame:
    """Month-end rates as a sync run on ``as_of`` sees them: its own month falls back to the month before."""
    return month_end_rates(spark, tables_dir, as_of)


def crypto_monthly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    (ticks,) = _t(spark, tables_dir, "crypto_ticks")
    return R.crypto_monthly_average(ticks)


def crypto_jpy_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    crypto, fx = _t(spark, tables_dir, "crypto_rates", "fx_rates")
    return R.crypto_jpy_rates(crypto, fx)


def _backfill_grid(spark):
    return R.grid_frame(spark, R.month_grid(BACKFILL_CURRENCIES, *BACKFILL_MONTHS))


def rate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    (fx,) = _t(spark, tables_dir, "fx_rates")
    return R.rate_gaps(fx, _backfill_grid(spark))


def upsert_fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    fx, quotes = _t(spark, tables_dir, "fx_rates", "fx_quotes")
    return R.upsert_fx_rates(fx, quotes)


def upsert_crypto_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    crypto, ticks = _t(spark, tables_dir, "crypto_rates", "crypto_ticks")
    return R.upsert_crypto_rates(crypto, ticks)


def peg_stablecoins(spark: SparkSession, tables_dir: str) -> DataFrame:
    (fx,) = _t(spark, tables_dir, "fx_rates")
    return R.peg_stablecoins(fx)


def carry_forward_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    (fx,) = _t(spark, tables_dir, "fx_rates")
    return R.carry_forward_rates(fx)


def backfill_fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    fx, quotes = _t(spark, tables_dir, "fx_rates", "fx_quotes")
    table, _ = R.backfill_fx_rates(fx, quotes, _backfill_grid(spark))
    return table


def run_backfill_fx_rates(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the backfilled fx table to ``out_dir``/fx_rates; return the grid cells still without a rate."""
    fx, quotes = _t(spark, tables_dir, "fx_rates", "fx_quotes")
    table, _ = R.backfill_fx_rates(fx, quotes, _backfill_grid(spark))
    table.write.mode("overwrite").parquet(f"{out_dir}/fx_rates")
    written = spark.read.parquet(f"{out_dir}/fx_rates")
    return R.rate_gaps(written, _backfill_grid(spark))


def currency_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, fx, crypto = _t(spark, tables_dir, "ledger", "fx_rates", "crypto_rates")
    master = read_optional(spark, tables_dir, "currency_master")
    return R.currency_universe(master, ledger, fx, crypto)


def rate_matrix(spark: SparkSession, tables_dir: str, year: int = MATRIX_YEAR,
                symbols: list[str] = MATRIX_SYMBOLS) -> DataFrame:
    (fx,) = _t(spark, tables_dir, "fx_rates")
    return R.rate_matrix(fx, year, symbols)


def rate_matrix_all_currencies(spark: SparkSession, tables_dir: str, year: int = MATRIX_YEAR) -> DataFrame:
    """A year's monthly rates of every stored currency, one row per currency and month."""
    (fx,) = _t(spark, tables_dir, "fx_rates")
    return R.rates_of_year(fx, year)


def run_rate_matrix(spark: SparkSession, tables_dir: str, out_dir: str, year: int = MATRIX_YEAR) -> list[str]:
    """Write the year's rates to ``out_dir``/rate_matrix, a column for every stored currency; return their codes."""
    (fx,) = _t(spark, tables_dir, "fx_rates")
    matrix = R.rate_matrix(fx, year)
    matrix.write.mode("overwrite").parquet(f"{out_dir}/rate_matrix")
    return matrix.columns[1:]


def rate_table(spark: SparkSession, tables_dir: str, year: int = MATRIX_YEAR, symbols: list[str] = TABLE_SYMBOLS,
               mode: str = "avg") -> DataFrame:
    fx, crypto = _t(spark, tables_dir, "fx_rates", "crypto_rates")
    return R.rate_table(fx, crypto, year, symbols, mode)


def rate_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    fx, quotes = _t(spark, tables_dir, "fx_rates", "fx_quotes")
    return R.rate_drift_check(fx, quotes)


def rebuild_rates_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole monthly rate history from the landed provider replies alone."""
    (responses,) = _t(spark, tables_dir, "provider_responses")
    return R.rebuilt_rates(providers.land_fx_quotes(responses, "fetched_at"), providers.land_crypto_ticks(responses))


def run_rebuild_rates(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the rate tables rebuilt from replies to ``out_dir``; return the replies that gave nothing, with reasons."""
    (responses,) = _t(spark, tables_dir, "provider_responses")
    rebuilt = stored(rebuild_rates_from_responses(spark, tables_dir), "rebuilt-rates").withColumn("rate", R.to_rate(F.col("jpy_rate")))
    fiat = rebuilt.where((F.col("source") != "coin_chart") & F.col("rate").isNotNull())
    fiat.select(F.col("symbol").alias("currency"), "month_start", F.col("rate").alias("rate_month_avg"), F.col("rate").alias("rate_ttm"),
                "source").write.mode("overwrite").parquet(f"{out_dir}/fx_rates")
    R.upsert_crypto_rates(empty_table(spark, "crypto_rates"), providers.land_crypto_ticks(responses)).write.mode(
        "overwrite").parquet(f"{out_dir}/crypto_rates")
    return providers.unusable_replies(responses)


# --- the monthly sync ------------------------------------------------------------

def sync_rates(fx_rates: DataFrame, crypto_rates: DataFrame, snapshots: DataFrame, ticks: DataFrame,
               master: DataFrame | None, ledger: DataFrame, months: list[dt.date],
               as_of: dt.date | None = None) -> dict[str, DataFrame]:
    """Refresh the rates of consecutive ``months`` as known on ``as_of``, then revalue their ledger rows.

    Steps: fiat month-end rates from EUR replies for the fiat codes of the
    currency universe (both rate columns, source 'month_end'); coin monthly
    means for BTC and ETH; USDT and USDC pegged to USD; the ledger's rows of
    those months revalued from the new tables.  A step without input for a month
    leaves that month's rows as they were.

    Returns the new ``fx_rates`` and ``crypto_rates``, ``ledger`` (only the rows
    of the months, the ones to rewrite, with ``revalued``), a ``report`` of every
    rate stored and the rows revalued, and ``too_large``: rates that do not fit
    their column and were not stored.
    """
    spark = ledger.sparkSession
    first, end = months[0], add_months(months[-1], 1)
    synced = F.col("month_start").isin(months)
    universe = stored(R.currency_universe(master, ledger, fx_rates, crypto_rates), "universe")

    ends = reduce(DataFrame.unionByName, [R.snapshot_month_end_rates(snapshots, m, as_of) for m in months])
    fiat = ends.join(universe.where("kind = 'fiat'"), "currency", "left_semi").select("currency", "month_start", "rate")
    cut = min(end, as_of + dt.timedelta(days=1)) if as_of is not None else end
    since, until = (utc_instant(dt.datetime.combine(day, dt.time())) for day in (first, cut))
    coins = universe.where((F.col("kind") == "crypto") & F.col("currency").isin(PRICED_COINS))
    means = R.crypto_monthly_average(ticks.where((F.col("ts") >= since) & (F.col("ts") < until)
                                                 & F.col("symbol").isin(PRICED_COINS)))
    means = means.select(F.col("symbol").alias("currency"), "month_start", F.col("usd_month_avg").alias("rate"))
    found = fiat.withColumn("step", F.lit("fiat")).unionByName(
        means.join(coins, "currency", "left_semi").withColumn("step", F.lit("crypto")))
    found = stored(found.withColumn("stored", R.to_rate(F.col("rate"))), "synced-rates")
    fits = found.where(F.col("stored").isNotNull())

    fiat = fits.where("step = 'fiat'").select("currency", "month_start", F.col("stored").alias("rate_month_avg"),
                                              F.col("stored").alias("rate_ttm"), F.lit("month_end").alias("source"))
    coin = fits.where("step = 'crypto'").select(F.col("currency").alias("symbol"), "month_start",
                                                F.col("stored").alias("usd_month_avg"))
    month_fx = stored(R.peg_stablecoins(R.upsert(fx_rates.select(*FX_RATE_FIELDS).where(synced), fiat, R.FX_KEY)),
                      "month-fx-rates")
    month_crypto = stored(R.upsert(crypto_rates.select(*CRYPTO_RATE_FIELDS).where(synced), coin, R.CRYPTO_KEY),
                          "month-crypto-rates")
    rows = ledger.where((F.col("trade_date") >= F.lit(first)) & (F.col("trade_date") < F.lit(end)))
    revalued = P.revalue(rows, month_fx, month_crypto)

    usd_months = month_fx.where("currency = 'USD'").select("month_start")
    pegs = month_fx.where(F.col("currency").isin(STABLECOINS)).join(usd_months, "month_start", "left_semi")
    counts = revalued.where("revalued").groupBy(F.trunc("trade_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("rows_revalued"))
    spine = spark.createDataFrame([(m,) for m in months], "month_start date")
    rates = fits.select("month_start", "step", F.col("currency").alias("symbol"), F.col("stored").alias("rate")).unionByName(
        pegs.select("month_start", F.lit("peg").alias("step"), F.col("currency").alias("symbol"),
                    F.col("rate_month_avg").alias("rate")))
    report = rates.select("month_start", "step", "symbol", F.col("rate").cast("double").alias("rate"),
                          F.lit(None).cast("bigint").alias("rows_revalued")).unionByName(
        spine.join(counts, "month_start", "left").select(
            "month_start", F.lit("revalue").alias("step"), F.lit("").alias("symbol"),
            F.lit(None).cast("double").alias("rate"), F.coalesce("rows_revalued", F.lit(0)).alias("rows_revalued")))
    return {
        "fx_rates": fx_rates.select(*FX_RATE_FIELDS).where(~synced).unionByName(month_fx),
        "crypto_rates": crypto_rates.select(*CRYPTO_RATE_FIELDS).where(~synced).unionByName(month_crypto),
        "ledger": revalued, "report": report,
        "too_large": found.where(F.col("stored").isNull()).select("month_start", "step", F.col("currency").alias("symbol"), "rate"),
    }


def previous_and_current_month(as_of: dt.date) -> list[dt.date]:
    """The first days of the months a daily sync refreshes for ``as_of``."""
    return [add_months(as_of, -1), add_months(as_of, 0)]


def _synced(spark: SparkSession, tables_dir: str, months: list[dt.date], as_of: dt.date | None,
            registry: bool = True) -> dict[str, DataFrame]:
    fx, crypto, snapshots, ticks, ledger = _t(
        spark, tables_dir, "fx_rates", "crypto_rates", "eur_snapshots", "crypto_ticks", "ledger")
    master = read_optional(spark, tables_dir, "currency_master") if registry else None
    return sync_rates(fx, crypto, snapshots, ticks, master, ledger, months, as_of)


def sync_monthly_rates(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """What a sync stores for the previous and the current month, by step.

    Without ``as_of`` it runs as of the day of the latest snapshot.
    """
    if as_of is None:
        (snapshots,) = _t(spark, tables_dir, "eur_snapshots")
        as_of = snapshots.agg(F.max("quote_date")).first()[0] or dt.date.today()
    return _synced(spark, tables_dir, previous_and_current_month(as_of), as_of)["report"]


def sync_monthly_rates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sync's report as of a day in the middle of a month."""
    return sync_monthly_rates(spark, tables_dir, MID_MONTH_AS_OF)


def sync_chosen_month(spark: SparkSession, tables_dir: str, month: str = "2025-07") -> DataFrame:
    """One past month's ledger rows after syncing its rates, without a currency registry."""
    rows = _synced(spark, tables_dir, [dt.date.fromisoformat(f"{month}-01")], None, registry=False)["ledger"]
    return rows.select("id", "currency", "rate", "jpy_amount")


def run_sync_monthly_rates(spark: SparkSession, tables_dir: str, out_dir: str, as_of: dt.date | None = None,
                           month: str | None = None) -> DataFrame:
    """Sync ``month``, or the previous and current month of ``as_of``; return the written report.

    Writes the whole new rate tables, the report, the rates too large to store,
    and the ledger rows of the synced months only, partitioned by month.
    """
    months = [dt.date.fromisoformat(f"{month}-01")] if month else previous_and_current_month(as_of)
    out = _synced(spark, tables_dir, months, as_of)
    write_ledger_by_month(out["ledger"], f"{out_dir}/ledger")
    for name in ("fx_rates", "crypto_rates", "report", "too_large"):
        out[name].write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/report")


def run_upsert_fx_rates(spark: SparkSession, tables_dir: str, out_dir: str) -> int:
    """Write fx_rates with the monthly means upserted to ``out_dir``/fx_rates; return its row count.

    Means too large to store go to ``out_dir``/too_large instead.
    """
    R.means_too_large(fx_monthly_average(spark, tables_dir), "rate").write.mode("overwrite").parquet(f"{out_dir}/too_large")
    return _write_counted(upsert_fx_rates(spark, tables_dir), f"{out_dir}/fx_rates")


def run_upsert_crypto_rates(spark: SparkSession, tables_dir: str, out_dir: str) -> int:
    """Write crypto_rates with the monthly coin means upserted to ``out_dir``/crypto_rates; return its row count.

    Means too large to store go to ``out_dir``/too_large instead.
    """
    R.means_too_large(crypto_monthly_average(spark, tables_dir), "usd_month_avg").write.mode("overwrite").parquet(
        f"{out_dir}/too_large")
    return _write_counted(upsert_crypto_rates(spark, tables_dir), f"{out_dir}/crypto_rates")


def run_peg_stablecoins(spark: SparkSession, tables_dir: str, out_dir: str) -> int:
    """Write fx_rates with USDT and USDC pegged to USD to ``out_dir``/fx_rates; return its row count."""
    return _write_counted(peg_stablecoins(spark, tables_dir), f"{out_dir}/fx_rates")


def _write_counted(df: DataFrame, path: str) -> int:
    rows = Observation("rows")
    df.observe(rows, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
    return int(rows.get["n"])
