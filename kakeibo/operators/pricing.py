"""Valuing transactions in yen from the monthly rate tables.

The rate tables are keyed by (currency, month) and so grow with the calendar
and the currency list, never with the ledger.  Each row looks them up
directly, one plain lookup per table (own rate, USD rate, coin USD mean), and
the table rate is computed per row.  Every lookup side is then a filtered scan
of a small Parquet table, whose size Spark knows: it is broadcast while under
``spark.sql.autoBroadcastJoinThreshold`` and joined by shuffle past it, so the
ledger streams past the rates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kakeibo.functions.codes import PRICED_COINS, USD_GROUP, label_segment, normalize_currency
from kakeibo.functions.dates import month_label, month_start, parse_trade_date
from kakeibo.functions.ledger import SUM_TYPE, rate_product, yen
from kakeibo.operators.staging import dedup_staging

RATE_TYPE = "decimal(20,8)"
SPECIAL_CODES = ["JPY"] + USD_GROUP + PRICED_COINS


def usd_rates(fx_rates: DataFrame, column: str = "rate_month_avg") -> DataFrame:
    """(month_start, usd): the USD row of each month."""
    return fx_rates.where(F.col("currency") == "USD").select("month_start", F.col(column).alias("usd"))


def coin_yen_rates(crypto_rates: DataFrame, fx_rates: DataFrame, column: str = "rate_month_avg") -> DataFrame:
    """(symbol, month_start, jpy_rate): a coin's USD mean × that month's USD rate, to 8 places.

    A month without a USD row gives no rate.
    """
    return crypto_rates.join(usd_rates(fx_rates, column), "month_start").select(
        "symbol", "month_start",
        rate_product(F.col("usd_month_avg"), F.col("usd")).try_cast(RATE_TYPE).alias("jpy_rate"),
    )


def table_rates(fx_rates: DataFrame, crypto_rates: DataFrame) -> DataFrame:
    """(currency, month_start, table_rate) for every code the tables can price, as one table.

    USD, USDT and USDC take USD's monthly rate; BTC and ETH the coin's USD mean
    times it; other codes their own row.  JPY is 1 and is not listed.  Pricing
    itself uses ``with_rate_lookups`` instead; this table is for inspection.
    """
    usd = usd_rates(fx_rates)
    pegged = usd.select(F.explode(F.array(*[F.lit(c) for c in USD_GROUP])).alias("currency"), "month_start",
                        F.col("usd").alias("table_rate"))
    coins = coin_yen_rates(crypto_rates.where(F.col("symbol").isin(PRICED_COINS)), fx_rates).select(
        F.col("symbol").alias("currency"), "month_start", F.col("jpy_rate").alias("table_rate"))
    own = fx_rates.where(~F.col("currency").isin(SPECIAL_CODES)).select(
        "currency", "month_start", F.col("rate_month_avg").alias("table_rate"))
    return pegged.unionByName(coins).unionByName(own)


def with_rate_lookups(rows: DataFrame, currency: Column, month: Column, fx_rates: DataFrame,
                      crypto_rates: DataFrame) -> DataFrame:
    """``rows`` plus ``_usd``, ``_own``, ``_coin`` (yen per coin) and ``_coin_large`` for ``currency`` in ``month``.

    ``_coin_large`` marks a coin rate that exists but is too large to store.

    Three left joins, each against a filtered scan of one rate table, so each
    lookup side keeps the size statistics Spark uses to broadcast it.
    """
    usd = fx_rates.where(F.col("currency") == "USD").select(
        F.col("month_start").alias("_lm"), F.col("rate_month_avg").alias("_usd"))
    own = fx_rates.select(F.col("currency").alias("_lc"), F.col("month_start").alias("_lm"),
                          F.col("rate_month_avg").alias("_own"))
    coin = crypto_rates.where(F.col("symbol").isin(PRICED_COINS)).select(
        F.col("symbol").alias("_lc"), F.col("month_start").alias("_lm"), F.col("usd_month_avg").alias("_coin_usd"))
    keyed = rows.withColumn("_lc", currency).withColumn("_lm", month)
    joined = keyed.join(usd, "_lm", "left").join(own, ["_lc", "_lm"], "left").join(coin, ["_lc", "_lm"], "left")
    known = F.col("_coin_usd").isNotNull() & F.col("_usd").isNotNull()
    joined = joined.withColumn("_coin", rate_product(F.col("_coin_usd"), F.col("_usd")))
    return joined.withColumn("_coin_large", known & F.col("_coin").try_cast(RATE_TYPE).isNull()).drop("_lc", "_lm", "_coin_usd")


def table_rate(currency: Column) -> Column:
    """The unrounded table rate of a row that carries ``with_rate_lookups`` columns (NULL when none)."""
    return (
        F.when(currency == "JPY", F.lit(1).cast(RATE_TYPE))
        .when(currency.isin(USD_GROUP), F.col("_usd"))
        .when(currency.isin(PRICED_COINS), F.col("_coin"))
        .otherwise(F.when(~currency.isin(SPECIAL_CODES), F.col("_own")))
    )


def with_table_rate(ledger: DataFrame, fx_rates: DataFrame, crypto_rates: DataFrame) -> DataFrame:
    """Ledger rows plus ``table_rate``, unrounded, for their currency and trade month (NULL when none)."""
    looked_up = with_rate_lookups(ledger, F.col("currency"), month_start(F.col("trade_date")), fx_rates, crypto_rates)
    return looked_up.withColumn("table_rate", table_rate(F.col("currency"))).drop(
        "_usd", "_own", "_coin", "_coin_large")


def revalue(ledger: DataFrame, fx_rates: DataFrame, crypto_rates: DataFrame, recalc: bool = True) -> DataFrame:
    """Ledger with rate and jpy_amount recomputed from the table rates.

    Where a table rate exists and (``recalc`` or the stored rate is NULL) the
    rate becomes it to 8 places and jpy_amount = round(amount × rate, 4) with the
    unrounded rate; other rows are unchanged, and so are rows whose new rate or
    yen amount would be too large to store.  Adds ``revalued``, true for rows
    whose values were replaced.
    """
    priced = with_table_rate(ledger, fx_rates, crypto_rates)
    value = yen(F.col("amount"), F.col("table_rate"))
    apply = F.col("table_rate").try_cast(RATE_TYPE).isNotNull() & (F.col("amount").isNull() | value.isNotNull())
    if not recalc:
        apply = apply & F.col("rate").isNull()
    new_rate = F.when(apply, F.col("table_rate").try_cast(RATE_TYPE)).otherwise(F.col("rate"))
    new_yen = F.when(apply, value).otherwise(F.col("jpy_amount"))
    cols = {c: F.col(c) for c in ledger.columns}
    cols["rate"] = new_rate
    cols["jpy_amount"] = new_yen
    return priced.select(*[v.alias(k) for k, v in cols.items()], apply.alias("revalued"))


def rate_missing_report(ledger: DataFrame, fx_rates: DataFrame, crypto_rates: DataFrame) -> DataFrame:
    """Per trade month and currency: rows with no table rate, their stored yen, and how many have no rate."""
    missing = with_table_rate(ledger.where(F.col("trade_date").isNotNull()), fx_rates, crypto_rates).where(
        F.col("table_rate").isNull())
    return missing.groupBy(month_label(F.col("trade_date")).alias("month"), "currency").agg(
        F.count(F.lit(1)).alias("rows_missing"),
        F.coalesce(F.sum("jpy_amount"), F.lit(0)).cast(SUM_TYPE).alias("jpy_stored"),
        F.count_if(F.col("rate").isNull()).alias("null_rate"),
    )


def revaluation_impact(ledger: DataFrame, fx_rates: DataFrame, crypto_rates: DataFrame) -> DataFrame:
    """Per trade month and currency: stored yen, yen after revaluation, and rows that would change."""
    before = ledger.where(F.col("trade_date").isNotNull()).withColumnRenamed("jpy_amount", "jpy_before")
    after = revalue(before.withColumn("jpy_amount", F.col("jpy_before")), fx_rates, crypto_rates)
    return after.groupBy(month_label(F.col("trade_date")).alias("month"), "currency").agg(
        F.coalesce(F.sum("jpy_before"), F.lit(0)).cast(SUM_TYPE).alias("jpy_before"),
        F.coalesce(F.sum("jpy_amount"), F.lit(0)).cast(SUM_TYPE).alias("jpy_after"),
        F.count_if(~F.col("jpy_amount").eqNullSafe(F.col("jpy_before"))).alias("changed"),
    )


def _first(*cols: Column) -> Column:
    return F.coalesce(*cols)


def price_csv_rows(staging: DataFrame, fx_rates: DataFrame, crypto_rates: DataFrame,
                   joined_categories: bool = False) -> DataFrame:
    """De-duplicated staged rows normalised and valued as the CSV commit stores them.

    Precedence of the stored rate and of the yen multiplier differs by code:

    ======================  ===========================  ===================
    currency                rate                         multiplier
    ======================  ===========================  ===================
    JPY                     supplied, 1                  supplied, 1
    USD, USDT, USDC         supplied, USD                supplied, USD
    BTC, ETH                coin, supplied, own, 1       supplied, coin
    other                   supplied, own, 1             supplied, own, 1
    ======================  ===========================  ===================

    The coin rate is rounded only where it is stored.  jpy_amount is the
    supplied yen amount, else round(amount × multiplier, 4), or 0 without a
    multiplier; it is NULL, and the row a reject, when it or the coin rate is
    too large to store.  Adds ``created`` (the staged load time) after the
    ledger columns.
    With ``joined_categories`` (the joined-name layout) category2_name holds
    ``category｜category2`` (or just the category) and category_name is NULL.
    """
    rows = dedup_staging(staging)
    td = parse_trade_date(F.col("trade_date"))
    rows = rows.select(
        "*", td.alias("_td"), month_start(td).alias("_m"),
        normalize_currency(F.col("currency"), "csv").alias("_ccy"),
    )
    rows = with_rate_lookups(rows, F.col("_ccy"), F.col("_m"), fx_rates, crypto_rates)

    ccy, supplied, one = F.col("_ccy"), F.col("rate"), F.lit(1).cast(RATE_TYPE)
    usd_rate, own_rate, coin_rate = F.col("_usd"), F.col("_own"), F.col("_coin")
    is_jpy, is_usd, is_coin = ccy == "JPY", ccy.isin(USD_GROUP), ccy.isin(PRICED_COINS)
    rate = (
        F.when(is_jpy, _first(supplied, one))
        .when(is_usd, _first(supplied, usd_rate))
        .when(is_coin & ~F.col("_coin_large"), _first(coin_rate, supplied, own_rate, one))
        .when(is_coin, coin_rate)
        .otherwise(_first(supplied, own_rate, one))
    )
    multiplier = (
        F.when(is_jpy, _first(supplied, one))
        .when(is_usd, _first(supplied, usd_rate))
        .when(is_coin, _first(supplied, coin_rate))
        .otherwise(_first(supplied, own_rate, one))
    )
    amount = F.coalesce(F.col("amount"), F.lit(0).cast("decimal(20,8)"))
    jpy = (
        F.when(is_coin & F.col("_coin_large"), F.lit(None).cast("decimal(20,4)"))
        .when(F.col("jpy_amount").isNotNull(), F.col("jpy_amount").try_cast("decimal(20,4)"))
        .when(multiplier.isNotNull(), yen(amount, multiplier))
        .otherwise(F.lit(0).cast("decimal(20,4)"))
    )

    def blank_null(c):
        return F.when(F.col(c) != "", F.col(c))

    if joined_categories:
        cat2 = F.col("category2")
        joined = F.concat(F.col("category_name"), F.when((cat2 != "") & cat2.isNotNull(), F.concat(F.lit("｜"), cat2))
                          .otherwise(F.lit("")))
        rows = rows.withColumn("category2", F.coalesce(joined, F.lit(""))).withColumn(
            "category_name", F.lit(None).cast("string"))
    out = {
        "trade_date": F.col("_td"),
        "account_name": F.coalesce(F.col("account_name"), F.lit("")),
        "flow_type": F.coalesce(F.upper(F.col("flow_type")), F.lit("")),
        "category_name": blank_null("category_name"),
        "category2_name": blank_null("category2"),
        "amount": amount,
        "currency": ccy,
        "rate": rate.try_cast(RATE_TYPE),
        "jpy_amount": jpy.cast("decimal(20,4)"),
        "content": F.coalesce(F.col("content"), F.lit("")),
        "memo": F.coalesce(F.col("memo"), F.lit("")),
        "source": F.lit("csv"),
        "source_hash": F.col("source_hash"),
        "segment": label_segment(F.col("segment"), accept_english=False),
        "created": F.col("created"),
    }
    return rows.select(*[v.alias(k) for k, v in out.items()])
