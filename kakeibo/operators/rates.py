"""Monthly rates from provider quotes and coin ticks, and the rate-table merges.

Quote tables grow with days × currencies and are reduced by aggregations
(map-side partial, then one shuffle on the small (currency, day) or
(currency, month) key).  Rate tables are keyed by (code, month) and are
merged with anti-join + union, the Parquet form of an upsert.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kakeibo.functions.codes import PRICED_COINS, STABLECOINS, normalize_currency
from kakeibo.functions.dates import add_months, before_last_day_midnight_utc, month_label, month_start, utc_day
from kakeibo.operators.pricing import RATE_TYPE, usd_rates
from kakeibo.session import stored
from kakeibo.sources.schemas import CRYPTO_RATE_FIELDS, FX_RATE_FIELDS

# Yen-based feeds in the order the fallback average tries them.
FEED_PRIORITY = ["timeseries", "convert", "historical", "sampled"]
FX_KEY = ["currency", "month_start"]
CRYPTO_KEY = ["symbol", "month_start"]


def is_valid_quote(c: Column) -> Column:
    """Finite and positive (NULL, NaN and infinities are not valid)."""
    return F.coalesce((c > 0) & ~F.isnan(c) & (c < F.lit(float("inf"))), F.lit(False))


def is_finite(c: Column) -> Column:
    return F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False))


def latest_daily_quotes(quotes: DataFrame) -> DataFrame:
    """One valid quote per (feed, base, currency, quote_date): latest fetched_at, then largest value."""
    valid = quotes.where(is_valid_quote(F.col("value")))
    return valid.groupBy("feed", "base", "currency", "quote_date").agg(
        F.max_by("value", F.struct("fetched_at", "value")).alias("value")
    )


def _yen_based(quotes: DataFrame) -> DataFrame:
    return quotes.where((F.col("base") == "JPY") & (F.col("currency") != "JPY"))


def fx_monthly_average(quotes: DataFrame, method: str = "reciprocal_mean", feed: str = "timeseries") -> DataFrame:
    """Yen per unit per currency and month from yen-based daily quotes of one feed.

    ``reciprocal_mean`` (default): mean over days of 1/value.
    ``mean_reciprocal``: 1 / mean(value), the alternative method.
    """
    daily = latest_daily_quotes(_yen_based(quotes).where(F.col("feed") == feed))
    grouped = daily.groupBy("currency", month_start(F.col("quote_date")).alias("month_start"))
    if method == "reciprocal_mean":
        return grouped.agg(F.avg(1 / F.col("value")).alias("rate"), F.count(F.lit(1)).alias("days"))
    if method == "mean_reciprocal":
        return grouped.agg((1 / F.avg("value")).alias("rate"), F.count(F.lit(1)).alias("days"))
    raise ValueError(f"unknown averaging method {method!r}")


def fx_average_with_fallback(quotes: DataFrame) -> DataFrame:
    """Per currency and month, the mean of 1/value from the first feed with a valid quote that month.

    Feeds are tried in the order timeseries, convert, historical, sampled and
    never mixed.
    """
    rank = F.array_position(F.array(*[F.lit(f) for f in FEED_PRIORITY]), F.col("feed"))
    daily = latest_daily_quotes(_yen_based(quotes).where(F.col("feed").isin(FEED_PRIORITY)))
    per_feed = daily.groupBy("currency", month_start(F.col("quote_date")).alias("month_start"), "feed").agg(
        F.avg(1 / F.col("value")).alias("rate"))
    return (
        per_feed.withColumn("_rank", rank)
        .groupBy("currency", "month_start")
        .agg(F.min_by(F.struct("rate", "feed"), F.col("_rank")).alias("best"))
        .select("currency", "month_start", "best.rate", "best.feed")
    )


def cross_rates(quotes: DataFrame, target: str = "JPY") -> DataFrame:
    """Yen per unit from EUR-based snapshots: J / v within one (quote_date, fetched_at).

    J is the snapshot's largest valid yen quote and v the largest valid quote
    of the currency.  Snapshots without a valid yen quote give nothing.
    """
    per = (
        quotes.where((F.col("base") == "EUR") & is_valid_quote(F.col("value")))
        .groupBy("quote_date", "fetched_at", "currency").agg(F.max("value").alias("v"))
    )
    anchor = per.where(F.col("currency") == target).select("quote_date", "fetched_at", F.col("v").alias("_j"))
    return per.where(F.col("currency") != target).join(anchor, ["quote_date", "fetched_at"]).select(
        "quote_date", "fetched_at", "currency", (F.col("_j") / F.col("v")).alias("rate"))


def daily_cross_rates(quotes: DataFrame) -> DataFrame:
    """One cross rate per currency and day: the snapshot fetched last."""
    return cross_rates(quotes).groupBy("currency", "quote_date").agg(
        F.max_by("rate", "fetched_at").alias("rate"))


def direct_daily_rates(quotes: DataFrame) -> DataFrame:
    """Daily yen rates quoted directly: rows priced in JPY with the currency as base.

    A JPY base is 1; a value that is not finite and positive gives a NULL
    rate.  The latest fetch of a day counts.
    """
    direct = quotes.where((F.col("currency") == "JPY") & (F.col("base") != "EUR"))
    rate = F.when(F.col("base") == "JPY", F.lit(1.0)).when(is_valid_quote(F.col("value")), F.col("value"))
    return direct.groupBy(F.col("base").alias("currency"), "quote_date").agg(
        F.max_by(rate, "fetched_at").alias("rate"))


def month_end_of_daily(daily: DataFrame, as_of: dt.date | Column | None = None) -> DataFrame:
    """Each currency's month-end rate from daily (currency, quote_date, rate) rows.

    For a month with any daily rate the target day is its last day, or, when
    ``as_of`` precedes that day, the previous month's last day (one step).
    The rate is the one on the latest day on or before the target within the
    target's month.
    """
    daily = daily.withColumn("_m", month_start(F.col("quote_date")))
    latest = daily.groupBy("currency", "_m").agg(F.max_by(F.struct("quote_date", "rate"), "quote_date").alias("q"))
    months = daily.select("currency", F.col("_m").alias("month_start")).distinct()
    if as_of is None:
        target = F.col("month_start")
    else:
        cut = as_of if isinstance(as_of, Column) else F.lit(as_of)
        target = F.when(cut < F.last_day("month_start"), F.add_months("month_start", -1)).otherwise(
            F.col("month_start"))
    return months.withColumn("_m", target).join(latest, ["currency", "_m"]).select(
        "currency", "month_start", "q.quote_date", "q.rate")


def month_end_rates(quotes: DataFrame, as_of: dt.date | Column | None = None, direct: bool = False) -> DataFrame:
    """Each currency's month-end yen rate, from EUR snapshots or (``direct``) from direct yen quotes."""
    daily = direct_daily_rates(quotes) if direct else daily_cross_rates(quotes)
    return month_end_of_daily(daily, as_of)


def snapshot_month_end_rates(snapshots: DataFrame, month: dt.date, as_of: dt.date | None = None) -> DataFrame:
    """Yen per unit at the end of ``month`` from whole EUR-based replies: (currency, month_start, rate).

    The target day is the month's last or, while that lies after ``as_of``,
    the last day of the month before.  A currency takes the latest reply of the
    target day's month, up to that day, that quotes both it and the yen.
    Replies fetched after ``as_of`` are ignored.
    """
    target = add_months(month, 1) - dt.timedelta(days=1)
    if as_of is not None and target > as_of:
        target = month - dt.timedelta(days=1)
    rows = snapshots.where(F.col("quote_date").between(F.lit(target.replace(day=1)), F.lit(target)))
    if as_of is not None:
        rows = rows.where(utc_day(F.col("fetched_at")) <= F.lit(as_of))
    valid = F.filter("rates", lambda q: is_valid_quote(q["value"]))
    yen = F.array_max(F.transform(F.filter(valid, lambda q: q["currency"] == "JPY"), lambda q: q["value"]))
    quoted = rows.select("quote_date", "fetched_at", "snapshot_id", yen.alias("_yen"), F.explode(valid).alias("q"))
    quoted = quoted.where(F.col("_yen").isNotNull() & (F.col("q.currency") != "JPY"))
    latest = F.max_by(F.col("_yen") / F.col("q.value"), F.struct("quote_date", "fetched_at", "snapshot_id", "q.value"))
    return quoted.groupBy("q.currency").agg(latest.alias("rate")).select(
        "currency", F.lit(month).alias("month_start"), "rate")


def crypto_monthly_average(ticks: DataFrame, full_last_day: bool = False) -> DataFrame:
    """Mean USD price per symbol and month.

    A month runs from its first day 00:00 UTC to its last day 00:00 UTC
    inclusive; later ticks on the last day count for no month unless
    ``full_last_day``.  Months whose mean is zero give no row.
    """
    day = utc_day(F.col("ts"))
    in_window = F.lit(True) if full_last_day else before_last_day_midnight_utc(F.col("ts"))
    valid = ticks.where(is_finite(F.col("price")) & in_window)
    return (
        valid.groupBy("symbol", month_start(day).alias("month_start"))
        .agg(F.avg("price").alias("usd_month_avg"), F.count(F.lit(1)).alias("ticks"))
        .where(F.col("usd_month_avg") != 0)
    )


def crypto_jpy_rates(crypto_rates: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Yen per coin: the coin's USD mean × the month's USD rate; months without USD give nothing."""
    return crypto_rates.join(usd_rates(fx_rates), "month_start").select(
        "symbol", "month_start", (F.col("usd_month_avg") * F.col("usd")).cast("double").alias("jpy_rate"))


def rebuilt_rates(quotes: DataFrame, ticks: DataFrame) -> DataFrame:
    """(symbol, month_start, jpy_rate, source): the whole monthly rate history from quotes and ticks alone.

    A fiat currency takes the mean of its first usable yen-based feed, else its
    month-end cross rate.  Stablecoins take USD's rate and coins their mean USD
    price times it, so months without USD have neither.  ``quotes`` may hold
    yen prices of other bases from the historical feed; they count inverted.
    """
    priced_in_yen = (F.col("feed") == "historical") & (F.col("currency") == "JPY") & (F.col("base") != "JPY")
    inverted = quotes.where(priced_in_yen & is_valid_quote(F.col("value"))).select(
        "quote_date", F.lit("JPY").alias("base"), F.col("base").alias("currency"), (1 / F.col("value")).alias("value"), "feed", "fetched_at")
    means = fx_average_with_fallback(quotes.select(*inverted.columns).unionByName(inverted)).withColumnRenamed("feed", "source")
    ends = month_end_rates(quotes).select("currency", "month_start", "rate", F.lit("snapshot_eur").alias("source"))
    both = means.withColumn("_order", F.lit(0)).unionByName(ends.withColumn("_order", F.lit(1)))
    best = F.min_by(F.struct(F.col("rate").alias("jpy_rate"), "source"), "_order").alias("r")
    fiat = both.where(~F.col("currency").isin(STABLECOINS + PRICED_COINS)).groupBy(*FX_KEY).agg(best)
    fiat = stored(fiat.select(F.col("currency").alias("symbol"), "month_start", "r.*"), "fiat-rates")
    usd = fiat.where("symbol = 'USD'").select("month_start", F.col("jpy_rate").alias("_usd"))
    pegged = usd.select(F.explode(F.array(*map(F.lit, STABLECOINS))).alias("symbol"), "month_start", F.col("_usd").alias("jpy_rate"),
                        F.lit("peg-USD").alias("source"))
    coins = crypto_monthly_average(ticks.where(F.col("symbol").isin(PRICED_COINS))).join(usd, "month_start").select(
        "symbol", "month_start", (F.col("usd_month_avg") * F.col("_usd")).alias("jpy_rate"), F.lit("coin_chart").alias("source"))
    return fiat.unionByName(pegged).unionByName(coins)


def to_rate(c: Column) -> Column:
    """A double rate rounded half up to 8 places as decimal(20,8)."""
    return F.round(c, 8).try_cast(RATE_TYPE)


def upsert(table: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``table`` whose key has no update, plus every update (update wins)."""
    return table.join(updates.select(*keys), keys, "left_anti").unionByName(updates)


def monthly_mean_updates(quotes: DataFrame, source: str = "monthly_mean") -> DataFrame:
    """Monthly means as rate-table rows; a mean too large for decimal(20,8) is not a usable rate."""
    avg = fx_monthly_average(quotes)
    return avg.select("currency", "month_start", to_rate(F.col("rate")).alias("rate_month_avg"),
                      to_rate(F.col("rate")).alias("rate_ttm"), F.lit(source).alias("source")).where(
        F.col("rate_month_avg").isNotNull())


def means_too_large(means: DataFrame, value: str) -> DataFrame:
    """Rows of monthly means whose ``value`` does not fit its rate column, so an upsert leaves them out."""
    return means.where(F.col(value).isNotNull() & to_rate(F.col(value)).isNull())


def upsert_fx_rates(fx_rates: DataFrame, quotes: DataFrame) -> DataFrame:
    """fx_rates with each currency-month's monthly mean written to both rate columns."""
    return upsert(fx_rates.select(*FX_RATE_FIELDS), monthly_mean_updates(quotes), FX_KEY)


def upsert_crypto_rates(crypto_rates: DataFrame, ticks: DataFrame) -> DataFrame:
    """crypto_rates with each symbol-month's mean tick price (8 places)."""
    updates = crypto_monthly_average(ticks).select(
        "symbol", "month_start", to_rate(F.col("usd_month_avg")).alias("usd_month_avg")).where(
        F.col("usd_month_avg").isNotNull())
    return upsert(crypto_rates.select(*CRYPTO_RATE_FIELDS), updates, CRYPTO_KEY)


def peg_stablecoins(fx_rates: DataFrame, rate_columns=("rate_month_avg", "rate_ttm")) -> DataFrame:
    """USDT and USDC take both USD rates of every month that has USD, with source 'peg-USD'.

    ``rate_columns`` names the USD columns copied to (rate_month_avg,
    rate_ttm); ``("rate_ttm", "rate_ttm")`` copies the month-end column to both.
    """
    usd = fx_rates.where(F.col("currency") == "USD")
    pegged = usd.select(
        F.explode(F.array(*[F.lit(c) for c in STABLECOINS])).alias("currency"), "month_start",
        F.col(rate_columns[0]).alias("rate_month_avg"), F.col(rate_columns[1]).alias("rate_ttm"),
        F.lit("peg-USD").alias("source"),
    )
    return upsert(fx_rates.select(*FX_RATE_FIELDS), pegged, FX_KEY)


def carry_forward_rates(fx_rates: DataFrame, max_months: int = 1) -> DataFrame:
    """fx_rates plus, for a currency's missing month, the last real row flagged ``is_carried``.

    Up to ``max_months`` months of a gap are filled (by default only the first),
    from the nearest earlier real month, and never past the table's latest
    month.  No month spine is built: each real row proposes its next
    ``max_months`` months, those with a real row are dropped, and the nearest
    proposal wins.
    """
    real = fx_rates.select(*FX_RATE_FIELDS)
    last = real.agg(F.max("month_start")).scalar()
    proposals = (
        real.withColumn("_step", F.explode(F.sequence(F.lit(1), F.lit(max_months))))
        .withColumn("month_start", F.add_months("month_start", F.col("_step")))
        .where(F.col("month_start") <= last)
        .join(real.select(*FX_KEY), FX_KEY, "left_anti")
    )
    values = [c for c in FX_RATE_FIELDS if c not in FX_KEY]
    carried = (
        proposals.groupBy(*FX_KEY).agg(F.min_by(F.struct(*values), "_step").alias("v"))
        .select(*FX_KEY, "v.*").withColumn("is_carried", F.lit(True))
    )
    return real.withColumn("is_carried", F.lit(False)).unionByName(carried)


def month_grid(currencies: list[str], first: str, last: str) -> list[tuple[str, dt.date]]:
    """All (currency, month_start) cells of a backfill grid; months are ``YYYY-MM`` inclusive."""
    start, end = dt.date.fromisoformat(f"{first}-01"), dt.date.fromisoformat(f"{last}-01")
    months, m = [], start
    while m <= end:
        months.append(m)
        m = add_months(m, 1)
    return [(c, m) for c in currencies for m in months]


def grid_frame(spark, grid: list[tuple[str, dt.date]]) -> DataFrame:
    return spark.createDataFrame(grid, "currency string, month_start date")


def rate_gaps(fx_rates: DataFrame, grid: DataFrame) -> DataFrame:
    """Grid cells with no fx_rates row of exactly that currency and month."""
    return grid.join(fx_rates.select(*FX_KEY), FX_KEY, "left_anti")


def backfill_fx_rates(fx_rates: DataFrame, quotes: DataFrame, grid: DataFrame, source: str = "monthly_mean"):
    """Monthly means written into the grid's cells; returns (new fx table, cells still without a rate)."""
    updates = monthly_mean_updates(quotes, source).join(grid, FX_KEY, "left_semi")
    table = upsert(fx_rates.select(*FX_RATE_FIELDS), updates, FX_KEY)
    return table, rate_gaps(table, grid)


def currency_universe(master: DataFrame | None, ledger: DataFrame, fx_rates: DataFrame,
                      crypto_rates: DataFrame) -> DataFrame:
    """Every code the system must price, as fiat, crypto or pegged_usd.

    Enabled master rows (NULL counts as enabled) class their code by type.
    Other codes in use are classed by rule: BTC and ETH crypto, USDT and USDC
    pegged_usd, else fiat.  JPY and blanks are dropped.
    """
    def norm(c):
        return normalize_currency(c, "universe")

    used = (
        ledger.select(norm(F.col("currency")).alias("currency"))
        .unionByName(fx_rates.select(norm(F.col("currency")).alias("currency")))
        .unionByName(crypto_rates.select(norm(F.col("symbol")).alias("currency")))
        .distinct()
    )
    classed = None
    if master is not None:
        kind = F.lower(F.col("type"))
        classed = master.where(F.coalesce(F.col("enabled"), F.lit(True))).select(
            norm(F.col("code")).alias("currency"),
            F.when(kind == "crypto", F.lit("crypto")).when(kind == "pegged_usd", F.lit("pegged_usd"))
            .otherwise(F.lit("fiat")).alias("kind"),
        )
        used = used.join(classed.select("currency"), "currency", "left_anti")
    rule = (
        F.when(F.col("currency").isin(PRICED_COINS), F.lit("crypto"))
        .when(F.col("currency").isin(STABLECOINS), F.lit("pegged_usd"))
        .otherwise(F.lit("fiat"))
    )
    out = used.select("currency", rule.alias("kind"))
    if classed is not None:
        out = classed.unionByName(out)
    return out.where(F.col("currency").isNotNull() & (F.col("currency") != "JPY")).distinct()


def _year_months(year: int) -> list[dt.date]:
    return [dt.date(year, m, 1) for m in range(1, 13)]


def rates_of_year(fx_rates: DataFrame, year: int) -> DataFrame:
    """Twelve rows for every currency with a row in ``year``: its rate_month_avg, NULL in months without one.

    Codes are upper-cased; of case variants in one month the largest rate counts.
    """
    months = _year_months(year)
    stored = fx_rates.where(F.col("month_start").between(F.lit(months[0]), F.lit(months[-1])))
    by_month = stored.groupBy(F.upper("currency").alias("currency")).agg(*[
        F.max(F.when(F.col("month_start") == F.lit(m), F.col("rate_month_avg"))).alias(m.strftime("%Y-%m")) for m in months])
    return by_month.unpivot("currency", [m.strftime("%Y-%m") for m in months], "month", "rate").select("month", "currency", "rate")


def rate_matrix(fx_rates: DataFrame, year: int, symbols: list[str] | None = None, labels: str = "iso") -> DataFrame:
    """Twelve rows for ``year``; one column per symbol with its rate_month_avg (codes compared upper-cased).

    Without ``symbols`` there is a column for every currency stored in the year.
    ``labels`` is ``iso`` (YYYY-MM) or ``kanji`` (1月 … 12月).
    """
    months = _year_months(year)
    if symbols is None:  # one row per currency code
        stored = fx_rates.where(F.year("month_start") == year).select(F.upper("currency")).distinct()
        symbols = sorted(r[0] for r in stored.collect())
    code = F.upper(F.col("currency"))
    rows = fx_rates.where((F.col("month_start") >= F.lit(months[0])) & (F.col("month_start") <= F.lit(months[-1]))
                          & code.isin(symbols))
    # An exactly upper-case code wins over a case variant of it in the same month.
    per_month = rows.groupBy("month_start").agg(*[
        F.max_by(F.when(code == s, F.col("rate_month_avg")),
                 F.when(code == s, F.struct((F.col("currency") == s).alias("exact"), F.col("currency")))).alias(s)
        for s in symbols
    ])
    spine = fx_rates.sparkSession.createDataFrame([(m,) for m in months], "month_start date")
    label = (F.concat(F.month("month_start").cast("string"), F.lit("月")) if labels == "kanji"
             else month_label(F.col("month_start")))
    return spine.join(per_month, "month_start", "left").orderBy("month_start").select(
        label.alias("month"), *[F.col(s).cast(RATE_TYPE).alias(s) for s in symbols])


def rate_table(fx_rates: DataFrame, crypto_rates: DataFrame, year: int, symbols: list[str],
               mode: str = "avg", placeholders: dict[str, float] | None = None) -> DataFrame:
    """Yen rate per month and symbol: fiat from the chosen column, BTC/ETH as USD mean × USD rate.

    ``mode`` is ``avg`` (rate_month_avg) or ``ttm`` (rate_ttm).  Missing inputs
    give NULL; no price is invented unless ``placeholders`` maps a coin to a
    USD price to use for its missing months (when the USD rate exists).  Such
    rows are flagged in ``is_placeholder``, which is only added then.
    """
    column = {"avg": "rate_month_avg", "ttm": "rate_ttm"}[mode]
    months = _year_months(year)
    in_year = (F.col("month_start") >= F.lit(months[0])) & (F.col("month_start") <= F.lit(months[-1]))
    fiat = fx_rates.where(in_year & F.col("currency").isin(symbols)).select(
        F.col("currency").alias("symbol"), "month_start", F.col(column).cast("double").alias("rate"))
    coins = crypto_rates.where(in_year & F.col("symbol").isin([s for s in symbols if s in PRICED_COINS])).join(
        usd_rates(fx_rates, column), "month_start").select(
        "symbol", "month_start", (F.col("usd_month_avg") * F.col("usd")).cast("double").alias("rate"))
    values = fiat.where(~F.col("symbol").isin(PRICED_COINS)).unionByName(coins)
    spine = fx_rates.sparkSession.createDataFrame([(m, s) for m in months for s in symbols],
                                                  "month_start date, symbol string")
    out = spine.join(values, ["month_start", "symbol"], "left")
    if placeholders:
        usd = usd_rates(fx_rates, column).withColumnRenamed("usd", "_usd")
        price = F.lit(None).cast("double")
        for sym, usd_price in placeholders.items():
            price = F.when(F.col("symbol") == sym, F.lit(float(usd_price))).otherwise(price)
        filled = F.col("rate").isNull() & price.isNotNull() & F.col("_usd").isNotNull()
        out = out.join(usd, "month_start", "left").select(
            "month_start", "symbol",
            F.when(filled, price * F.col("_usd").cast("double")).otherwise(F.col("rate")).alias("rate"),
            filled.alias("is_placeholder"))
        return out.select(month_label(F.col("month_start")).alias("month"), "symbol", "rate",
                          "is_placeholder").orderBy("month", "symbol")
    return out.select(month_label(F.col("month_start")).alias("month"), "symbol", "rate").orderBy("month", "symbol")


def rate_drift_check(fx_rates: DataFrame, quotes: DataFrame) -> DataFrame:
    """Stored monthly rates beside the monthly means recomputed from quotes."""
    recomputed = fx_monthly_average(quotes).select(*FX_KEY, F.col("rate").alias("recomputed"))
    return fx_rates.join(recomputed, FX_KEY).select(
        *FX_KEY, F.col("rate_month_avg").alias("stored"), "recomputed",
        ((F.col("rate_month_avg").cast("double") - F.col("recomputed")) / F.col("recomputed")).alias("rel_diff"),
    )
