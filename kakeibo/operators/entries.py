"""Manual entries: validation, pricing from the month's table rates, fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kakeibo.functions.codes import label_segment, manual_flow, normalize_currency
from kakeibo.functions.dates import STRICT_DATE_SHAPE
from kakeibo.functions.fingerprint import manual_fingerprint
from kakeibo.functions.ledger import yen
from kakeibo.functions.text import plain_decimal, trimmed_or_null
from kakeibo.operators.pricing import RATE_TYPE, table_rate, with_rate_lookups

KEYS = ["request_id", "item_no"]
ENTRY_FIELDS = [
    "trade_date", "account_name", "flow_type", "category_name", "category2_name", "amount", "currency",
    "rate", "content", "memo", "segment",
]


def validate_entries(entries: DataFrame, list_missing: bool = False) -> DataFrame:
    """Normalised entries with ``error``, the first failing check (NULL when valid).

    Checks in order: trade_date (exactly YYYY-MM-DD), account_name, flow_type,
    amount (must be > 0), currency.  Segment is optional.  ``list_missing``
    adds ``missing``: every absent field under the strict validation, which
    also requires a segment.
    """
    t = {c: trimmed_or_null(F.col(c)) for c in ("trade_date", "account_name", "category_name", "category",
                                                  "category2_name", "category2", "content", "memo", "segment")}
    amount = plain_decimal(F.col("amount"))
    cols = {
        "trade_date": t["trade_date"],
        "account_name": t["account_name"],
        "flow_type": manual_flow(F.col("flow_type")),
        "category_name": F.coalesce(t["category_name"], t["category"]),
        "category2_name": F.coalesce(t["category2_name"], t["category2"]),
        "amount": amount,
        "currency": normalize_currency(F.col("currency"), "manual"),
        "rate": plain_decimal(F.col("rate")),
        "content": t["content"],
        "memo": t["memo"],
        "segment": label_segment(t["segment"], accept_english=True),
    }
    checked = entries.select(*KEYS, "received_at", *[v.alias(k) for k, v in cols.items()])
    error = (
        F.when(~F.coalesce(F.col("trade_date").rlike(STRICT_DATE_SHAPE), F.lit(False)), F.lit("trade_date"))
        .when(F.col("account_name").isNull(), F.lit("account_name"))
        .when(F.col("flow_type").isNull(), F.lit("flow_type"))
        .when(F.col("amount").isNull() | (F.col("amount") <= 0), F.lit("amount"))
        .when(F.col("currency").isNull(), F.lit("currency"))
    )
    checked = checked.withColumn("error", error)
    if list_missing:
        absent = [F.when(F.col(c).isNull(), F.lit(c)) for c in
                  ("trade_date", "account_name", "flow_type", "amount", "currency", "segment")]
        checked = checked.withColumn("missing", F.array_compact(F.array(*absent)))
    return checked


def price_entries(valid: DataFrame, fx_rates: DataFrame, crypto_rates: DataFrame) -> DataFrame:
    """Valid entries with the rate used and jpy_amount, or error 'rate'.

    A supplied rate wins, even for JPY.  Otherwise JPY is 1 and other codes take
    the table rate of the exact trade month; no other month is used.  A missing
    or non-positive rate, supplied or not, rejects the entry, and so does a
    value too large to store.  The yen amount comes from the unrounded rate.
    """
    month = F.try_to_date(F.concat(F.substring("trade_date", 1, 7), F.lit("-01")), "yyyy-MM-dd")
    joined = with_rate_lookups(valid, F.col("currency"), month, fx_rates, crypto_rates)
    used = F.coalesce(F.col("rate"), table_rate(F.col("currency")))
    priced = joined.withColumn("rate", used.try_cast(RATE_TYPE)).withColumn("_yen", yen(F.col("amount"), used))
    priced = priced.withColumn("_positive", used > 0).drop("_usd", "_own", "_coin", "_coin_large")
    ok = F.coalesce(F.col("_positive") & F.col("rate").isNotNull() & F.col("_yen").isNotNull(), F.lit(False))
    return priced.select(
        *[c for c in priced.columns if c not in ("rate", "error", "_yen", "_positive")],
        F.when(ok, F.col("rate")).alias("rate"),
        F.when(ok, F.col("_yen")).alias("jpy_amount"),
        F.when(~ok, F.lit("rate")).alias("error"),
    )


def priced_entries(entries: DataFrame, fx_rates: DataFrame, crypto_rates: DataFrame) -> DataFrame:
    """Every entry, validated and (when valid) priced, with ``source_hash`` for accepted ones."""
    checked = validate_entries(entries)
    valid = price_entries(checked.where(F.col("error").isNull()), fx_rates, crypto_rates)
    valid = valid.withColumn(
        "source_hash", F.when(F.col("error").isNull(), manual_fingerprint(valid.select(*ENTRY_FIELDS)))
    )
    invalid = checked.where(F.col("error").isNotNull()).select(
        *checked.columns, F.lit(None).cast("decimal(20,4)").alias("jpy_amount"),
        F.lit(None).cast("string").alias("source_hash"),
    ).withColumn("rate", F.lit(None).cast(RATE_TYPE))
    return valid.unionByName(invalid)
