"""Declared schemas of every table the engine reads or writes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, L, I, D, TS, B, DBL = StringType(), LongType(), IntegerType(), DateType(), TimestampType(), BooleanType(), DoubleType()
AMOUNT = DecimalType(20, 8)
RATE = DecimalType(20, 8)
YEN = DecimalType(20, 4)


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# The ledger's columns, in output order; `created` (load time) follows them.
LEDGER_COLUMNS = [
    ("id", L), ("trade_date", D), ("account_name", S), ("flow_type", S), ("category_id", I),
    ("category_name", S), ("category2_name", S), ("amount", AMOUNT), ("currency", S), ("rate", RATE),
    ("jpy_amount", YEN), ("content", S), ("memo", S), ("source", S), ("source_hash", S), ("segment", S),
]
LEDGER_FIELDS = [n for n, _ in LEDGER_COLUMNS]

SCHEMAS: dict[str, StructType] = {
    "ledger": _schema(*LEDGER_COLUMNS, ("created", TS)),
    "staging": _schema(
        ("source_file", S), ("row_num", L), ("trade_date", S), ("account_name", S), ("flow_type", S),
        ("category_name", S), ("category2", S), ("amount", AMOUNT), ("currency", S), ("rate", RATE),
        ("jpy_amount", DecimalType(24, 8)), ("content", S), ("memo", S), ("segment", S), ("created", TS),
    ),
    "upload_records": _schema(
        ("source_file", S), ("row_num", L), ("uploaded_at", TS),
        ("cells", ArrayType(_schema(("header", S), ("value", S)))),
    ),
    "entries": _schema(
        ("request_id", L), ("item_no", I), ("received_at", TS),
        *[(n, S) for n in ("trade_date", "account_name", "flow_type", "category_name", "category",
                           "category2_name", "category2", "amount", "currency", "rate", "content",
                           "memo", "segment")],
    ),
    "patches": _schema(
        ("patch_id", L), ("id", L), ("received_at", TS),
        *[(n, S) for n in ("segment", "category2_name", "amount", "rate", "content", "memo",
                           "flow_type", "currency", "account", "trade_date", "category_name")],
    ),
    "fx_quotes": _schema(
        ("quote_date", D), ("base", S), ("currency", S), ("value", DBL), ("feed", S), ("fetched_at", TS),
    ),
    "eur_snapshots": _schema(
        ("snapshot_id", L), ("quote_date", D), ("fetched_at", TS),
        ("rates", ArrayType(_schema(("currency", S), ("value", DBL)))),
    ),
    "provider_responses": _schema(
        ("response_id", L), ("feed", S), ("base", S), ("symbols", S), ("coin", S), ("range_start", D),
        ("range_end", D), ("fetched_at", TS), ("status", I), ("body", S),
    ),
    "crypto_ticks": _schema(("symbol", S), ("ts", TS), ("price", DBL)),
    "fx_rates": _schema(
        ("currency", S), ("month_start", D), ("rate_month_avg", RATE), ("rate_ttm", RATE), ("source", S),
    ),
    "crypto_rates": _schema(("symbol", S), ("month_start", D), ("usd_month_avg", RATE)),
    "currency_master": _schema(("code", S), ("type", S), ("enabled", B)),
    "categories": _schema(("id", I), ("category_name", S)),
}

FX_RATE_FIELDS = [f.name for f in SCHEMAS["fx_rates"].fields]
CRYPTO_RATE_FIELDS = [f.name for f in SCHEMAS["crypto_rates"].fields]
STAGED_FIELDS = [f.name for f in SCHEMAS["staging"].fields if f.name != "created"]
