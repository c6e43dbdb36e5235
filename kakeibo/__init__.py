"""kakeibo: a multi-currency yen ledger on Spark.

Ingest CSV uploads and manual entries, build monthly fiat, coin and
stablecoin rates from provider quotes, value and revalue transactions in yen,
and report net flows by month, owner and account.
"""
