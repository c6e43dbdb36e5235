"""Canonical currency, flow and segment codes as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kakeibo.functions.text import utrim

# Aliases shared by every currency policy.
YEN_ALIASES = ["JPY", "YEN", "JPN"]
TAIWAN_ALIASES = ["TWD", "NTD", "NT$"]
BITCOIN_ALIASES = ["WBTC", "XBT"]

# Codes the pricing rules single out.
USD_GROUP = ["USD", "USDT", "USDC"]
STABLECOINS = ["USDT", "USDC"]
PRICED_COINS = ["BTC", "ETH"]

# Ownership segments in tie-break order, and their Japanese upload labels.
SEGMENTS = ["corporate", "personal", "corporate_invest", "personal_invest"]
SEGMENT_LABELS = {
    "法人資産": "corporate",
    "個人資産": "personal",
    "法人投資": "corporate_invest",
    "個人投資": "personal_invest",
}

FLOWS = ["IN", "OUT", "CF_IN", "CF_OUT"]
# Other spellings of a cash-flow entry, all read as CF_IN.
CASHFLOW_ALIASES = ["CF", "CASHFLOW", "キャッシュフロー"]

POLICIES = ("universe", "csv", "manual")


def _canonical(x: Column, yen: list[str], taiwan: list[str], bitcoin: list[str]) -> Column:
    return (
        F.when(x.isin(yen), F.lit("JPY"))
        .when(x.isin(taiwan), F.lit("TWD"))
        .when(x.isin(bitcoin), F.lit("BTC"))
        .otherwise(x)
    )


def normalize_currency(c: Column, policy: str) -> Column:
    """Canonical currency code under one of three policies.

    ``universe``: Unicode trim, upper-case, empty is NULL ('円' is kept as is).
    ``csv``: NULL or blank is JPY; ASCII spaces are removed; '円' is JPY.
    ``manual``: only the letters A-Z are kept; empty is NULL ('NT$' gives NT).
    """
    if policy == "universe":
        x = F.upper(utrim(c))
        return F.when(x != "", _canonical(x, YEN_ALIASES, TAIWAN_ALIASES, BITCOIN_ALIASES))
    if policy == "csv":
        x = F.upper(F.regexp_replace(c, " ", ""))
        return F.when(c.isNull() | (x == ""), F.lit("JPY")).otherwise(
            _canonical(x, YEN_ALIASES + ["円"], TAIWAN_ALIASES, BITCOIN_ALIASES)
        )
    if policy == "manual":
        x = F.regexp_replace(F.upper(utrim(c)), "[^A-Z]", "")
        return F.when(x != "", _canonical(x, YEN_ALIASES, ["TWD", "NTD"], ["BTC"] + BITCOIN_ALIASES))
    raise ValueError(f"unknown currency policy {policy!r}; expected one of {POLICIES}")


def manual_flow(c: Column) -> Column:
    """Flow of a manual entry: the four flows, cash-flow aliases as CF_IN, else NULL."""
    x = F.upper(utrim(c))
    return F.when(x.isin(FLOWS), x).when(x.isin(CASHFLOW_ALIASES), F.lit("CF_IN"))


def label_segment(c: Column, accept_english: bool) -> Column:
    """Segment from a Japanese label (and, for manual entries, the English name)."""
    out = F.lit(None).cast("string")
    for label, seg in reversed(list(SEGMENT_LABELS.items())):
        cond = c == label
        if accept_english:
            cond = cond | (c == seg)
        out = F.when(cond, F.lit(seg)).otherwise(out)
    return out


def segment_rank(c: Column) -> Column:
    """Tie-break order of segments: corporate first, personal_invest last."""
    out = F.lit(len(SEGMENTS))
    for i, seg in reversed(list(enumerate(SEGMENTS))):
        out = F.when(c == seg, F.lit(i)).otherwise(out)
    return out
