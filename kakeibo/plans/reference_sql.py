"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file beside this module is written independently of the
Spark plans, over views named after the tables, and the test suite compares
the Spark result with DuckDB's.
"""

from __future__ import annotations

from importlib import resources

# A drained stream must equal its batch query, so it shares that query's SQL.
STREAM_EQUIVALENTS = {
    "stream_land_fx_quotes": "land_fx_quotes",
    "stream_crypto_monthly_average": "crypto_monthly_average",
    "stream_fx_monthly_average": "fx_monthly_average",
    "stream_account_month_flows": "account_month_flows",
}


def reference_sql() -> dict[str, str]:
    """Query name → DuckDB SQL text."""
    folder = resources.files(__package__)
    sql = {
        f.name.removesuffix(".sql"): f.read_text(encoding="utf-8")
        for f in folder.iterdir()
        if f.name.endswith(".sql")
    }
    sql.update({stream: sql[batch] for stream, batch in STREAM_EQUIVALENTS.items()})
    return sql
