"""Closing the books, and running totals, on hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import d, frame, ledger_row
from kakeibo.plans import closing
from kakeibo.sources.schemas import SCHEMAS

AT = dt.datetime(2025, 7, 20)


def write_tables(spark, path, **tables):
    """A folder of all tables, empty but for those given as lists of rows."""
    for name in SCHEMAS:
        frame(spark, name, tables.get(name, [])).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture()
def books(spark, scratch):
    """Two ledger rows, a patch, an upload (twice) with a bad one, an entry (twice) with a bad one, and one USD quote."""
    cells = [dict(header=h, value=v) for h, v in (("日付", "2025/6/3"), ("口座・ウォレット名", "B"), ("金額", "10"), ("通貨", "usd"), ("区分", "個人資産"))]
    upload = dict(source_file="u.csv", row_num=1, uploaded_at=AT, cells=cells)
    entry = dict(request_id=1, item_no=1, received_at=AT, trade_date="2025-08-02", account_name="A", flow_type="out", amount="7",
                 currency="JPY", memo="x", segment="corporate")
    return write_tables(
        spark, f"{scratch}/in",
        ledger=[ledger_row(1, "2025-05-01", "A", "IN", 100, "corporate", rate=1), ledger_row(2, "2025-06-01", "A", "IN", 1, "corporate", rate=1)],
        patches=[dict(patch_id=1, id=2, received_at=AT, amount="40")],
        upload_records=[upload, {**upload, "uploaded_at": AT + dt.timedelta(1)}, dict(source_file="u.csv", row_num=2, uploaded_at=AT, cells=cells[1:])],
        entries=[entry, {**entry, "item_no": 2}, {**entry, "item_no": 3, "amount": "-1"}],
        fx_quotes=[dict(quote_date=d("2025-06-03"), base="JPY", currency="USD", value=0.01, feed="timeseries", fetched_at=AT)])


FLOWS = [("2025-05", 100, 100, 0), ("2025-06", 1040, 40, 1000), ("2025-07", 0, 0, 0), ("2025-08", -7, -7, 0)]


def test_books_are_closed_together_or_not_at_all(spark, books, scratch, monkeypatch):
    flows = closing.run_close_books(spark, books, f"{scratch}/books")
    want = {(month, view): jpy for month, *all_views in FLOWS for view, jpy in zip(("total", "corporate", "personal"), all_views)}
    assert {(r.month, r.view): r.total_jpy for r in flows.collect()} == want

    def rows(name):
        return sorted(map(repr, closing.read_books(spark, f"{scratch}/books", name).collect()))

    assert [(r.row_num, r.reason) for r in closing.read_books(spark, f"{scratch}/books", "rejected_uploads").collect()] == [(2, "bad_format")]
    assert [(r.item_no, r.error) for r in closing.read_books(spark, f"{scratch}/books", "rejected_entries").collect()] == [(3, "amount")]
    assert not rows("staging") and len(rows("fx_rates")) == 3 and len(rows("ledger")) == 4
    before = rows("ledger")

    def failing(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(closing.M, "import_rejects", failing)
    with pytest.raises(RuntimeError, match="stopped"):
        closing.run_close_books(spark, books, f"{scratch}/books")
    assert rows("ledger") == before
