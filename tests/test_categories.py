"""Category suggestions on hand-built ledger rows."""

from __future__ import annotations

import pytest
from conftest import frame, ledger_row

from kakeibo.operators.categories import suggest_categories


def row(i, content, category=None, account="A"):
    return ledger_row(i, "2025-07-01", account, "OUT", 10, None, content=content, category_id=category)


def test_rows_take_their_most_telling_clue(spark):
    rows = [row(i, "Rent July", 7) for i in range(1, 5)] + [row(i, f"coffee {i}", 3) for i in range(5, 8)]
    rows += [row(20, "RENT august"), row(21, " coffee　beans"), row(22, None, account="Z"), row(23, "", account=None)]
    found = {r.id: r for r in suggest_categories(frame(spark, "ledger", rows)).collect()}
    assert {i: r.category_id for i, r in found.items()} == {20: 7, 21: 3, 22: 7, 23: 7}
    assert (found[20].clue_kind, found[20].clue, found[20].learned_from) == ("word", "rent", 4)
    assert found[20].confidence == pytest.approx((4 + 2 * 4 / 7) / 6)
    assert found[22].clue is None and found[22].confidence == pytest.approx(4 / 7)


def test_nothing_to_learn_from(spark):
    found = suggest_categories(frame(spark, "ledger", [row(1, "Rent")])).collect()
    assert [(r.id, r.category_id, r.confidence) for r in found] == [(1, None, None)]
    assert not suggest_categories(frame(spark, "ledger", [])).count()
