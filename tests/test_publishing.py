import json
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import day, stopping_before_commit, to_sorted_tuples
from zonekit.operators.governed_sql import AccessDenied
from zonekit.plans.governed import governed_sql
from zonekit.plans.publishing import (
    publish_changes,
    publish_monthly_totals,
    publish_table,
)
from zonekit.streaming.publishing import publish_stream


def test_publish_omits_restricted_values_from_files_and_paths_and_overwrites_on_rerun(
    tiny,
):
    tiny.add("fund_trades", dict(ticker="AA", note="unpublished", traded_at=day(5)))
    tiny.add_policy("GRANT SELECT ON fund_trades COLUMNS ticker TO partner_feed")
    for _ in range(2):
        assert to_sorted_tuples(tiny.run(publish_table), "ticker", "trade_month") == [
            ("AA", "unknown")
        ]

    def read_output():
        files = Path(tiny.work_dir, "distribution").rglob("*.csv")
        return "".join(f"{file.parent.name} {file.read_text()}" for file in files)

    assert "record_id|trade_id|" in read_output() and read_output().count("|AA|") == 1
    assert "unpublished" not in read_output() and "2024-05" not in read_output()
    with stopping_before_commit("distribution"):
        tiny.run(publish_table)
    tiny.add_policy("REVOKE SELECT ON fund_trades COLUMNS ticker TO partner_feed")
    assert tiny.run(publish_table).isEmpty() and "|AA|" not in read_output()


def test_grants_apply_to_curated_and_published_tables_after_rerun(tiny):
    valid_trade = dict(
        account_id=1, ticker="a", side="buy", units=1, gross=Decimal(2), net=Decimal(2)
    )
    valid_trade |= dict(traded_at=day(2), settle_on="2024-02-01")
    tiny.add(
        "fund_trades",
        *(valid_trade | dict(trade_id=i, desk=desk) for i, desk in enumerate("eew")),
    )
    tiny.add_policy(
        "GRANT SELECT ON trades ROWS desk = 'w' TO ann",
        "GRANT SELECT ON monthly_totals COLUMNS trade_month, net TO ann",
    )
    for _ in range(2):
        tiny.run(publish_monthly_totals)
    sql = "SELECT trade_month, desk, net FROM trades"
    sql += " UNION ALL SELECT trade_month, desk, net FROM monthly_totals"
    visible_rows = to_sorted_tuples(tiny.run(governed_sql, user="ann", sql=sql))
    assert visible_rows == [
        ("2024-02", None, 2),
        ("2024-02", None, 4),
        ("2024-02", "w", 2),
    ]
    assert tiny.run(governed_sql, user="bob", sql=sql).isEmpty()
    with pytest.raises(AccessDenied):
        tiny.run(
            governed_sql,
            user="ann",
            sql=f"TABLE {tiny.lake.database('curated').name}.trades",
        )


def test_changes_are_delivered_exactly_once_after_interruption(tiny):
    tiny.add_policy(
        "GRANT SELECT ON crm_accounts ROWS segment = 'retail' TO partner_feed"
    )
    tiny.add(
        "crm_accounts",
        dict(account_id=1, segment="retail"),
        dict(account_id=2, segment="private"),
    )
    assert tiny.run(publish_changes).isEmpty()
    tiny.add(
        "crm_accounts",
        dict(account_id=1, segment="private"),
        dict(account_id=2, segment="retail"),
    )
    with stopping_before_commit("outbox"):
        tiny.run(publish_changes)
    changes_per_run = [
        to_sorted_tuples(
            tiny.run(publish_changes), "account_id", "operation", "segment"
        )
        for _ in range(2)
    ]
    assert changes_per_run == [[(1, "delete", None), (2, "insert", "retail")], []]
    outbox = to_sorted_tuples(
        tiny.stored("distribution/account_changes_for_partner_feed/outbox")
    )
    operations = [(key, json.loads(payload)["operation"]) for key, payload in outbox]
    assert operations == [("1", "delete"), ("1", "insert"), ("2", "insert")]


def test_revoke_blocks_subsequent_messages(tiny):
    for account_id, verb in enumerate(["GRANT", "REVOKE"]):
        tiny.add_policy(f"{verb} SELECT ON crm_accounts COLUMNS account_id TO svc.feed")
        tiny.add("crm_accounts", dict(account_id=account_id, segment="unpublished"))
        published_df = tiny.run(publish_stream, user="svc.feed")
    assert to_sorted_tuples(published_df, "message_key", "payload") == [
        ("0", '{"account_id":0}')
    ]
