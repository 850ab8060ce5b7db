"""Reference implementations of the governed jobs as SQL views. DuckDB evaluates the predicates."""

import duckdb

from tests.support import connect_duckdb, fetch_dicts
from zonekit.expected_sql import load_expected_sql


class _GrantResolver:
    def __init__(self, data_dir: str):
        self.connection = connect_duckdb(data_dir)
        states = fetch_dicts(
            self.connection, load_expected_sql()["stream_access_commands"]
        )
        self.states = [state for state in states if state["tenant"] == "wealth"]

    def rows(self, sql: str) -> list[tuple]:
        return self.connection.sql(sql).fetchall()

    def columns(self, table: str) -> list[str]:
        return self.connection.sql(f"FROM {table}").columns

    def targets(self, table: str, user: str, scope: str) -> set[str]:
        table_states = [state for state in self.states if state["table_name"] == table]
        if not table_states and scope == "table":
            return {""}
        return {
            state["target"]
            for state in table_states
            if (state["user_name"], state["scope"], state["in_force"])
            == (user, scope, True)
            if state["permission"] in ("SELECT", "ALL")
        }

    def is_valid(self, table: str, predicate: str) -> bool:
        try:
            self.rows(f"SELECT count(*) FROM {table} WHERE {predicate}")
        except duckdb.Error:
            return False
        return True

    def whole_row(self, table: str, user: str, with_predicates: bool = True) -> str:
        predicates = self.targets(table, user, "rows") if with_predicates else []
        valid_predicates = [
            f"({predicate})"
            for predicate in predicates
            if self.is_valid(table, predicate)
        ]
        return " OR ".join(
            [str(bool(self.targets(table, user, "table"))), *valid_predicates]
        )

    def view(
        self, table: str, user: str, scopes=("column", "rows"), source: str = ""
    ) -> str:
        full_row_predicate = self.whole_row(table, user, "rows" in scopes)
        granted_columns = (
            self.targets(table, user, "column") if "column" in scopes else set()
        )
        visible_columns = granted_columns & set(self.columns(table))
        select_exprs = [
            (
                name
                if name in visible_columns
                else f"CASE WHEN {full_row_predicate} THEN {name} END AS {name}"
            )
            for name in self.columns(table)
        ]
        row_filter = f"{bool(visible_columns)} OR {full_row_predicate}"
        return f"(SELECT {', '.join(select_exprs)} FROM {source or table} WHERE {row_filter})"


def _current_accounts(changes: str) -> str:
    return f"""(FROM {changes}
        WHERE COLUMNS('account_id|change_id|changed_at|is_deleted') IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC)
            = 1 AND NOT is_deleted)"""


def governed_columns(data_dir):
    grants = _GrantResolver(data_dir)
    table_and_user = ("crm_accounts", "support_agent")
    granted_columns = [
        name
        for name in sorted(grants.columns("crm_accounts"))
        if grants.targets(*table_and_user, "table")
        or name in grants.targets(*table_and_user, "column")
    ]
    return grants.rows(
        f"""SELECT change_id, account_id, account_name, segment, country, email, phone, last_ip,
            '{",".join(granted_columns)}' FROM {grants.view(*table_and_user, ["column"])}"""
    )


def governed_rows(data_dir):
    grants = _GrantResolver(data_dir)
    view = grants.view("fund_trades", "desk_analyst", ["rows"])
    return grants.rows(
        f"SELECT record_id, trade_id, ticker, asset_class, desk, net, note FROM {view}"
    )


def governed_cells(data_dir):
    grants = _GrantResolver(data_dir)
    return grants.rows(
        f"""SELECT record_id, trade_id, account_id, ticker, side, desk, gross, fee, traded_at
            FROM {grants.view("fund_trades", "risk_auditor")}"""
    )


def visible_rows_per_user(data_dir):
    grants = _GrantResolver(data_dir)
    table = "fund_trades"
    columns = set(grants.columns(table))
    for user in {
        state["user_name"] for state in grants.states if state["table_name"] == table
    }:
        full_row_predicate = grants.whole_row(table, user)
        visible_columns = columns & grants.targets(table, user, "column")
        [counts] = grants.rows(
            f"""SELECT count(*) FILTER (cells > 0), count(*) FILTER ({full_row_predicate}),
                    coalesce(sum(cells), 0)
                FROM (SELECT *, if({full_row_predicate}, {len(columns)}, {len(visible_columns)}) AS cells FROM {table})
                    AS {table}"""
        )
        predicates = grants.targets(table, user, "rows")
        yield user, *counts, sum(
            not grants.is_valid(table, predicate) for predicate in predicates
        )


def governed_sql_rollup(data_dir):
    grants = _GrantResolver(data_dir)
    for level, group_columns in enumerate(
        ["desk, asset_class", "desk, NULL", "NULL, NULL"]
    ):
        yield from grants.rows(
            f"""SELECT {level}, {group_columns}, count(*), count(DISTINCT account_id), sum(net)
                FROM {grants.view("fund_trades", "desk_analyst")} GROUP BY 2, 3"""
        )


def governed_sql_join(data_dir):
    grants = _GrantResolver(data_dir)
    return grants.rows(
        f"""SELECT change_id IS NOT NULL, segment, country, count(*), count(DISTINCT account_id),
                sum(net)
            FROM (FROM {grants.view("fund_trades", "desk_analyst")}
                  WHERE COLUMNS('trade_id|record_id|revision') IS NOT NULL
                  QUALIFY row_number()
                      OVER (PARTITION BY trade_id ORDER BY revision DESC, record_id DESC) = 1)
            LEFT JOIN {_current_accounts(grants.view("crm_accounts", "desk_analyst"))}
            USING (account_id)
            GROUP BY 1, 2, 3"""
    )


def governed_sql_ranking(data_dir):
    grants = _GrantResolver(data_dir)
    return grants.rows(
        f"""SELECT month, rank() OVER (PARTITION BY month ORDER BY sum(gross) DESC, fund) AS place,
                fund, sum(gross), count(*), sum(sum(gross)) OVER (PARTITION BY month)
            FROM (SELECT strftime(traded_at, '%Y-%m') AS month,
                      upper(trim(ticker, ' ')) AS fund, gross
                  FROM {grants.view("fund_trades", "risk_auditor")})
            WHERE month IS NOT NULL AND gross IS NOT NULL AND fund <> ''
            GROUP BY month, fund
            QUALIFY place <= 10"""
    )


def publish_table(data_dir):
    grants = _GrantResolver(data_dir)
    return grants.rows(
        f"""SELECT record_id, nullif(ticker, ''), nullif(asset_class, ''), nullif(side, ''), units,
                net, traded_at, nullif(note, ''), coalesce(strftime(traded_at, '%Y-%m'), 'unknown')
            FROM {grants.view("fund_trades", "partner_feed")}"""
    )


def publish_changes(data_dir):
    grants = _GrantResolver(data_dir)

    def read_snapshot(condition):
        accounts = _current_accounts(f"(FROM crm_accounts WHERE {condition})")
        view = grants.view("crm_accounts", "partner_feed", source=accounts)
        rows = grants.rows(
            f"SELECT account_id, account_name, segment, country, email FROM {view}"
        )
        return {key: values for key, *values in rows if key is not None}

    previous = read_snapshot("loaded_at < '2024-04-01'")
    current = read_snapshot("true")
    for key in previous | current:
        if previous.get(key) != current.get(key):
            operation = (
                "insert"
                if key not in previous
                else "delete" if key not in current else "update"
            )
            yield key, operation, *current.get(key, [None] * 4)


def subscriber_view(data_dir) -> list[dict]:
    grants = _GrantResolver(data_dir)
    view = grants.view(
        "crm_accounts", "partner_feed", source="(SELECT DISTINCT * FROM crm_accounts)"
    )
    return fetch_dicts(grants.connection, f"FROM {view}")
