import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.support import BUCKET, START, assert_same_rows, to_sorted_tuples
from zonekit.operators import governance, grants
from zonekit.operators.governance import TableAccess
from zonekit.operators.governed_sql import AccessDenied, run_sql
from zonekit.operators.predicates import compile_predicates
from zonekit.plans import access, governed, wealth
from zonekit.sources.control_files import parse_policy_lines
from zonekit.sources.schemas import SCHEMAS


@pytest.fixture(scope="module")
def table(spark):
    rows = [(1, "east", "one"), (2, "west", "two"), (3, None, "three")]
    return spark.createDataFrame(rows, "id int, desk string, hidden string")


@pytest.fixture(scope="module")
def views(table):
    return {
        "trades": TableAccess(predicates=frozenset(["desk = 'east'"])).sealed_view(
            table
        )
    }


COMMANDS = st.tuples(
    st.sampled_from(["GRANT", "GRANT", "REVOKE", "LIST", "LIST ALL"]),
    st.sampled_from(["ann", "bob"]),
    st.sets(st.sampled_from("abc")),
)


@given(st.lists(COMMANDS, min_size=20))
def test_list_commands_match_sequential_replay(spark, commands):
    active_grants, lines, expected = set(), [], []
    for line_no, (verb, user, columns) in enumerate(commands, start=1):
        if verb.startswith("LIST"):
            lines.append("LIST GRANT ON t" + f" TO {user}" * (verb == "LIST"))
            matches = [
                grant for grant in active_grants if verb != "LIST" or grant[0] == user
            ]
            expected += [(line_no, *grant) for grant in matches or [(None, None)]]
        else:
            lines.append(
                f"{verb} ALL ON t {'COLUMNS ' * bool(columns)}{','.join(columns)} TO {user}"
            )
            affected = {(user, target) for target in columns or [""]}
            active_grants = (
                active_grants | affected
                if verb == "GRANT"
                else active_grants - affected
            )
    upload = 1, BUCKET, ".acl/access-config.txt", START, "\n".join(lines)
    log_df = parse_policy_lines(
        spark.createDataFrame([upload], SCHEMAS["control_files"])
    )
    assert_same_rows(
        grants.evaluate_list_commands(log_df).select("line_no", "user_name", "target"),
        expected,
    )


def test_table_is_unrestricted_until_first_grant_and_stays_governed_after_revoke(tiny):
    tiny.add("crm_accounts", dict(account_id=1))
    tiny.add_policy("LIST GRANT ON crm_accounts", "GRANT ON crm_accounts")
    assert wealth.access(tiny.lake, "ann", "crm_accounts") == TableAccess(
        whole_table=True
    )
    tiny.add_policy(
        "GRANT ALL ON crm_accounts TO bob", "REVOKE ALL ON crm_accounts TO bob"
    )
    assert tiny.run(governed.governed_columns, user="ann").isEmpty()
    assert tiny.run(access.apply_access_commands).isEmpty()
    assert to_sorted_tuples(tiny.stored("governed_tables"), "table_name") == [
        ("crm_accounts",)
    ]
    quarantine_df = tiny.lake.screened_table("command_log").quarantine()
    assert to_sorted_tuples(quarantine_df, "line_no", "line") == [
        (2, "GRANT ON crm_accounts")
    ]


def test_column_and_row_grants_combine_at_cell_level(table):
    table_access = TableAccess(
        columns=frozenset(["id", "Desk"]), predicates=frozenset(["hidden = 'two'"])
    )
    assert to_sorted_tuples(table_access.view(table)) == [
        (1, None, None),
        (2, "west", "two"),
        (3, None, None),
    ]
    assert table_access.view(table).filter("hidden = 'one'").isEmpty()


def test_filter_on_unauthorized_column_is_rejected(table):
    visible_df = TableAccess(columns=frozenset(["id"])).relation(table, "trades")
    assert visible_df.columns == ["id"]
    with pytest.raises(AnalysisException):
        visible_df.filter("hidden = 'one'")


@pytest.mark.parametrize(
    "predicate",
    [
        "id >",
        "missing = 1",
        "id",
        "id > 1 alias",
        "id > 1) OR (true",
        "max(id) > 1",
        "rank() OVER (ORDER BY id) = 1",
        "rand() < 2",
        "id IN (SELECT 1)",
        "other.id = 1",
        "desk RLIKE '['",
        "id = 7 AND regexp_extract(desk, '(', 1) = 'a'",
        "desk LIKE 'a!b' ESCAPE '!'",
        "date_format(desk, 'bb') = ''",
        "reflect('java.lang.System', 'lineSeparator') <> ''",
    ],
)
def test_compile_predicates_drops_invalid_predicates(table, predicate):
    valid = ["desk RLIKE '^e'", "trades.id = 1"]
    assert list(compile_predicates(table, "trades", [predicate, *valid])) == valid


def test_predicate_error_hides_only_the_failing_row(spark, table, monkeypatch):
    failing_predicates = frozenset(
        ["desk > 5", "1 / (id - 1) = 1", "hidden RLIKE if(id = 3, 't', '[')"]
    )
    monkeypatch.delattr(type(spark.conf), "set")
    assert to_sorted_tuples(
        TableAccess(predicates=failing_predicates).view(table), "id"
    ) == [(2,), (3,)]
    masked_df = TableAccess(
        columns=frozenset(["id"]), predicates=failing_predicates
    ).sealed_view(table)
    assert to_sorted_tuples(masked_df, "id", "hidden") == [
        (1, None),
        (2, "two"),
        (3, "three"),
    ]
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_visible_row_counts_cover_all_users_across_multiple_scans(tiny, monkeypatch):
    monkeypatch.setattr(governance, "PREDICATES_PER_SCAN", 25)
    tiny.add("fund_trades", *(dict(units=units, ticker="A") for units in range(40)))
    predicates = [
        (n, text) for n in range(30) for text in (f"units < {n}", "ticker RLIKE '['")
    ]
    tiny.add_policy(
        *(f"GRANT SELECT ON fund_trades ROWS {text} TO {n}" for n, text in predicates)
    )
    counts_df = tiny.run(governed.visible_rows_per_user)
    expected = [(str(n), n, 1) for n in range(30)]
    assert_same_rows(
        counts_df.select("user_name", "visible_rows", "invalid_predicates"), expected
    )


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT hidden FROM trades;",
        "WITH a AS (TABLE Trades) SELECT hidden FROM a WHERE id IN (SELECT id FROM trades) -- note",
        "SELECT max(hidden) FROM trades JOIN VALUES (1), (2) AS v(id) USING (id)",
        'SELECT hidden FROM trades WHERE hidden <> \'{"class": "View"}\'',
    ],
)
def test_sql_reads_only_from_governed_view(spark, views, sql):
    assert to_sorted_tuples(run_sql(spark, sql, views)) == [("one",)]


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT * FROM {database}.trades",
        "SELECT * FROM IDENTIFIER('{database}' || '.trades')",
        "SELECT (SELECT max(hidden) FROM {database}.trades) FROM trades",
        "SELECT * FROM trades WHERE EXISTS (WITH a AS (TABLE {database}.trades) TABLE a)",
        "SELECT * FROM parquet.`{folder}`",
        "SELECT * FROM outside",
        "SELECT * FROM outside, (WITH outside AS (SELECT 1) TABLE outside)",
        "SELECT typo FROM {database}.trades",
        "SELECT TRANSFORM(id) USING 'true' FROM trades",
        "SELECT reflect('java.lang.System', 'lineSeparator')",
        "SELECT try_reflect('java.lang.System', 'lineSeparator')",
        "SELECT '${{spark.master}}'",
        "SELECT 1) UNION (SELECT 2",
        "DROP TABLE {database}.trades",
    ],
)
def test_sql_bypassing_governed_views_is_denied(spark, views, unguarded, sql):
    with pytest.raises(AccessDenied) as exc_info:
        run_sql(spark, sql.format(**unguarded), views)
    assert "hidden" not in str(exc_info.value)
    assert spark.catalog.tableExists(f"{unguarded['database']}.trades")


@pytest.mark.parametrize("columns", [[], ["id", "desk"]])
@pytest.mark.parametrize(
    "condition",
    [
        "a = b AND CAST(a AS INT) > 0",
        "a = b AND assert_true(coalesce(a, '1') = '1', a) IS NULL",
        "CAST(folder AS INT) > 0",
        "CAST(folder AS INT) > 0 AND desk = 'east'",
    ],
)
def test_hidden_values_do_not_leak_through_query_errors(
    spark, tmp_path, columns, condition
):
    rows = [(1, "east", "1", "1", "1"), (2, "west", "hidden", "hidden", "hidden")]
    df = spark.createDataFrame(
        rows, "id int, desk string, a string, b string, folder string"
    )
    df.coalesce(1).write.partitionBy("folder").parquet(str(tmp_path / "t"))
    table_access = TableAccess(
        columns=frozenset(columns), predicates=frozenset(["desk = 'east'"])
    )
    view = table_access.sealed_view(spark.read.parquet(str(tmp_path / "t")))
    assert to_sorted_tuples(
        run_sql(spark, f"SELECT id FROM t WHERE {condition}", {"t": view})
    ) == [(1,)]


@pytest.fixture(scope="module")
def unguarded(spark, table, tmp_path_factory):
    table_path = str(tmp_path_factory.mktemp("unguarded") / "trades")
    spark.sql("CREATE DATABASE unguarded")
    table.write.option("path", table_path).saveAsTable("unguarded.trades")
    table.createTempView("outside")
    yield {"database": "unguarded", "folder": table_path}
    spark.catalog.dropTempView("outside")
