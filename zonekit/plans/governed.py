"""Read and query tables with a user's access grants enforced."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from zonekit.frames import empty_df, union_all
from zonekit.lake import Lake
from zonekit.operators.catalog import Catalog
from zonekit.operators.conversion import ObjectStore
from zonekit.operators.governance import Policy
from zonekit.operators.governed_sql import extract_candidate_names, run_sql
from zonekit.operators.layers import LayerCatalog
from zonekit.operators.scanning import read_table
from zonekit.plans import wealth
from zonekit.sources.control_files import control_files

DESK_SUBTOTALS = """
    SELECT CAST(grouping(desk) + grouping(asset_class) AS INT) AS total_level,
           desk,
           asset_class,
           sum(row_count) AS row_count,
           count(DISTINCT account_id) AS accounts,
           CAST(sum(net) AS DECIMAL(38, 2)) AS net_total
    FROM (SELECT desk, asset_class, account_id, count(*) AS row_count, sum(net) AS net
          FROM fund_trades
          GROUP BY ALL)
    GROUP BY ROLLUP (desk, asset_class)
"""

TRADES_BY_SEGMENT = """
    WITH trades AS (
        SELECT max_by(struct(account_id, net), struct(revision, record_id)) AS trade
        FROM fund_trades
        WHERE trade_id IS NOT NULL AND record_id IS NOT NULL AND revision IS NOT NULL
        GROUP BY trade_id
    ), traders AS (
        SELECT trade.account_id, count(*) AS trades, sum(trade.net) AS net
        FROM trades
        GROUP BY ALL
    ), accounts AS (
        SELECT account_id,
               max_by(struct(segment, country, is_deleted), struct(changed_at, change_id)) AS now
        FROM crm_accounts
        WHERE account_id IS NOT NULL AND change_id IS NOT NULL
          AND changed_at IS NOT NULL AND is_deleted IS NOT NULL
        GROUP BY account_id
    )
    SELECT accounts.account_id IS NOT NULL AS matched,
           now.segment,
           now.country,
           sum(trades) AS trades,
           count(traders.account_id) AS accounts,
           CAST(sum(net) AS DECIMAL(38, 2)) AS net_total
    FROM traders
    LEFT JOIN accounts ON accounts.account_id = traders.account_id AND NOT now.is_deleted
    GROUP BY ALL
"""

TOP_FUNDS_BY_MONTH = """
    WITH turnover AS (
        SELECT date_format(to_date(traded_at), 'yyyy-MM') AS trade_month,
               upper(trim(ticker)) AS ticker,
               sum(gross) AS gross_total,
               count(*) AS row_count
        FROM fund_trades
        WHERE traded_at IS NOT NULL AND gross IS NOT NULL AND trim(ticker) <> ''
        GROUP BY ALL
    )
    SELECT trade_month,
           fund_rank,
           ticker,
           CAST(gross_total AS DECIMAL(38, 2)) AS gross_total,
           row_count,
           CAST(month_total AS DECIMAL(38, 2)) AS month_total
    FROM (SELECT *, row_number() OVER (PARTITION BY trade_month
                                       ORDER BY gross_total DESC, ticker) AS fund_rank
          FROM turnover)
    JOIN (SELECT trade_month, sum(gross_total) AS month_total FROM turnover GROUP BY ALL)
    USING (trade_month)
    WHERE fund_rank <= 10
"""


def governed_sql(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    user: str,
    sql: str,
    tenant: str = wealth.TENANT,
) -> DataFrame:
    """Apply a user's grants to a tenant's tables, then run an arbitrary SQL query on them.

    The query can reference the tenant's curated and published tables, as well as its raw catalog
    tables, which are read from their files. Files of other tables are never read.
    """
    lake = Lake(spark, data_dir, work_dir)
    contents = ObjectStore(lake).contents()
    partitions = Catalog(lake).partitions()
    typed_tables = wealth.tables(lake) if tenant == wealth.TENANT else {}
    tables = {
        name: df
        for name, df in typed_tables.items()
        if name in extract_candidate_names(sql)
    }
    tables |= LayerCatalog(lake).tables(_is_candidate_table(tenant, sql))
    for name, entry in get_raw_catalog_entries(lake, tenant, sql).items():
        if name not in tables:
            tables[name] = read_table(contents, entry, partitions)
    return run_sql(spark, sql, Policy(control_files(lake), tenant).views(user, tables))


def get_raw_catalog_entries(lake: Lake, tenant: str, sql: str) -> dict[str, Row]:
    """Return the catalog entries a query may reference, keeping the lowest table ID per name."""
    entries = Catalog(lake).tables().filter(_is_candidate_table(tenant, sql))
    return dict(
        entries.groupBy("table_name").agg(F.min_by(F.struct("*"), "table_id")).collect()
    )


def _is_candidate_table(tenant: str, sql: str) -> Column:
    return (F.col("tenant") == tenant) & F.lower("table_name").isin(
        extract_candidate_names(sql)
    )


def governed_columns(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    user: str = "support_agent",
) -> DataFrame:
    """Read the accounts, applying only the user's table-level and column-level grants.

    Only granted columns are exposed to the user. The others are added back as nulls so that the
    result has the same schema for every user.
    """
    lake = Lake(spark, data_dir, work_dir)
    accounts = lake.read("crm_accounts")
    access = wealth.access(lake, user, "crm_accounts")
    granted_df = replace(access, predicates=frozenset()).relation(
        accounts, "crm_accounts"
    )
    return union_all([empty_df(spark, accounts.schema), granted_df]).select(
        *("change_id", "account_id", "account_name", "segment", "country"),
        *("email", "phone", "last_ip"),
        F.lit(",".join(sorted(granted_df.columns))).alias("granted_columns"),
    )


def read_governed_rows(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    user: str = "desk_analyst",
) -> DataFrame:
    """Read the trade records, applying only the user's table-level and row-level grants."""
    lake = Lake(spark, data_dir, work_dir)
    trades = lake.read("fund_trades")
    access = wealth.access(lake, user, "fund_trades")
    view = replace(access, columns=frozenset()).view(trades)
    return view.select(
        "record_id", "trade_id", "ticker", "asset_class", "desk", "net", "note"
    )


def read_governed_cells(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    user: str = "risk_auditor",
) -> DataFrame:
    """Read the trade records, applying all the user's grants and masking denied cells with null."""
    lake = Lake(spark, data_dir, work_dir)
    trades = lake.read("fund_trades")
    access = wealth.access(lake, user, "fund_trades")
    return access.view(trades).select(
        "record_id",
        "trade_id",
        "account_id",
        "ticker",
        "side",
        "desk",
        "gross",
        "fee",
        "traded_at",
    )


def visible_rows_per_user(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    table: str = "fund_trades",
) -> DataFrame:
    """Report effective access as the rows and cells of a table that are visible to each user.

    Also counts each user's invalid predicates, which grant no access.
    """
    lake = Lake(spark, data_dir, work_dir)
    return wealth.load_policy(lake).coverage(table, lake.read(table))


def governed_sql_rollup(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    user: str = "desk_analyst",
) -> DataFrame:
    """Aggregate the trade records visible to a user by desk and asset class, with subtotals."""
    return _run_governed_query(Lake(spark, data_dir, work_dir), user, DESK_SUBTOTALS)


def governed_sql_join(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    user: str = "desk_analyst",
) -> DataFrame:
    """Join the trades and accounts visible to a user and aggregate by segment and country."""
    return _run_governed_query(Lake(spark, data_dir, work_dir), user, TRADES_BY_SEGMENT)


def governed_sql_ranking(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    user: str = "risk_auditor",
) -> DataFrame:
    """Rank each month's top ten funds by the turnover visible to a user."""
    return _run_governed_query(
        Lake(spark, data_dir, work_dir), user, TOP_FUNDS_BY_MONTH
    )


def _run_governed_query(lake: Lake, user: str, sql: str) -> DataFrame:
    return run_sql(
        lake.spark, sql, wealth.load_policy(lake).views(user, wealth.tables(lake))
    )
