"""Dimensional and normalized models of the trades and accounts."""

from collections.abc import Sequence
from functools import partial
from importlib import resources
from itertools import batched
from uuid import uuid4

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.concurrency import MAX_CONCURRENT_ACTIONS, run_concurrently
from zonekit.frames import join_spread, latest, single_row_df, union_all
from zonekit.lake import Lake
from zonekit.operators import dimensional, hierarchy, integrity
from zonekit.operators.deployment import Model
from zonekit.operators.normalized import Entity, count_attribute_values
from zonekit.operators.saved_models import InvalidModel, SavedModel
from zonekit.plans import wealth
from zonekit.storage import StoragePath, materialize, new_scratch_folder

FUND = Entity("fund", "ticker", ("fund_name", "fund_family", "asset_class"))
FAMILY = Entity("family", "fund_family", ("family_country",))
FUND_ATTRIBUTES = (*FUND.attributes, *FAMILY.attributes)
TRADE_ATTRIBUTES = ("account_id", "side", "desk", "traded_at", *wealth.TRADE_MEASURES)
SNAPSHOT_MONTHS = ("2024-01", "2024-02", "2024-03", "2024-04", "2024-05", "2024-06")


def build_fund_dimension(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 1 fund dimension: one row per ticker, plus one for missing tickers."""
    lake = Lake(spark, data_dir, work_dir)
    funds = _build_fund_dimension(
        wealth.trades(lake, "ticker", *FUND.attributes, "traded_at")
    )
    return lake.table("dimensions/fund").replace(funds).read()


def build_account_dimension(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 account dimension: one row per version, with its validity period."""
    lake = Lake(spark, data_dir, work_dir)
    versions = _build_account_history(lake, ["account_name", "segment", "country"])
    return lake.table("dimensions/account").replace(versions).read().drop("account_key")


def _build_fund_dimension(trades: DataFrame) -> DataFrame:
    order_by = ["traded_at", "record_id"]
    funds = dimensional.build_current_dimension(
        trades, FUND.key, FUND.attributes, order_by, "fund_key"
    )
    return funds.withColumnRenamed("source_rows", "trades")


def _build_account_history(lake: Lake, tracked_columns: Sequence[str]) -> DataFrame:
    changes = lake.read("crm_accounts")
    return dimensional.history_dimension(
        changes,
        "account_id",
        tracked_columns,
        wealth.CHANGE_ORDER,
        "is_deleted",
        "account_key",
    )


def build_star_schema(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build a reporting star schema: a trade fact table with date, fund and account dimensions.

    Each trade references the account version that was valid at trade time, or the unknown member.
    The tables are written under ``star`` and checked for referential integrity. Returns one row per
    trade, joined to its fund and account dimensions.
    """
    lake = Lake(spark, data_dir, work_dir)
    measures = ["account_id", "units", "net"]

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return lake.table(f"star/{name}").replace(df).read()

    def build_dim_account() -> DataFrame:
        versions = _build_account_history(lake, ["segment", "country"])
        return write_table(
            "dim_account", dimensional.with_unknown_member(versions, "account_key")
        )

    def build_fact_trade() -> DataFrame:
        facts = trades.select("trade_id", "ticker", "traded_at", *measures)
        keyed_df = dimensional.with_version_key(
            facts, accounts, "account_id", "traded_at", "account_key"
        )
        date_key = dimensional.date_key("traded_at").alias("date_key")
        fund_key = dimensional.member_surrogate_key("ticker").alias("fund_key")
        return write_table(
            "fact_trade",
            keyed_df.select("trade_id", date_key, fund_key, "account_key", *measures),
        )

    latest_df = wealth.trades(lake, "ticker", *FUND.attributes, "traded_at", *measures)
    trades, accounts = run_concurrently(
        spark, lambda: materialize(latest_df), build_dim_account
    )
    dates, funds, fact = run_concurrently(
        spark,
        lambda: write_table(
            "dim_date", dimensional.date_dimension(trades, "traded_at")
        ),
        lambda: write_table("dim_fund", _build_fund_dimension(trades)),
        build_fact_trade,
    )
    dimensions = {"date_key": dates, "fund_key": funds, "account_key": accounts}
    integrity.enforce_tests(*_foreign_key_checks(fact, dimensions))
    return (
        fact.transform(_join_dimension, funds.select("fund_key", "ticker"), "fund_key")
        .transform(
            _join_dimension,
            accounts.select("account_key", "segment", "country"),
            "account_key",
        )
        .select(
            *(
                "trade_id",
                "date_key",
                "fund_key",
                "account_key",
                "ticker",
                "account_id",
            ),
            (F.col("account_key") != dimensional.UNKNOWN_KEY).alias("account_known"),
            *("segment", "country", "units", "net"),
        )
    )


def _join_dimension(trades: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Left join a parent table, handling key skew toward one fund or the unknown member."""
    return join_spread(trades, parent, [key], ["trade_id"], "left")


def _foreign_key_checks(child: DataFrame, parents: dict[str, DataFrame]) -> list[tuple]:
    """Build checks that each non-null foreign key in the child matches exactly one parent row."""
    relationship_checks = {
        f"{key} is found": integrity.relationship(key, df)
        for key, df in parents.items()
    }
    unique_checks = [
        (df, {f"{key} is unique": integrity.unique(key)}) for key, df in parents.items()
    ]
    return [(child, relationship_checks), *unique_checks]


def build_position_snapshot(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    months: Sequence[str] = SNAPSHOT_MONTHS,
) -> DataFrame:
    """Build a snapshot of holdings per account, fund and month, including months without trades."""
    lake = Lake(spark, data_dir, work_dir)
    position_key = ["account_id", "ticker"]
    units = F.col("units")
    side = F.col("side")
    trades = wealth.trades(lake, *position_key, "traded_at", "side", "units")
    movements = trades.dropna().filter((units > 0) & side.isin("BUY", "SELL"))
    signed_units = F.when(side == "BUY", units).otherwise(-units)
    snapshot = dimensional.build_monthly_snapshot(
        movements, position_key, "traded_at", signed_units, months
    )
    column_renames = {
        "movements": "trades",
        "change": "units_change",
        "balance": "units_held",
    }
    table = lake.table("star/fact_position", partition_by=["snapshot_month"])
    return table.replace(snapshot.withColumnsRenamed(column_renames)).read()


def build_hierarchy_bridge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the account hierarchy bridge table, with one row per account and ancestor.

    The bridge makes any level of the hierarchy reachable with a single join. Accounts that are part
    of a cycle are written to ``star/account_cycles``.
    """
    lake = Lake(spark, data_dir, work_dir)
    ancestors = hierarchy.find_ancestors(_account_links(lake))
    account = F.col("node").alias("account_id")
    bridge = ancestors.select(
        account,
        F.col("ancestor").alias("ancestor_id"),
        "depth",
        F.col("next_up").isNull().alias("is_top"),
    )
    cycles = ancestors.filter("next_up = node").select(
        account, (F.col("depth") + 1).alias("length")
    )
    bridge_table, _ = run_concurrently(
        spark,
        lambda: lake.table("star/bridge_account").replace(bridge),
        lambda: lake.table("star/account_cycles").replace(cycles),
    )
    return bridge_table.read()


def rollup_account_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up accounts and trades to the root account of each corporate group.

    If a group's parent links form a cycle, the lowest account ID in the cycle is used as its root.
    """
    lake = Lake(spark, data_dir)
    trade_totals = (
        wealth.trades(lake, "account_id", "net")
        .groupBy(F.col("account_id").alias("node"))
        .agg(F.count("*").alias("trades"), F.sum("net").alias("net"))
    )
    return (
        hierarchy.find_roots(_account_links(lake))
        .join(trade_totals, "node", "left")
        .groupBy(F.col("root").alias("root_id"), "has_cycle")
        .agg(
            F.count("*").alias("accounts"),
            F.zeroifnull(F.sum("trades")).alias("trades"),
            F.zeroifnull(F.sum("net")).cast("decimal(38,2)").alias("net_total"),
        )
    )


def _account_links(lake: Lake) -> DataFrame:
    accounts = wealth.get_current_accounts(
        lake.read("crm_accounts"), "account_id", "parent_id"
    )
    return hierarchy.build_parent_links(accounts, "account_id", "parent_id")


def build_normalized_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Normalize the trades by moving fund and fund family attributes into their own tables.

    Conflicting attributes are resolved to the most frequent value and reported. The tables are
    written under ``normalized``. Returns them rejoined, one row per trade; ``differs`` flags trades
    whose source attributes differ from the resolved values.
    """
    lake = Lake(spark, data_dir, work_dir)
    trades = materialize(
        wealth.trades(lake, "ticker", *TRADE_ATTRIBUTES, *FUND_ATTRIBUTES)
    )
    value_counts = _count_attribute_votes(trades)
    tables = {
        "trade": trades.drop(*FUND_ATTRIBUTES),
        "fund": FUND.table(value_counts[FUND]),
        "family": FAMILY.table(value_counts[FAMILY]),
        "conflicts": _find_attribute_conflicts(value_counts),
    }
    writes = [
        partial(lake.table(f"normalized/{name}").replace, df)
        for name, df in tables.items()
    ]
    trade, fund, family, _ = (
        table.read() for table in run_concurrently(spark, *writes)
    )
    integrity.enforce_tests(
        *_foreign_key_checks(trade, {FUND.key: fund}),
        *_foreign_key_checks(fund, {FAMILY.key: family}),
    )
    source_df = trades.select(
        "trade_id", "ticker", F.struct(*FUND_ATTRIBUTES).alias("own")
    )
    fund_with_family = join_spread(fund, family, [FAMILY.key], [FUND.key], "left")
    return (
        _join_dimension(source_df, fund_with_family, FUND.key)
        .withColumn("differs", F.struct(*FUND_ATTRIBUTES) != F.col("own"))
        .select("trade_id", "ticker", *FUND_ATTRIBUTES, "differs")
    )


def normalized_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicting fund and family attributes, where normalization would lose data.

    Returns one row per key, attribute and conflicting value, with its first and last trade times.
    """
    trades = wealth.trades(
        Lake(spark, data_dir), "ticker", "traded_at", *FUND_ATTRIBUTES
    )
    return _find_attribute_conflicts(_count_attribute_votes(trades))


def _count_attribute_votes(trades: DataFrame) -> dict[Entity, DataFrame]:
    time_range_aggs = {
        "first_traded_at": F.min("traded_at"),
        "last_traded_at": F.max("traded_at"),
    }
    return count_attribute_values(trades, [FUND, FAMILY], **time_range_aggs)


def _find_attribute_conflicts(value_counts: dict[Entity, DataFrame]) -> DataFrame:
    conflicts = union_all(entity.conflicts(df) for entity, df in value_counts.items())
    return conflicts.withColumnRenamed("votes", "trades")


def deploy_described_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Deploy each model defined in a directory of JSON files, and list its tables.

    Without ``model_dir``, deploys this package's dimensional, normalized and Data Vault models.
    """
    lake = Lake(spark, data_dir, work_dir)
    if model_dir:
        files = [
            StoragePath(spark, path)
            for path in StoragePath(spark, model_dir).glob("*.json")
        ]
    else:
        files = list((resources.files(__package__) / "models").iterdir())
    models = [Model.from_json(file.read_text()) for file in files]
    if not models or len({model.name for model in models}) < len(models):
        raise ValueError(
            f"{model_dir} must describe at least one model, and none of them twice"
        )
    return union_all(
        run_concurrently(spark, *(partial(model.deploy, lake) for model in models))
    )


def deploy_saved_models(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deploy the latest saved version of every model in ``model_descriptions``.

    Returns one row per table with its load stage, row count and number of resolved references. A
    model that is ``invalid`` or has ``failed`` on the data gets a single row and doesn't block the
    others. The report is written to ``model_deployments``, including the error messages.
    """
    lake = Lake(spark, data_dir, work_dir)
    reports_dir = new_scratch_folder(spark)
    latest_df = latest(
        lake.read("model_descriptions"), ["model_name"], ["saved_at", "description_id"]
    )

    def deploy(name: str, body: str) -> None:
        try:
            report, status = (
                SavedModel.from_json(name, body, lake).deploy(lake),
                "deployed",
            )
        except (InvalidModel, PySparkException) as error:
            report = single_row_df(spark).select(F.lit(str(error)).alias("error"))
            status = "invalid" if isinstance(error, InvalidModel) else "failed"
        report = report.withColumns(
            {"model_name": F.lit(name), "status": F.lit(status)}
        )
        report.write.parquet(str(reports_dir / uuid4().hex))

    for batch in batched(
        latest_df.select("model_name", "body").toLocalIterator(), MAX_CONCURRENT_ACTIONS
    ):
        run_concurrently(spark, *(partial(deploy, *row) for row in batch))
    schema = """model_name string, status string, table_name string, stage_no int, row_count bigint,
        references_found bigint, error string"""
    report = spark.read.schema(schema).parquet(
        str(reports_dir), recursiveFileLookup=True
    )
    return lake.table("model_deployments").replace(report).read().drop("error")
