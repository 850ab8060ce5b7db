"""Build curated tables from raw tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.concurrency import run_concurrently
from zonekit.frames import split_by_cutoffs, latest, union_all
from zonekit.functions.columns import normalize_code, parse_strict_date, format_month
from zonekit.lake import Lake
from zonekit.operators import integrity
from zonekit.operators.curation import curate
from zonekit.operators.layers import CURATION, LayerCatalog
from zonekit.operators.loading import KeyedTable, insert_new
from zonekit.plans import wealth

# Validation rules for curated trades, keyed by the rejection reason reported on failure.
TRADE_RULES = {
    "missing_field": "account_id IS NOT NULL AND ticker IS NOT NULL AND traded_at IS NOT NULL",
    "bad_side": "side IN ('BUY', 'SELL')",
    "bad_units": "units > 0",
    "bad_amount": "net = gross - coalesce(fee, 0)",
    "bad_settlement": "settle_date >= coalesce(trade_date, settle_date)",
}


def curate_trades(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: Mapping[str, str] = TRADE_RULES,
) -> DataFrame:
    """Deduplicate, standardize and validate the raw trade records.

    Returns the latest record of each trade with its failed rules. Valid trades are registered as
    ``trades`` in the curated layer, partitioned by month. Invalid trades and records without a
    trade ID are quarantined. A rejected revision never falls back to an earlier one.
    """
    lake = Lake(spark, data_dir, work_dir)
    records = lake.read("fund_trades")
    has_id = F.col("trade_id").isNotNull()
    trades = latest(records.filter(has_id), ["trade_id"], wealth.REVISION_ORDER)
    transformations = {
        "ticker": normalize_code("ticker"),
        "side": normalize_code("side"),
        "trade_date": F.to_date("traded_at"),
        "settle_date": parse_strict_date(F.col("settle_on")),
        "trade_month": format_month("traded_at"),
    }
    validated_df = curate(
        union_all([trades, records.filter(~has_id)]),
        transformations,
        {"missing_trade_id": "trade_id IS NOT NULL", **rules},
    )
    table = lake.screened_table("curated/trades", partition_by=["trade_month"]).replace(
        validated_df
    )
    lake.database("curated").register("trades", table)
    LayerCatalog(lake).register(wealth.TENANT, CURATION, "trades", table)
    return (
        table.screened()
        .filter(has_id)
        .select(
            *("trade_id", "record_id", "account_id", "ticker", "side", "units", "net"),
            *("trade_date", "settle_date"),
            F.coalesce("reason", F.lit("")).alias("failed_rules"),
            F.when(F.col("reason").isNull(), "curated")
            .otherwise("rejected")
            .alias("status"),
        )
    )


def merge_account_changes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoffs: Sequence[str] = wealth.LOAD_CUTOFFS,
) -> DataFrame:
    """Upsert the account change feed in batches to maintain each account's current state.

    Returns one row per non-deleted account. Deletes are kept as tombstones in ``curated/accounts``
    so that a late-arriving older change can't restore a deleted account.
    """
    lake = Lake(spark, data_dir, work_dir)
    accounts = KeyedTable(
        lake.work / "curated/accounts", ["account_id"], wealth.CHANGE_ORDER
    )
    null_key_table = lake.table("curated/keyless_changes")
    has_id = F.col("account_id").isNotNull()
    for batch in split_by_cutoffs(lake.read("crm_accounts"), "loaded_at", cutoffs):
        run_concurrently(
            spark,
            partial(accounts.upsert, batch.filter(has_id)),
            partial(
                insert_new,
                null_key_table,
                batch.filter(~has_id).distinct(),
                ["change_id"],
            ),
        )
    attributes = ["parent_id", "account_name", "segment", "country", "email", "phone"]
    current_accounts = accounts.read().filter("NOT is_deleted")
    return current_accounts.select("account_id", "change_id", *attributes, "changed_at")


def model_integrity_tests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Test the trade records against the integrity constraints that the models assume.

    Returns one row per load month and test. Failing rows are written to ``failing_rows``.
    """
    lake = Lake(spark, data_dir, work_dir)
    records = lake.read("fund_trades").withColumn(
        "load_month", format_month("loaded_at")
    )
    accounts = wealth.get_current_accounts(lake.read("crm_accounts"), "account_id")
    tests = {
        "trade_id_not_null": integrity.not_null("trade_id"),
        "record_id_unique": integrity.unique("record_id"),
        "revision_unique": integrity.unique(
            "trade_id", "revision", copies_share="record_id"
        ),
        "side_accepted": integrity.accepted_values(
            normalize_code("side"), ["BUY", "SELL"]
        ),
        "account_exists": integrity.relationship("account_id", accounts),
    }
    failures = (
        lake.table("failing_rows")
        .replace(integrity.failing_rows(records, tests))
        .read()
    )
    failure_counts = failures.groupBy("load_month", "test_name").agg(
        F.count("*").alias("rows_failed")
    )
    return (
        records.groupBy("load_month")
        .agg(F.count("*").alias("rows_tested"))
        .withColumn("test_name", F.explode(F.lit(list(tests))))
        .join(failure_counts, ["load_month", "test_name"], "left")
        .fillna({"rows_failed": 0})
        .withColumn("passed", F.col("rows_failed") == 0)
    )
