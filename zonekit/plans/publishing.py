"""Publish the data that a consumer is authorized to read to the distribution layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.functions.columns import before, format_month
from zonekit.lake import Lake
from zonekit.operators.publishing import ChangeFeed, publish_files
from zonekit.plans import wealth
from zonekit.plans.curation import curate_trades
from zonekit.sinks.tables import Table


def publish_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    user: str = "partner_feed",
) -> DataFrame:
    """Export the trade records visible to a consumer as files partitioned by month.

    The files are pipe-delimited, registered as a table and overwritten on each run. Partition
    values come from the governed view, so masked values can't leak into a path. Returns the rows as
    the consumer will read them.
    """
    lake = Lake(spark, data_dir, work_dir)
    view = wealth.access(lake, user, "fund_trades").view(lake.read("fund_trades"))
    month = F.coalesce(format_month("traded_at"), F.lit("unknown"))
    export_df = view.withColumn("trade_month", month)
    published_df = publish_files(
        lake, f"fund_trades_for_{user}", export_df, ["trade_month"]
    )
    columns = [
        "record_id",
        "ticker",
        "asset_class",
        "side",
        "units",
        "net",
        "traded_at",
        "note",
    ]
    return published_df.select(*columns, "trade_month")


def publish_monthly_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Curate the trades, and publish their net amounts by month, desk and ticker.

    ``trades`` and ``monthly_totals`` are both cataloged, so stewards' grants govern them. Grants
    apply per table: the totals include all curated trades, regardless of the grants on ``trades``.
    """
    lake = Lake(spark, data_dir, work_dir)
    curate_trades(spark, data_dir, str(lake.work))
    grouped = (
        lake.database("curated").read("trades").groupBy("trade_month", "desk", "ticker")
    )
    totals = grouped.agg(F.sum("net").alias("net"))
    return publish_files(
        lake, "monthly_totals", totals, ["trade_month"], Table, wealth.TENANT
    )


def publish_changes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    user: str = "partner_feed",
    cutoffs: Sequence[str] = wealth.LOAD_CUTOFFS,
) -> DataFrame:
    """Publish an incremental change feed that keeps a subscriber's copy of the accounts in sync.

    A new subscriber is first backfilled with one batch per cutoff. Returns the last batch: one
    insert, update or delete per changed account. An account that is no longer visible to the
    subscriber is emitted as a delete.
    """
    lake = Lake(spark, data_dir, work_dir)
    changes = lake.read("crm_accounts")
    access = wealth.access(lake, user, "crm_accounts")
    feed = ChangeFeed(lake, f"account_changes_for_{user}", "account_id")

    def build_snapshot(loaded_changes: DataFrame) -> DataFrame:
        view = access.view(
            wealth.get_current_accounts(loaded_changes, *loaded_changes.columns)
        )
        columns = ["account_id", "account_name", "segment", "country", "email"]
        return view.dropna(subset="account_id").select(*columns)

    for cutoff in sorted(cutoffs)[feed.outbox.version :]:
        feed.deliver(build_snapshot(changes.filter(before("loaded_at", cutoff))))
    return feed.deliver(build_snapshot(changes))
