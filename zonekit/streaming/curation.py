"""Curate streaming data and write it directly to the distribution layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.functions.columns import any_of
from zonekit.lake import Lake
from zonekit.operators.curation import to_signed_deltas
from zonekit.operators.loading import KeyedTable
from zonekit.plans.wealth import REVISION_ORDER, select_trade_records
from zonekit.storage import materialize
from zonekit.streaming.batches import AVAILABLE_NOW, Pace, for_each_batch

_TRADE_COLUMNS = ["account_id", "ticker", "side", "traded_at", "units", "net"]
_GROUP_KEYS = ["trade_date", "ticker"]


def stream_upsert_trades(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert incoming trades and corrections, and incrementally update daily totals per fund.

    A correction retracts the superseded record's contribution from its original day and fund.
    """
    lake = Lake(spark, data_dir, work_dir)
    trades = KeyedTable(lake.work / "distribution/trades", ["trade_id"], REVISION_ORDER)
    totals = lake.table("distribution/daily_totals", merge=_sum_deltas)

    def upsert_batch(records: DataFrame, tag: str) -> None:
        if trades.has(tag):
            return
        changes = materialize(
            trades.changes(select_trade_records(records, *_TRADE_COLUMNS))
        )
        # Commit the trades last, so that a replay computes the same changes for the totals.
        totals.append(_sum_deltas(_compute_deltas(to_signed_deltas(changes))), tag=tag)
        trades.append(changes.select("new.*").sortWithinPartitions("trade_id"), tag=tag)

    columns = ["trade_id", *REVISION_ORDER, *_TRADE_COLUMNS]
    for_each_batch(
        lake, "upsert_trades", "fund_trades", upsert_batch, pace, columns=columns
    )
    return totals.read().select(
        *_GROUP_KEYS,
        "trades",
        "corrected_trades",
        F.when(F.col("with_units") > 0, F.col("units")).alias("units_total"),
        F.when(F.col("with_net") > 0, F.col("net")).alias("net_total"),
    )


def _compute_deltas(signed_trades: DataFrame) -> DataFrame:
    sign = F.col("sign").cast("bigint")
    count_conditions = {
        "trades": F.lit(True),
        "corrected_trades": F.col("revision") > 1,
        "with_units": F.col("units").isNotNull(),
        "with_net": F.col("net").isNotNull(),
    }
    return signed_trades.select(
        F.to_date("traded_at").alias("trade_date"),
        "ticker",
        *(
            F.when(cond, sign).otherwise(0).alias(name)
            for name, cond in count_conditions.items()
        ),
        (sign * F.zeroifnull("units")).alias("units"),
        (sign * F.zeroifnull("net")).cast("decimal(38,2)").alias("net"),
    )


def _sum_deltas(contributions: DataFrame) -> DataFrame:
    """Sum the deltas per group, dropping groups whose metrics all sum to zero."""
    metrics = contributions.drop(*_GROUP_KEYS).columns
    sums = contributions.groupBy(*_GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    return sums.filter(any_of([F.col(name) != 0 for name in metrics]))
