"""Incrementally load a Data Vault of accounts and trades in batches."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.concurrency import run_concurrently
from zonekit.frames import split_by_cutoffs, union_all
from zonekit.functions.columns import normalize_code
from zonekit.lake import Lake
from zonekit.operators import vault
from zonekit.operators.vault import KeySource, HubReference, Satellite
from zonekit.plans.wealth import CHANGE_ORDER, LOAD_CUTOFFS, select_trade_records

LOAD_ORDER = ("loaded_at", *CHANGE_ORDER)
SATELLITES = {
    "profile": Satellite(
        "account",
        "account_id",
        ("account_name", "segment", "country", "is_deleted"),
        LOAD_ORDER,
    ),
    "contact": Satellite(
        "account", "account_id", ("email", "phone", "website", "last_ip"), LOAD_ORDER
    ),
}
PARENT_LINK = (
    HubReference("account", "account_id", "account_key"),
    HubReference("account", "parent_id", "parent_key"),
)
TRADE_LINK = (
    HubReference("trade", "trade_id", "trade_key"),
    HubReference("account", "account_id", "account_key"),
    HubReference("fund", "ticker", "fund_key"),
)
SNAPSHOT_DAYS = tuple(f"2024-{month:02}-01" for month in range(2, 8))


def build_data_vault(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoffs: Sequence[str] = LOAD_CUTOFFS,
) -> DataFrame:
    """Load the account feed into a hub, a parent link and two satellites for an auditable history.

    Returns the satellite rows, one for each change to a satellite's attributes.
    """
    lake = Lake(spark, data_dir, work_dir)
    hub = lake.table("crm_vault/hub_account")
    link = lake.table("crm_vault/link_parent")
    satellites = {name: lake.table(f"crm_vault/sat_{name}") for name in SATELLITES}
    key_columns = ["account_id", "parent_id"]
    for batch in split_by_cutoffs(lake.read("crm_accounts"), "loaded_at", cutoffs):
        run_concurrently(
            spark,
            partial(
                vault.load_hub,
                hub,
                "account",
                [KeySource("crm_accounts", batch, key_columns)],
            ),
            partial(
                vault.load_link, link, batch.dropna(subset=key_columns), PARENT_LINK
            ),
            *(
                partial(SATELLITES[name].load, table, batch)
                for name, table in satellites.items()
            ),
        )
    columns = ["change_id", "account_id", "loaded_at", "hub_key", "hash_diff"]
    return union_all(
        table.read().select(F.lit(name).alias("satellite"), *columns)
        for name, table in satellites.items()
    )


def load_vault_hubs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoffs: Sequence[str] = LOAD_CUTOFFS,
) -> DataFrame:
    """Load one hub row per account, fund and trade, with its first load time and record source."""
    lake = Lake(spark, data_dir, work_dir)
    hubs = {
        name: lake.table(f"vault/hub_{name}") for name in ("account", "fund", "trade")
    }
    records = lake.read("fund_trades").withColumn("ticker", normalize_code("ticker"))
    batches = (
        split_by_cutoffs(df, "loaded_at", cutoffs)
        for df in (lake.read("crm_accounts"), records)
    )
    for accounts, trades in zip(*batches):
        sources = {
            "account": [
                KeySource("crm_accounts", accounts, ["account_id", "parent_id"]),
                KeySource("fund_trades", trades, ["account_id"]),
            ],
            "fund": [KeySource("fund_trades", trades, ["ticker"])],
            "trade": [KeySource("fund_trades", trades, ["trade_id"])],
        }
        run_concurrently(
            spark,
            *(
                partial(vault.load_hub, hubs[name], name, sources[name])
                for name in hubs
            ),
        )
    return union_all(
        hub.read().select(F.lit(name).alias("hub"), "*") for name, hub in hubs.items()
    )


def load_vault_links(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoffs: Sequence[str] = LOAD_CUTOFFS,
) -> DataFrame:
    """Load one link row per distinct trade, account and fund combination across all revisions."""
    lake = Lake(spark, data_dir, work_dir)
    link = lake.table("vault/link_trade")
    records = select_trade_records(
        lake.read("fund_trades"), "account_id", "ticker", "loaded_at"
    )
    for batch in split_by_cutoffs(records, "loaded_at", cutoffs):
        vault.load_link(link, batch, TRADE_LINK)
    return link.read()


def build_vault_pit_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    days: Sequence[str] = SNAPSHOT_DAYS,
) -> DataFrame:
    """Build a point-in-time lookup of satellite rows per account and day to avoid range joins."""
    lake = Lake(spark, data_dir, work_dir)
    changes = lake.read("crm_accounts")
    satellite_dfs = {
        name: satellite.new_rows(changes) for name, satellite in SATELLITES.items()
    }
    pit_df = vault.build_pit_table(satellite_dfs, "account_id", LOAD_ORDER, days)
    return lake.table("crm_vault/pit_account").replace(pit_df).read()
