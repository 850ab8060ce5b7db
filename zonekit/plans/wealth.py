"""Business rules for the wealth tenant's ``fund_trades`` and ``crm_accounts`` tables."""

from pyspark.sql import DataFrame

from zonekit.frames import latest
from zonekit.functions.columns import normalize_code
from zonekit.lake import Lake
from zonekit.operators.governance import TableAccess, Policy
from zonekit.sources.control_files import control_files

TENANT = "wealth"

# Sort keys for deduplication: the last record per trade or account is the current one.
REVISION_ORDER = ("revision", "record_id")
CHANGE_ORDER = ("changed_at", "change_id")

# Incremental jobs process the rows loaded before each cutoff date, then the remaining rows.
LOAD_CUTOFFS = ("2024-04-01",)

TRADE_MEASURES = ("units", "price", "gross", "fee", "net")

_CODE_COLUMNS = ("ticker", "side")


def tables(lake: Lake) -> dict[str, DataFrame]:
    return {name: lake.read(name) for name in ("fund_trades", "crm_accounts")}


def select_trade_records(records: DataFrame, *columns: str) -> DataFrame:
    """Select the keys and given columns from records with a trade ID, normalizing code columns."""
    valid_df = records.dropna(subset="trade_id").select(
        "trade_id", *REVISION_ORDER, *columns
    )
    return valid_df.withColumns(
        {name: normalize_code(name) for name in _CODE_COLUMNS if name in columns}
    )


def trades(lake: Lake, *columns: str) -> DataFrame:
    """Return the latest record for each trade, with its keys and the given columns."""
    return latest(
        select_trade_records(lake.read("fund_trades"), *columns),
        ["trade_id"],
        REVISION_ORDER,
    )


def get_current_accounts(changes: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from each account's latest change, excluding deleted accounts."""
    required_columns = dict.fromkeys(
        [*columns, "account_id", "is_deleted", *CHANGE_ORDER]
    )
    latest_df = latest(
        changes.dropna(subset="account_id").select(*required_columns),
        ["account_id"],
        CHANGE_ORDER,
    )
    return latest_df.filter("NOT is_deleted").select(*columns)


def load_policy(lake: Lake) -> Policy:
    return Policy(control_files(lake), TENANT)


def access(lake: Lake, user: str, table_name: str) -> TableAccess:
    return load_policy(lake).access(user, {table_name: lake.read(table_name)})[
        table_name
    ]
