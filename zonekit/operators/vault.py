"""Load Data Vault hubs, links and satellites. Loads are append-only and idempotent.

Hash keys are derived from business keys, so tables can be loaded independently. Sources have a
``loaded_at`` column, and are loaded either in full or incrementally by ``loaded_at``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.frames import latest, union_all
from zonekit.functions.columns import before, first_match, hash_key
from zonekit.operators.loading import filter_new_keys
from zonekit.operators.sequences import Sequences, next_non_null, previous_non_null
from zonekit.sinks.tables import Table


class KeySource(NamedTuple):
    """A source table and its columns that contain a hub's business keys."""

    name: str
    rows: DataFrame
    columns: Sequence[str]


def hub_key(hub: str, business_key: str) -> Column:
    """Return the hub hash key. A null business key is hashed too, as the unknown member."""
    return hash_key(F.lit(hub), business_key)


def load_hub(table: Table, hub: str, sources: Sequence[KeySource]) -> None:
    """Append new business keys with their earliest record source. Source order breaks ties."""
    source_keys = union_all(
        source.rows.select(
            F.explode(F.array(*source.columns).cast("array<string>")).alias(
                "business_key"
            ),
            F.col("loaded_at").alias(f"_seen{i}"),
        )
        for i, source in enumerate(sources)
    )
    first_seen_by_source = [F.min(f"_seen{i}") for i in range(len(sources))]
    first_seen = F.least(*first_seen_by_source, F.lit(None))
    record_source = first_match(
        (seen_at == first_seen, source.name)
        for seen_at, source in zip(first_seen_by_source, sources)
    )
    grouped = source_keys.dropna(subset="business_key").groupBy("business_key")
    business_keys = grouped.agg(
        first_seen.alias("loaded_at"), record_source.alias("record_source")
    )
    new_keys = filter_new_keys(business_keys, table, ["business_key"])
    hub_hash = hub_key(hub, "business_key").alias("hub_key")
    table.append(
        new_keys.select("business_key", hub_hash, "loaded_at", "record_source")
    )


class HubReference(NamedTuple):
    """A hub referenced by a link, with its business key column and its hash key column."""

    hub: str
    column: str
    key_column: str


def load_link(table: Table, rows: DataFrame, ends: Sequence[HubReference]) -> None:
    """Append new business key combinations with their earliest load time."""
    columns = [ref.column for ref in ends]
    combinations = rows.groupBy(*columns).agg(F.min("loaded_at").alias("loaded_at"))
    hub_keys = {ref.key_column: hub_key(ref.hub, ref.column) for ref in ends}
    new_links = filter_new_keys(combinations, table, columns)
    table.append(new_links.withColumns({"link_key": hash_key(*columns), **hub_keys}))


@dataclass(frozen=True)
class Satellite:
    """Attribute history for a hub. ``order`` defines load order and must be unique per change."""

    hub: str
    key: str
    attributes: Sequence[str]
    order: Sequence[str]

    def new_rows(self, feed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
        """Return each key's first row and any row whose attributes differ from the previous one.

        The latest existing row per key acts as a high-water mark: changes up to it are skipped as
        already loaded, and the next change is compared against it.
        """
        feed = feed.dropna(subset=self.key).select(
            self.key, *self.order, *self.attributes
        )
        changes = feed.withColumn("_is_stored", F.lit(None).cast("boolean"))
        sequences = Sequences(changes, [self.key], [*self.order, "_is_stored"])
        changes = changes.distinct()
        state = F.struct(*self.attributes)
        is_new = ~state.eqNullSafe(F.col("_before"))
        measures = {"_before": previous_non_null(state)}
        if existing is not None:
            latest_existing = latest(
                existing.select(*feed.columns), [self.key], self.order
            )
            changes = changes.unionByName(
                latest_existing.withColumn("_is_stored", F.lit(True))
            )
            measures["_is_loaded"] = next_non_null(F.col("_is_stored"))
            is_new &= F.coalesce("_is_stored", "_is_loaded").isNull()
        return (
            sequences.scan(changes, **measures)
            .filter(is_new)
            .select(
                hub_key(self.hub, self.key).alias("hub_key"),
                hash_key(*self.attributes).alias("hash_diff"),
                *feed.columns,
            )
        )

    def load(self, table: Table, feed: DataFrame) -> None:
        table.append(self.new_rows(feed, table.read() if table.exists else None))


def build_pit_table(
    satellites: Mapping[str, DataFrame],
    key: str,
    order: Sequence[str],
    snapshot_dates: Sequence[str],
) -> DataFrame:
    """Build a point-in-time table of each satellite's latest row per key at the start of each date.

    Rows are identified by the last ``order`` column. All dates are computed in one aggregation.
    """
    row_id = order[-1]
    satellite_rows = union_all(
        satellite.select(key, *order, F.lit(name).alias("_satellite"))
        for name, satellite in satellites.items()
    )

    def get_latest_row_id(name: str, snapshot_date: str) -> Column:
        is_eligible = before("loaded_at", snapshot_date) & (F.col("_satellite") == name)
        return F.max_by(row_id, F.when(is_eligible, F.struct(*order))).alias(
            f"{name}_{row_id}"
        )

    def build_snapshot(snapshot_date: str) -> Column:
        row_ids = [get_latest_row_id(name, snapshot_date) for name in satellites]
        return F.struct(
            F.lit(snapshot_date).cast("date").alias("snapshot_date"), *row_ids
        )

    return (
        satellite_rows.groupBy(key)
        .agg(F.array(*map(build_snapshot, snapshot_dates)).alias("_snapshots"))
        .select(key, F.inline("_snapshots"))
        .dropna(how="all", subset=[f"{name}_{row_id}" for name in satellites])
    )
