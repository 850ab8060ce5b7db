"""Publish governed views to consumers as files, messages or change data capture (CDC) feeds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonekit.functions.columns import first_match
from zonekit.lake import Lake
from zonekit.operators.governance import TableAccess
from zonekit.operators.layers import DISTRIBUTION, LayerCatalog
from zonekit.operators.loading import KeyedTable, insert_new, filter_new_keys
from zonekit.sinks.delimited import DelimitedTable
from zonekit.sinks.spark_catalog import escape_name
from zonekit.sinks.tables import Table

LAYER = "distribution"

_PAYLOAD_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "true",
}


def publish_files(
    lake: Lake,
    name: str,
    view: DataFrame,
    partition_by: Sequence[str] = (),
    stored_as: type[Table] = DelimitedTable,
    governed_by: str | None = None,
) -> DataFrame:
    """Write a view to the distribution layer, register the new files, and return the table.

    Previous files may contain data whose access has since been revoked, so they are moved from the
    consumer's directory to ``withdrawn`` in the work directory, outside the distribution layer.

    ``governed_by`` names a tenant whose users may query the table subject to its grants. Omit it
    for a single consumer's extract, since a table is unrestricted until a grant references it.
    """
    table = stored_as(lake.work / LAYER / escape_name(name), partition_by=partition_by)
    published_df = lake.database(LAYER).register(name, table.replace(view))
    if governed_by:
        LayerCatalog(lake).register(governed_by, DISTRIBUTION, name, table)
    table.retire_earlier(lake.work / "withdrawn" / escape_name(name))
    return published_df


def to_messages(view: DataFrame, key: str) -> DataFrame:
    """Serialize each row to a ``message_key`` and a JSON ``payload`` of its non-null fields."""
    return view.select(
        F.col(key).cast("string").alias("message_key"),
        F.to_json(F.struct("*"), _PAYLOAD_OPTIONS).alias("payload"),
    )


def parse_payload(schema: StructType) -> Column:
    """Deserialize a message's JSON payload to a struct, as a subscriber would."""
    return F.from_json("payload", schema, _PAYLOAD_OPTIONS)


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots, with the new values."""
    values = F.struct(*new_df.drop(key).columns)
    before, after = F.col("_old"), F.col("_new")
    operations = [(before.isNull(), "insert"), (after.isNull(), "delete")]
    return (
        old_df.select(key, values.alias("_old"))
        .join(new_df.select(key, values.alias("_new")), key, "full")
        .filter(~before.eqNullSafe(after))
        .select(key, first_match(operations, "update").alias("operation"), "_new.*")
    )


class MessageFeed:
    """A subscriber's outbox of new rows. Rows with the same ``identity`` value are duplicates."""

    def __init__(self, lake: Lake, name: str, key: str, identity: str):
        self.outbox = lake.table(f"{LAYER}/{escape_name(name)}")
        # The IDs may be hidden from the subscriber, so store them outside the distribution layer.
        self._handled = lake.table(f"handled/{escape_name(name)}", compact=True)
        self._key, self._identity = key, identity

    def send(self, batch_df: DataFrame, access: TableAccess, tag: str) -> None:
        """Publish rows not seen in earlier batches, applying the subscriber's access controls.

        Processed IDs are committed last, so a replayed batch identifies the same rows as new.
        """
        new_df = filter_new_keys(batch_df.distinct(), self._handled, [self._identity])
        self.outbox.append(to_messages(access.view(new_df), self._key), tag=tag)
        insert_new(
            self._handled,
            batch_df.select(self._identity).distinct(),
            [self._identity],
            tag=tag,
        )


class ChangeFeed:
    """A subscriber's CDC outbox and a snapshot of the data delivered so far."""

    def __init__(self, lake: Lake, name: str, key: str):
        feed_dir = lake.work / LAYER / escape_name(name)
        self.outbox = Table(feed_dir / "outbox")
        self._delivered = KeyedTable(feed_dir / "snapshot", [key], ["delivery_no"])
        self._key = key

    def deliver(self, snapshot: DataFrame) -> DataFrame:
        """Publish and return the changes since the last delivery.

        Changes are persisted before they are published. If a run is interrupted in between, the
        next call publishes the persisted changes and defers any newer ones to the following call.
        """
        delivery_no = self.outbox.version + 1
        tag = f"delivery_{delivery_no}"
        if self._delivered.exists:
            previous_snapshot = self._delivered.read().filter(
                F.col("operation") != "delete"
            )
            changes = diff_snapshots(previous_snapshot, snapshot, self._key)
        else:
            value_cols = snapshot.drop(self._key).columns
            changes = snapshot.select(
                self._key, F.lit("insert").alias("operation"), *value_cols
            )
        versioned_changes = changes.withColumn("delivery_no", F.lit(delivery_no))
        stored_changes = self._delivered.append(versioned_changes, tag=tag).appended(
            tag
        )
        self.outbox.append(to_messages(stored_changes, self._key), tag=tag)
        return stored_changes.drop("delivery_no")
