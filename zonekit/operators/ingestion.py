"""Ingest objects from event notifications: route, convert and register them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.concurrency import run_concurrently
from zonekit.frames import build_range_filter, union_all
from zonekit.functions import keys
from zonekit.functions.columns import first_match
from zonekit.lake import Lake
from zonekit.operators.conversion import (
    STANDARD_CONVERTERS,
    UNSUPPORTED,
    ObjectStore,
    with_output_keys,
)
from zonekit.operators.loading import insert_new
from zonekit.operators.registration import register
from zonekit.operators.tenants import TenantRegistry
from zonekit.sources.control_files import (
    CONTROL_ROUTES,
    FORWARDED_TABLE,
    UPLOAD_KEY,
    as_uploads,
)
from zonekit.sources.notifications import status_code
from zonekit.sources.objects import (
    OBJECT_ID,
    data_files,
    is_data_route,
    registrable_files,
    with_key_parts,
)
from zonekit.sources.records import RECORD_EXTENSIONS
from zonekit.storage import materialize

SUCCESS_OUTCOMES = ("ignored", "forwarded", "accepted")


def ingest(lake: Lake, notified_objects: DataFrame) -> DataFrame:
    """Ingest a batch of distinct objects and return them with an ``outcome`` column.

    Idempotent: every step skips completed work, so the same objects can be re-ingested at any time.
    """
    store = ObjectStore(lake)
    all_objects = lake.read("lake_objects")
    routed_df = materialize(
        _route_objects(notified_objects, all_objects, TenantRegistry.of(lake))
    )
    # Objects are appended in time order, so a range filter skips reading unrelated file content.
    in_batch_range = build_range_filter(routed_df, "modified_at")
    objects = lake.read("lake_objects", spread=True).filter(in_batch_range)

    def convert_files() -> None:
        pending_df = routed_df.filter(F.col("route") == keys.ROUTE_CONVERT).select(
            *OBJECT_ID, "is_known"
        )
        files = data_files(objects, *keys.CONVERTIBLE_EXTENSIONS).join(
            pending_df, OBJECT_ID
        )
        store.convert(files, only_check=~F.col("is_known"))

    def forward_control_files() -> None:
        control_files = routed_df.filter(
            F.col("route").isin(*CONTROL_ROUTES) & F.col("is_known")
        )
        uploads = as_uploads(all_objects.filter(in_batch_range)).join(
            control_files, OBJECT_ID, "left_semi"
        )
        insert_new(lake.table(FORWARDED_TABLE, compact=True), uploads, UPLOAD_KEY)

    run_concurrently(lake.spark, convert_files, forward_control_files)
    outcomes = _with_outcomes(routed_df, store.failures())
    accepted_df = outcomes.filter(F.col("outcome") == "accepted")
    raw_files = registrable_files(objects).select(
        *OBJECT_ID, "content", F.col("object_key").alias("origin_key")
    )
    contents = union_all(
        [raw_files, store.converted().filter(in_batch_range).select(*raw_files.columns)]
    )
    register(lake, accepted_df, data_files(contents, *RECORD_EXTENSIONS))
    return outcomes


def _route_objects(
    notified_objects: DataFrame, objects: DataFrame, tenants: TenantRegistry
) -> DataFrame:
    joined_df = notified_objects.join(
        objects.select(*OBJECT_ID, "modified_at"), OBJECT_ID, "left"
    )
    is_missing = is_data_route(F.col("route")) & F.col("modified_at").isNull()
    enriched_df = tenants.with_owner(with_key_parts(joined_df))
    return enriched_df.withColumn(
        "route", F.when(is_missing, keys.ROUTE_IGNORE).otherwise(F.col("route"))
    )


def _with_outcomes(routed_df: DataFrame, failures: DataFrame) -> DataFrame:
    outcome_rules = [
        (F.col("route") == keys.ROUTE_IGNORE, "ignored"),
        (
            (F.col("route") == keys.ROUTE_CONVERT) & F.col("converted_key").isNull(),
            UNSUPPORTED,
        ),
        (F.col("reason").isNotNull(), F.col("reason")),
        (~F.col("is_known"), "unknown_tenant"),
        (F.col("route").isin(*CONTROL_ROUTES), "forwarded"),
    ]
    is_accepted = F.col("outcome") == "accepted"
    return (
        with_output_keys(routed_df, STANDARD_CONVERTERS)
        .join(failures, [*OBJECT_ID, "modified_at"], "left")
        .withColumn("outcome", first_match(outcome_rules, "accepted"))
        .withColumns(
            {
                "status_code": status_code(~F.col("outcome").isin(*SUCCESS_OUTCOMES)),
                "data_key": F.when(
                    is_accepted, F.coalesce("converted_key", "object_key")
                ),
                "database_name": F.when(is_accepted, F.col("database_name")),
                "table_name": F.when(is_accepted, keys.table_name(F.col("dataset"))),
            }
        )
    )
