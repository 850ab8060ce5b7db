"""Incrementally update data profiles as new files arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.frames import build_range_filter
from zonekit.functions import json_text
from zonekit.functions.values import TypedValue
from zonekit.lake import Lake
from zonekit.operators import profiling
from zonekit.operators.classification import Classifier
from zonekit.operators.loading import KeyedTable, filter_new_keys
from zonekit.sources.notifications import explode_notifications
from zonekit.sources.objects import (
    OBJECT_ID,
    data_files,
    filter_by_dataset_locations,
    with_content,
)
from zonekit.sources.records import (
    RECORD_EXTENSIONS,
    cells,
    file_value,
    read_json_lines,
    read_records,
    sound,
)
from zonekit.storage import materialize
from zonekit.streaming.batches import AVAILABLE_NOW, Pace, for_each_batch

_COLUMN_KEYS = ["location", "column_name"]


def profile_new_arrivals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Profile and classify each dataset's columns as file notifications arrive.

    Each micro-batch parses only unprocessed files, merges their summaries with the stored ones,
    and reclassifies the columns of the affected datasets. Unreadable files are recorded in
    ``unreadable_arrivals``. Returns one row per dataset and column.
    """
    lake = Lake(spark, data_dir, work_dir)
    classifier = Classifier()
    merge = partial(profiling.merge_text_summaries, dataset="location")
    summary_table = lake.table("arrival_profiles", merge=merge)
    label_table = KeyedTable(lake.work / "arrival_classes", _COLUMN_KEYS, ["version"])
    unreadable_table = lake.table("unreadable_arrivals", compact=True)
    profiled_table = lake.table(
        "profiled_files", compact=True, cluster_by=["modified_at"]
    )

    def profile_batch(messages: DataFrame, tag: str) -> None:
        if profiled_table.has(tag):
            return
        listing = data_files(lake.read("lake_objects"), *RECORD_EXTENSIONS)
        listing = listing.select(*OBJECT_ID, "modified_at", "location", "extension")
        notified_files = materialize(
            listing.join(explode_notifications(messages), OBJECT_ID, "left_semi")
        )
        range_filter = build_range_filter(notified_files, "modified_at")
        new_files = materialize(
            filter_new_keys(
                notified_files, profiled_table, OBJECT_ID, among=range_filter
            )
        )
        files = with_content(
            new_files, lake.read("lake_objects", spread=True).filter(range_filter)
        )
        batch_summaries = materialize(_summarize_files(files, classifier))
        valid_summaries = batch_summaries.filter("unreadable IS NULL").drop(
            "unreadable"
        )
        unreadable_table.append(
            batch_summaries.select("unreadable.*").dropna(), tag=tag
        )
        updated_summaries = merge(
            filter_by_dataset_locations(
                summary_table.append(valid_summaries, tag=tag).unmerged(),
                valid_summaries,
            )
        )
        labels = classifier.labelled(updated_summaries).select(
            *_COLUMN_KEYS, "label", "sensitivity"
        )
        label_table.append(
            labels.withColumn("version", F.lit(label_table.version + 1)), tag=tag
        )
        # Mark the files as profiled last, so a retried batch selects the same new files.
        profiled_table.append(new_files.select(*OBJECT_ID, "modified_at"), tag=tag)

    for_each_batch(
        lake, "profile_arrivals", "queue_messages", profile_batch, pace, spread=True
    )
    profiles = profiling.build_text_profiles(summary_table.read(), "location")
    return profiles.join(label_table.read().drop("version"), _COLUMN_KEYS)


def _summarize_files(files: DataFrame, classifier: Classifier) -> DataFrame:
    """Summarize the files' columns and emit one row per ``unreadable`` file in a single pass."""
    is_unreadable = F.col("file_format") == "unreadable"
    empty_array = F.array().cast("array<string>")
    placeholder_record = F.when(
        is_unreadable, json_text.record(empty_array, empty_array)
    )
    records = read_records(files).withColumns(
        {
            "unreadable": F.when(is_unreadable, F.struct(*OBJECT_ID)),
            "record": F.coalesce("record", placeholder_record),
        }
    )
    cells_df = cells(sound(records), file_value, with_marker=True)
    return profiling.summarize_text_cells(
        cells_df, ["location", "unreadable"], **classifier.cell_counts()
    )


def stream_profile_partitions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a daily profile of each portal log field, including late-arriving files.

    Each micro-batch appends only its own counts, sums and min/max values, so earlier lines are
    never reprocessed.
    """
    lake = Lake(spark, data_dir, work_dir)
    merge = partial(profiling.merge_number_summaries, partition="dt")
    summary_table = lake.table("portal_profiles", merge=merge)

    def profile_batch(lines: DataFrame, tag: str) -> None:
        cells_df = cells(
            sound(read_json_lines(lines)), TypedValue.of_json, with_marker=True
        )
        summary_table.append(profiling.summarize_numeric_cells(cells_df, "dt"), tag=tag)

    columns = ["dt", "line"]
    for_each_batch(
        lake,
        "profile",
        "portal_logs",
        profile_batch,
        pace,
        columns=columns,
        spread=True,
    )
    return profiling.build_numeric_profiles(summary_table.read(), "dt").select(
        "dt",
        F.col("column_name").alias("field_name"),
        *(
            "row_count",
            "null_count",
            "number_count",
            "min_number",
            "max_number",
            "mean_number",
        ),
    )
