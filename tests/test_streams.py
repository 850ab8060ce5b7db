"""Tests that streaming results are independent of batch boundaries, arrival order and restarts."""

from pathlib import Path
from random import Random
from uuid import uuid4

import pytest

from tests.brute_force.files import table
from tests.handmade import populate_lake
from tests.support import (
    TinyLake,
    assert_same_rows,
    day,
    make_queue_message,
    stopping_before_commit,
    to_sorted_tuples,
)
from zonekit.__main__ import discover_jobs
from zonekit.plans.ingestion import ingest_arrivals
from zonekit.sinks import tables
from zonekit.sources.notifications import notices
from zonekit.sources.schemas import SCHEMAS
from zonekit.streaming.access import stream_access_commands
from zonekit.streaming.batches import Pace
from zonekit.streaming.curation import stream_upsert_trades
from zonekit.streaming.ingestion import list_arrivals
from zonekit.streaming.profiling import profile_new_arrivals

# Maps each job to its source table and the table it commits last.
STREAMS = {
    "ingest_stream": ("queue_messages", "streamed_outcomes"),
    "list_arrivals": ("lake_objects", "arrival_events"),
    "stream_arrival_counts": ("queue_messages", "arrival_counts"),
    "stream_access_commands": ("control_files", "grant_states"),
    "replicate_incremental": ("portal_logs", "replica"),
    "stream_profile_partitions": ("portal_logs", "portal_profiles"),
    "profile_new_arrivals": ("queue_messages", "profiled_files"),
    "stream_upsert_trades": ("fund_trades", "trades"),
    "publish_stream": ("crm_accounts", "handled"),
}


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory):
    lake = TinyLake(spark, tmp_path_factory.mktemp("whole"))
    populate_lake(lake)
    return lake


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_batches_with_interruption_match_single_batch(whole, tiny, name):
    job, (source, last_committed_table) = discover_jobs()[name], STREAMS[name]
    for table_name in SCHEMAS.keys() - {source}:
        tiny.add(table_name, *table(whole.data_dir, table_name))
    rows = table(whole.data_dir, source)
    rows = Random(0).sample(rows, len(rows))
    tiny.add(source, *rows[0::2])
    tiny.run(job)
    tiny.add(source, *rows[1::2])
    with stopping_before_commit(last_committed_table):
        tiny.run(job)
    assert_same_rows(tiny.run(job), to_sorted_tuples(whole.query(job)))


def test_group_emptied_by_correction_is_removed(tiny):
    tiny.add("fund_trades", dict(trade_id=1, ticker="old", units=5, traded_at=day(1)))
    tiny.add("fund_trades", dict(trade_id=1, revision=3, ticker="new"))
    tiny.add("fund_trades", dict(trade_id=1, revision=2, ticker="late"))
    totals_df = tiny.run(stream_upsert_trades, pace=Pace(batch_bytes=1))
    assert to_sorted_tuples(totals_df) == [(None, "NEW", 1, 1, None, None)]
    assert tiny.lake.table("distribution/trades").version == 4


def test_stream_without_input_files_returns_empty_result(spark, tmp_path):
    (tmp_path / "fund_trades.parquet").mkdir()
    assert stream_upsert_trades(spark, str(tmp_path)).isEmpty()


def test_relisted_object_emits_one_event_in_queue_message_format(tiny):
    for keys in (["_a/.b/c d+%\xe9"], ["_a/.b/c d+%\xe9", "new/"]):
        tiny.add_objects(dict.fromkeys(keys, ""))
        tiny.run(list_arrivals)
    assert to_sorted_tuples(notices(tiny.stored("arrival_events")), "object_key") == [
        (key,) for key in keys
    ]
    assert tiny.stored("arrival_events").count() == 2


def test_small_batches_clean_up_temp_data_and_do_not_rewrite_large_state(
    spark, tiny, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_UNMERGED_COMMITS", 3)
    tiny.add("fund_trades", *(dict(trade_id=i, units=1) for i in range(20_000)))
    tiny.run(stream_upsert_trades)
    [initial_location] = tiny.lake.table("distribution/trades").locations()
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(checkpoint_dir.iterdir())
    for trade_id in range(6):
        tiny.add("fund_trades", dict(trade_id=trade_id, revision=2, units=2))
    totals_df = tiny.run(stream_upsert_trades, pace=Pace(batch_bytes=1))
    assert to_sorted_tuples(totals_df, "trades", "units_total") == [(20_000, 20_006)]
    locations = tiny.lake.table("distribution/trades").locations()
    assert (
        locations[0] == initial_location
        and len(locations) <= 3
        and set(checkpoint_dir.iterdir()) == entries_before
    )


def test_new_checkpoint_for_existing_tables_raises_instead_of_skipping_batches(tiny):
    tiny.run(list_arrivals)
    Path(tiny.work_dir, "checkpoints").rename(Path(tiny.work_dir, uuid4().hex))
    with pytest.raises(Exception, match="another checkpoint"):
        tiny.run(list_arrivals)


def test_ingested_revoke_propagates_to_grant_stream(tiny):
    tiny.add("tenant_registry", dict(acronym="wealth"))
    tiny.add_policy("GRANT SELECT ON visits TO nurse")
    assert to_sorted_tuples(tiny.run(stream_access_commands), "in_force") == [(True,)]
    revoke = {".config/access-config.txt": "REVOKE SELECT ON visits TO nurse"}
    tiny.add_objects(revoke, modified_at=day(2))
    tiny.add("queue_messages", make_queue_message("m", *revoke))
    tiny.run(ingest_arrivals)
    assert to_sorted_tuples(tiny.run(stream_access_commands), "in_force") == [(False,)]


def test_new_arrivals_update_profile_and_can_change_label(tiny):
    # The email address is fictitious.
    files = {
        "a/t/1.csv": "to\na@b.example",
        "a/t/2.json": '{"to":""}\n{}',
        "a/t/3.csv": b"\xff",
    }
    tiny.add_objects({**files, "a/t/unannounced.csv": "to\nx"})
    columns = ["row_count", "null_count", "distinct_estimate", "label"]
    profiles = []
    for notified_keys in (["a/t/1.csv"], files):
        tiny.add(
            "queue_messages",
            make_queue_message(f"m{len(notified_keys)}", *notified_keys),
        )
        profiles += to_sorted_tuples(tiny.run(profile_new_arrivals), *columns)
    assert profiles == [(1, 0, 1, "email"), (3, 1, 2, "email")]
    assert to_sorted_tuples(tiny.stored("unreadable_arrivals"), "object_key") == [
        ("a/t/3.csv",)
    ]
    tiny.add("queue_messages", make_queue_message("last", "a/t/unannounced.csv"))
    assert to_sorted_tuples(tiny.run(profile_new_arrivals), *columns) == [
        (4, 1, 3, "none")
    ]
