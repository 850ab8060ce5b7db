"""Compare jobs that can't be expressed in SQL with their pure Python reference implementations."""

import json

import pytest

from tests.brute_force import arrivals, datasets, documents, models, portal, views
from tests.support import assert_same_rows, to_dicts, to_sorted_tuples
from zonekit.__main__ import discover_jobs
from zonekit.plans.replication import drop_null_fields
from zonekit.streaming.publishing import publish_stream

BRUTE_FORCE = {
    name: getattr(module, name)
    for module in (arrivals, datasets, documents, models, portal, views)
    for name in discover_jobs()
    if hasattr(module, name)
}


@pytest.mark.parametrize("job", BRUTE_FORCE)
def test_job_matches_brute_force(results, data_dir, job):
    assert_same_rows(results[job].result(), BRUTE_FORCE[job](data_dir))


def test_drop_null_fields_preserves_other_values(spark, data_dir):
    rows = to_sorted_tuples(drop_null_fields(spark, data_dir))
    parsed = [(*row[:-1], json.loads(row[-1])) for row in rows]
    assert_same_rows(parsed, portal.without_null_fields(data_dir))


def test_published_messages_match_subscriber_view(spark, data_dir):
    fields = [
        "change_id",
        "account_name",
        "segment",
        "country",
        "is_deleted",
        "changed_at",
    ]

    def build_message(row):
        non_null = {name: value for name, value in row.items() if value is not None}
        payload = json.dumps(
            non_null, default=lambda ts: ts.isoformat(timespec="microseconds")
        )
        key = None if row["account_id"] is None else str(row["account_id"])
        return key, json.loads(payload), *(row[name] for name in fields)

    published = [
        (
            row["message_key"],
            json.loads(row["payload"]),
            *(row[name] for name in fields),
        )
        for row in to_dicts(publish_stream(spark, data_dir))
    ]
    assert_same_rows(published, map(build_message, views.subscriber_view(data_dir)))
