"""Fuzz tests with keys, control lines and messages built from tokens significant to each parser."""

import json
from random import Random

import pytest

from tests.support import TinyLake, assert_matches_sql, day
from zonekit.__main__ import discover_jobs
from zonekit.expected_sql import load_expected_sql

KEY_FRAGMENTS = [
    *"////ab=. \n",
    "xml",
    "XLSX",
    "-gen-raw",
    "cleanup.txt",
    "access-config.txt",
    "\xe9",
]
WORDS = [
    *"tu,",
    "",
    "\t",
    "a,b",
    "grant",
    "REVOKE",
    "LIST",
    "on",
    "TO",
    "COLUMNS",
    "rows",
    "all",
]
COMMANDS = [
    "GRANT SELECT ON t TO u",
    "GRANT ALL ON t COLUMNS a, b TO u",
    "REVOKE ALL ON t COLUMNS a TO u",
    "REVOKE SELECT ON t ROWS a TO u",
    "LIST GRANT ON t TO u",
]


@pytest.fixture(scope="module")
def scrambled(spark, tmp_path_factory):
    lake = TinyLake(spark, tmp_path_factory.mktemp("scrambled"))
    rng = Random(0)

    def make_key():
        return "".join(rng.choices(KEY_FRAGMENTS, k=rng.randrange(10)))

    def make_command():
        words = rng.choice(COMMANDS).split()
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(3)] = rng.choices(WORDS, k=rng.randrange(3))
        return " ".join(words)

    def maybe_corrupt(value):
        return (
            value if rng.random() < 0.9 else rng.choice([None, 1, "x", [], {}, [value]])
        )

    def make_body():
        def make_record():
            s3_entity = dict(
                bucket=maybe_corrupt(dict(name=maybe_corrupt("b"))),
                object=dict(key=maybe_corrupt(make_key())),
            )
            return maybe_corrupt(
                dict(awsRegion=maybe_corrupt("r"), s3=maybe_corrupt(s3_entity))
            )

        records = [make_record() for _ in range(rng.randrange(4))]
        return json.dumps(maybe_corrupt(dict(Records=maybe_corrupt(records))))

    lake.add_objects({make_key(): "" for _ in range(5_000)})
    lake.add(
        "queue_messages",
        *(dict(message_id=str(i), body=make_body()) for i in range(1_000)),
    )
    lake.add_policy(*(make_key() for _ in range(500)), name="cleanup.txt")
    for month in (2, 1, 2):
        lake.add_policy(*(make_command() for _ in range(1_000)), uploaded_at=day(month))
    return lake


@pytest.mark.parametrize(
    "name",
    [
        "route_objects",
        "extract_partitions",
        "derive_output_keys",
        "decode_notifications",
        "dead_letter_messages",
        "replay_dataset_lifecycle",
        "access_command_log",
        "grant_history",
        "list_grants",
    ],
)
def test_job_matches_expected_sql_on_random_input(scrambled, name):
    assert_matches_sql(
        scrambled.query(discover_jobs()[name]),
        scrambled.data_dir,
        load_expected_sql()[name],
    )
