"""Declarative data integrity tests for a model's tables."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.concurrency import run_concurrently
from zonekit.frames import join_spread, union_all
from zonekit.storage import materialize


class IntegrityError(ValueError):
    """Raised when newly built tables fail a required integrity test."""


class KeyTest(NamedTuple):
    """A test that passes or fails per distinct key rather than per row."""

    columns: Sequence[str]
    bad_keys: Callable[[DataFrame], DataFrame]


# A row-level test is a boolean Column that is true for failing rows.
Test = KeyTest | Column


def not_null(column: str) -> Test:
    return F.col(column).isNull()


def accepted_values(value: Column, accepted: Sequence[object]) -> Test:
    """Build a test that each non-null value is in ``accepted``."""
    return ~value.isin(*accepted)


def unique(*columns: str, copies_share: str | None = None) -> Test:
    """Build a test that non-null keys are unique, allowing duplicates that match on ``copies_share``."""
    is_duplicate = (
        F.min(copies_share) < F.max(copies_share) if copies_share else F.count("*") > 1
    )

    def find_duplicate_keys(df: DataFrame) -> DataFrame:
        keys = (
            df.dropna(subset=columns)
            .groupBy(*columns)
            .agg(is_duplicate.alias("_repeated"))
        )
        return keys.filter("_repeated").select(*columns)

    return KeyTest(columns, find_duplicate_keys)


def relationship(
    column: str, parent: DataFrame, parent_column: str | None = None
) -> Test:
    """Build a referential integrity test: each non-null foreign key must exist in ``parent``."""
    parent_keys = parent.select(F.col(parent_column or column).alias(column))

    def find_orphan_keys(df: DataFrame) -> DataFrame:
        return (
            df.select(column).dropna().distinct().join(parent_keys, column, "left_anti")
        )

    return KeyTest([column], find_orphan_keys)


def failing_rows(df: DataFrame, tests: Mapping[str, Test]) -> DataFrame:
    """Return each row once per failed test, with a ``test_name`` column.

    Key tests find invalid keys using only the key columns, then join them back to the full rows.
    """
    key_tests = {
        name: test for name, test in tests.items() if isinstance(test, KeyTest)
    }
    jobs = [partial(materialize, test.bad_keys(df)) for test in key_tests.values()]
    flagged_df, conditions = df, dict(tests)
    for i, (name, bad_keys) in enumerate(
        zip(key_tests, run_concurrently(df.sparkSession, *jobs))
    ):
        flagged_keys = bad_keys.withColumn(f"_fails{i}", F.lit(True))
        flagged_df = join_spread(
            flagged_df, flagged_keys, key_tests[name].columns, df.columns, "left"
        )
        conditions[name] = F.col(f"_fails{i}")
    failed_tests = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    exploded_df = flagged_df.select(
        *df.columns, F.explode(failed_tests).alias("test_name")
    )
    return exploded_df.dropna(subset="test_name")


def enforce_tests(*checks: tuple[DataFrame, Mapping[str, Test]]) -> None:
    """Run the tests for several tables in one job and raise ``IntegrityError`` if any fail."""
    violations = union_all(
        (test.bad_keys(df) if isinstance(test, KeyTest) else df.filter(test)).select(
            F.lit(name).alias("test_name")
        )
        for df, tests in checks
        for name, test in tests.items()
    )
    if counts := dict(violations.groupBy("test_name").count().collect()):
        raise IntegrityError(f"violations by test: {counts}")
