"""Build dimensions and facts. Surrogate keys are hashes, so they match across runs and tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.frames import latest, single_row_df, union_all
from zonekit.functions.columns import hash_key
from zonekit.operators.sequences import Sequences, previous_non_null

UNKNOWN_DATE_KEY = -1
UNKNOWN_KEY = "0" * 32


def date_key(time_col: Column | str) -> Column:
    """Return the date as a ``yyyyMMdd`` integer, or ``UNKNOWN_DATE_KEY`` if it is null."""
    day = F.to_date(time_col)
    yyyymmdd = F.year(day) * 10_000 + F.month(day) * 100 + F.day(day)
    return F.coalesce(yyyymmdd, F.lit(UNKNOWN_DATE_KEY))


def member_surrogate_key(key: str) -> Column:
    """Return the surrogate key that :func:`build_current_dimension` assigns to a member."""
    return F.when(F.col(key).isNull(), UNKNOWN_KEY).otherwise(hash_key(key))


def with_unknown_member(
    dimension: DataFrame, surrogate: str, key: object = UNKNOWN_KEY
) -> DataFrame:
    """Append the unknown member row that unmatched facts reference. Its attributes are null."""
    unknown_member = single_row_df(dimension.sparkSession).select(
        F.lit(key).alias(surrogate)
    )
    return union_all([dimension, unknown_member])


def date_dimension(facts: DataFrame, time_col: str) -> DataFrame:
    """Build a date dimension with one row per distinct fact date, plus the unknown member."""
    days = facts.select(F.to_date(time_col).alias("calendar_date")).dropna().distinct()
    day = F.col("calendar_date")
    date_parts = {
        "year": F.year,
        "quarter": F.quarter,
        "month": F.month,
        "weekday": F.dayname,
    }
    attributes = [extract(day).alias(name) for name, extract in date_parts.items()]
    dimension = days.select(date_key(day).alias("date_key"), day, *attributes)
    return with_unknown_member(dimension, "date_key", UNKNOWN_DATE_KEY)


def build_current_dimension(
    df: DataFrame,
    key: str,
    attributes: Sequence[str],
    order: Sequence[str],
    surrogate: str,
) -> DataFrame:
    """Return one row per key with each attribute's latest non-null value and ``source_rows``.

    The unknown member is always present. It has a null key and counts the rows with null keys.
    """

    def latest_non_null(name: str) -> Column:
        is_eligible = F.col(key).isNotNull() & F.col(name).isNotNull()
        return F.max_by(name, F.when(is_eligible, F.struct(*order))).alias(name)

    with_counts = with_unknown_member(
        df.withColumn("source_rows", F.lit(1)), "source_rows", 0
    )
    return with_counts.groupBy(key).agg(
        member_surrogate_key(key).alias(surrogate),
        *map(latest_non_null, attributes),
        F.sum("source_rows").alias("source_rows"),
    )


def history_dimension(
    changes: DataFrame,
    key: str,
    attributes: Sequence[str],
    order: Sequence[str],
    deleted_col: str,
    surrogate: str,
) -> DataFrame:
    """Build an SCD Type 2 dimension: one row per key and version, valid until the next change.

    The first ``order`` column is the change timestamp. Only the last change per key and timestamp
    is kept, so no validity period is empty. A deletion leaves a gap in the history.
    """
    time = order[0]
    feed = changes.dropna(subset=key).select(key, *order, deleted_col, *attributes)
    state = F.when(~F.col(deleted_col), F.struct(*attributes))
    versions = Sequences(feed, [key], [time]).periods(
        latest(feed, [key, time], order), state, time
    )
    return versions.select(
        hash_key(key, time).alias(surrogate),
        key,
        F.col("period_no").alias("version_no"),
        *attributes,
        F.col(time).alias("valid_from"),
        F.col("closed_at").alias("valid_to"),
        F.col("closed_at").isNull().alias("is_current"),
    )


def with_version_key(
    facts: DataFrame, dimension: DataFrame, key: str, time_col: str, surrogate: str
) -> DataFrame:
    """Add the surrogate key of the dimension version valid at each fact's timestamp (as-of join).

    Facts and versions are unioned into one sequence per key, and each version is forward-filled
    onto the facts that follow it. A range join would pair every fact with every version of its key.
    """
    versions = dimension.dropna(subset=key).select(
        key,
        F.col("valid_from").alias(time_col),
        F.struct(surrogate, "valid_to").alias("_version"),
    )
    # Versions have a null tie-breaker, so they sort before facts with the same timestamp.
    timeline = union_all([facts.withColumn("_tie", F.hash(*facts.columns)), versions])
    valid_to = F.col("_valid.valid_to")
    version_key = F.when(
        valid_to.isNull() | (F.col(time_col) < valid_to), F.col("_valid")[surrogate]
    )
    return (
        Sequences(timeline, [key], [time_col, "_tie"])
        .scan(timeline, _valid=previous_non_null(F.col("_version")))
        .filter(F.col("_version").isNull())
        .select(
            *facts.columns, F.coalesce(version_key, F.lit(UNKNOWN_KEY)).alias(surrogate)
        )
    )


def build_monthly_snapshot(
    movements: DataFrame,
    keys: Sequence[str],
    time_col: str,
    amount: Column,
    months: Sequence[str],
) -> DataFrame:
    """Return the ``movements`` count, net ``change`` and closing ``balance`` per key and month.

    A key appears from the month of its first movement onward. One aggregation covers all months.
    """
    movement_month = F.trunc(F.to_date(time_col), "month")

    def aggregate_month(month: str) -> Column:
        start = F.lit(f"{month}-01").cast("date")
        return F.struct(
            F.lit(month).alias("snapshot_month"),
            F.count_if(F.col("_month") == start).alias("movements"),
            F.sum(
                F.when(F.col("_month") == start, F.col("_amount")).otherwise(0)
            ).alias("change"),
            F.sum(F.when(F.col("_month") <= start, F.col("_amount"))).alias("balance"),
        )

    return (
        movements.select(*keys, movement_month.alias("_month"), amount.alias("_amount"))
        .groupBy(*keys)
        .agg(F.array(*map(aggregate_month, months)).alias("_months"))
        .select(*keys, F.inline("_months"))
        .dropna(subset="balance")
    )
