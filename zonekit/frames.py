"""General-purpose DataFrame transformations and join helpers."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType, TimestampNTZType

from zonekit.functions.columns import any_of, before, named

_SALT_COLUMN = "_salt"
_SALTS_PER_TASK = 4
_NUM_RANGE_BUCKETS = 64


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed values, evaluating each only once per row.

    The optimizer inlines a regular column's expression into every filter that references it. A
    generator prevents this, while still allowing predicate pushdown on the other columns.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def with_column_steps(
    rows: DataFrame, steps: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Add each step's columns in order, evaluating each column once.

    Steps can reference earlier columns. Step columns prefixed with ``_`` are dropped at the end.
    """
    for step in steps:
        rows = computed_once(rows, **step)
    return rows.drop(*(name for step in steps for name in step if name.startswith("_")))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, if larger."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema, making every column nullable."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns)


def single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(0, 1, numPartitions=1).select()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, ordered by the ``order`` columns.

    Partial aggregation means each task shuffles only one row per key, even for skewed keys.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_last")
    return (
        rows.groupBy(*keys)
        .agg(latest_row)
        .select(*keys, "_last.*")
        .select(*rows.columns)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's join keys.

    If the right side is too large to broadcast, it gets its own shuffle even when it was just
    grouped by these keys. AQE needs that shuffle to split skewed partitions on the left side.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _with_salt(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    num_salts = F.lit(_SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession))
    return rows.withColumn(_SALT_COLUMN, F.pmod(F.xxhash64(*map(named, by)), num_salts))


def fits_in_broadcast(rows: DataFrame) -> bool:
    """Check whether the plan's estimated size is within the auto-broadcast join threshold."""
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return int(str(size_bytes)) <= sql_conf.autoBroadcastJoinThreshold()


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two DataFrames that both grow with the input, avoiding a broadcast.

    The planner estimates size from compressed files and ignores exploded rows, so without the hint
    it can broadcast tables many times larger than the threshold through the driver.
    """
    return left.join(right.hint("merge"), list(keys), how)


def join_spread(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join that handles skew in ``rows``, regardless of Spark config.

    A small ``lookup`` is broadcast. Otherwise ``rows`` is salted with a hash of the ``by`` columns,
    and each ``lookup`` row is replicated only for the salts that occur with its key. This requires
    reading the join keys of ``rows`` twice.
    """
    if fits_in_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    salted_df = _with_salt(rows, by)
    salted_lookup_df = shuffle_join(
        salted_df.select(*keys, _SALT_COLUMN).distinct(), lookup, keys
    )
    return shuffle_join(salted_df, salted_lookup_df, [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def with_group_extremum(
    rows: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    by: Sequence[str],
    agg_func: Callable[[Column], Column] = F.min,
) -> DataFrame:
    """Add the minimum (or maximum) value per key, salting on the ``by`` columns to avoid skew."""
    salted_df = _with_salt(rows, by)
    partial_df = salted_df.groupBy(*keys, _SALT_COLUMN).agg(agg_func(value).alias(name))
    extrema_df = partial_df.withColumn(
        name, agg_func(F.col(name)).over(Window.partitionBy(*keys))
    )
    return shuffle_join(salted_df, extrema_df, [*keys, _SALT_COLUMN]).drop(_SALT_COLUMN)


def with_match_flag(
    rows: DataFrame, name: str, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a boolean column that flags rows with a null-safe key match in ``other_df``."""
    keys_df = other_df.select(*keys).distinct().withColumn(name, F.lit(True))
    return join_null_safe(rows, keys_df, keys, "left").withColumn(
        name, F.col(name).isNotNull()
    )


def build_range_filter(rows: DataFrame, col_name: str) -> Column:
    """Build a pushdown predicate that covers every value of a column in ``rows``.

    Integer, date and timestamp_ntz values are split into equal-width buckets, and each non-empty
    bucket contributes a min/max range. This keeps the filter selective when there are outliers,
    such as one old value among recent ones. Other types are not filtered.
    """
    value = F.col(col_name)
    data_type = rows.schema[col_name].dataType
    if not isinstance(data_type, IntegralType | DateType | TimestampNTZType):
        return F.lit(True)
    ordinal = (
        value
        if isinstance(data_type, IntegralType)
        else F.unix_date(value.cast("date"))
    )
    low, high = (
        rows.agg(agg_func(ordinal).cast("double")).scalar()
        for agg_func in (F.min, F.max)
    )
    bucketed_df = rows.select(
        value,
        F.width_bucket(ordinal, low, high, F.lit(_NUM_RANGE_BUCKETS)).alias("_part"),
    )
    ranges_df = bucketed_df.groupBy("_part", value.isNull()).agg(
        *(agg_func(value).cast("string") for agg_func in (F.min, F.max))
    )
    return any_of(
        [
            (
                value.isNull()
                if is_null
                else value.between(*(F.lit(x).cast(data_type) for x in bounds))
            )
            for _, is_null, *bounds in ranges_df.collect()
        ]
    )


def split_by_cutoffs(
    rows: DataFrame, time_col: str, cutoffs: Sequence[str]
) -> list[DataFrame]:
    """Split rows into disjoint batches: one before each cutoff, then one for the remainder."""
    batches = []
    for cutoff in sorted(cutoffs):
        is_before_cutoff = before(time_col, cutoff)
        batches.append(rows.filter(is_before_cutoff))
        rows = rows.filter(~is_before_cutoff)
    return [*batches, rows]
