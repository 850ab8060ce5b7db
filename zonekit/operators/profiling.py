"""Column profiling: exact profiles and mergeable summaries for incremental loads.

Exact statistics are computed from per-value counts. The counts are partially aggregated within each
task, so a heavily skewed value adds only one row per task to the shuffle.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from zonekit.frames import computed_once, join_null_safe, single_row_df, union_all
from zonekit.functions.columns import finite, named
from zonekit.functions.values import NUMBER_TYPES
from zonekit.sources.objects import OBJECT_ID
from zonekit.sources.records import cell_value, read_file_cells

# 2**14 buckets keep the standard error of a distinct count under one percent.
SKETCH_BITS = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 10_000
WHOLE_TABLE = "all"
TASK_BYTES = 8 << 20


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def per_column(
    column_names: Sequence[str], **metrics: Callable[[Column], Column]
) -> Column:
    """Build an array with one struct per column, holding its ``column_name`` and each metric."""
    return F.array(
        *(
            F.struct(
                F.lit(name).alias("column_name"),
                *(
                    metric(named(name)).alias(alias)
                    for alias, metric in metrics.items()
                ),
            )
            for name in column_names
        )
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Compute exact column profiles, scanning and aggregating columns of the same type together."""
    columns_by_type = defaultdict(list)
    for field in df.schema:
        columns_by_type[field.dataType].append(field.name)
    return union_all(
        _profile_same_type_columns(df, names, dtype)
        for dtype, names in columns_by_type.items()
    )


def _profile_same_type_columns(
    df: DataFrame, column_names: list[str], data_type: DataType
) -> DataFrame:
    value, frequency = F.col("value"), F.col("rows")

    def cast_if_type(source_types: tuple[type, ...], target_type: str) -> Column:
        return (value if isinstance(data_type, source_types) else F.lit(None)).cast(
            target_type
        )

    number = finite(cast_if_type((NumericType,), "double"))
    timestamp = cast_if_type((TimestampNTZType, TimestampType), "timestamp_ntz")
    text = cast_if_type((StringType,), "string")
    cells = df.select(
        F.posexplode(F.array(*map(named, column_names))).alias("column_no", "value")
    )
    value_counts = cells.groupBy("column_no", "value").agg(F.count("*").alias("rows"))
    # Placeholder rows give every column a profile even if the table is empty.
    placeholders = single_row_df(df.sparkSession).select(
        F.explode(F.lit(list(range(len(column_names))))).alias("column_no"),
        F.lit(0).alias("rows"),
    )
    return (
        union_all([value_counts, placeholders])
        .groupBy("column_no")
        .agg(
            F.get(F.lit(column_names), "column_no").alias("column_name"),
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            *_min_max_aggregates(number, "number"),
            _weighted_mean(number, frequency).alias("mean_number"),
            *_min_max_aggregates(timestamp, "time"),
            *_min_max_aggregates(text, "text"),
            *_min_max_aggregates(F.length(text), "length"),
        )
        .drop("column_no")
    )


def profile_files(
    files: DataFrame, dataset: str, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Compute exact column profiles for each dataset in the given record files.

    A task holds its distinct values in memory, so both the files and their value counts are
    repartitioned to at least one task per ``task_bytes`` of content, regardless of session config.
    """
    total_bytes = files.agg(F.zeroifnull(F.sum(F.octet_length("content")))).first()[0]
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        -(-total_bytes // task_bytes),
    )
    partition_id = F.pmod(F.xxhash64(*OBJECT_ID), F.lit(num_partitions)).cast("int")
    partitioned_df = files.withColumn("part", partition_id).repartitionById(
        num_partitions, "part"
    )
    return profile_cells(
        read_file_cells(partitioned_df, with_marker=True),
        dataset,
        "part",
        num_partitions,
    )


def profile_cells(
    cells: DataFrame, dataset: str, partition_col: str, num_partitions: int
) -> DataFrame:
    """Compute exact column profiles for raw datasets from cells with one marker row per record.

    Values are pre-aggregated by ``partition_col``, then summed across ``num_partitions`` tasks.
    """
    value = F.col("value")
    frequency = F.col("rows")
    numeric_count = F.col("numbers")
    is_marker = F.col("column_name").isNull()
    column_stats = (
        cells.groupBy(partition_col, dataset, "column_name", "value")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("value_type").isin(*NUMBER_TYPES)).alias("numbers"),
        )
        .repartition(num_partitions, dataset, "column_name", "value")
        .groupBy(dataset, "column_name", "value")
        .agg(F.sum(frequency).alias("rows"), F.sum(numeric_count).alias("numbers"))
        .groupBy("column_name", dataset)
        .agg(
            F.sum(F.when(value.isNotNull() | is_marker, frequency).otherwise(0)).alias(
                "value_count"
            ),
            F.count(value).alias("distinct_count"),
            *_min_max_aggregates(value, "value"),
            *_min_max_aggregates(F.length(value), "length"),
            _weighted_mean(
                F.when(numeric_count > 0, value).cast("double"), numeric_count
            ).alias("mean_value"),
        )
    )
    return _with_row_counts(column_stats, dataset)


def summarize_numeric_cells(cells: DataFrame, partition: str) -> DataFrame:
    """Compute mergeable numeric stats per partition and column from cells with record markers."""
    number = cell_value().number()
    is_value_or_marker = F.col("value_type").isNotNull() | F.col("column_name").isNull()
    return cells.groupBy(partition, "column_name").agg(
        F.count_if(is_value_or_marker).alias("value_count"),
        F.count(number).alias("number_count"),
        F.sum(number).alias("number_sum"),
        *_min_max_aggregates(number, "number"),
    )


def merge_number_summaries(summaries: DataFrame, partition: str) -> DataFrame:
    return summaries.groupBy(partition, "column_name").agg(
        *(
            F.sum(name).alias(name)
            for name in ("value_count", "number_count", "number_sum")
        ),
        F.min("min_number").alias("min_number"),
        F.max("max_number").alias("max_number"),
    )


def build_numeric_profiles(summaries: DataFrame, partition: str) -> DataFrame:
    """Add row counts, null counts and means to merged :func:`summarize_numeric_cells` output."""
    mean = F.try_divide("number_sum", "number_count")
    return _with_row_counts(summaries, partition).withColumn("mean_number", mean)


def summarize_text_cells(
    cells: DataFrame, keys: Sequence[str], **extra_counts: Column
) -> DataFrame:
    """Compute mergeable stats per key and column from cells with record markers."""
    value = F.col("value")
    number = cell_value().number()
    return cells.groupBy(*keys, "column_name").agg(
        F.count_if(value.isNotNull() | F.col("column_name").isNull()).alias(
            "filled_count"
        ),
        F.count(number).alias("number_count"),
        F.sum(number).alias("number_sum"),
        *(count.alias(name) for name, count in extra_counts.items()),
        *_min_max_aggregates(value, "value"),
        # Hash the values first, because HLL sketches ignore empty strings.
        F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS
        ).alias("sketch"),
    )


def merge_text_summaries(summaries: DataFrame, dataset: str) -> DataFrame:
    merge_funcs = {"min_value": F.min, "max_value": F.max, "sketch": F.hll_union_agg}
    metric_cols = summaries.drop(dataset, "column_name").columns
    aggregates = (
        merge_funcs.get(name, F.sum)(name).alias(name) for name in metric_cols
    )
    return summaries.groupBy(dataset, "column_name").agg(*aggregates)


def build_text_profiles(summaries: DataFrame, dataset: str) -> DataFrame:
    """Build column profiles from merged :func:`summarize_text_cells` output.

    Each profile has row and null counts, an approximate distinct count, and the min, max and mean.
    """
    column_stats = _with_row_counts(
        summaries.withColumn("value_count", F.col("filled_count")), dataset
    )
    return column_stats.select(
        *(dataset, "column_name", "row_count", "null_count"),
        F.least(F.hll_sketch_estimate("sketch"), "value_count").alias(
            "distinct_estimate"
        ),
        *("min_value", "max_value"),
        F.try_divide("number_sum", "number_count").alias("mean_value"),
    )


def build_hll_sketches(df: DataFrame, period: Column) -> DataFrame:
    """Compute a HyperLogLog sketch and an exact non-null count for each column and period."""
    hashes = _precompute_sketch_inputs(
        df.withColumn("period", period),
        "period",
        df.columns,
        lambda column: F.when(column.isNotNull(), F.xxhash64(column)),
    )
    summaries = per_column(
        df.columns,
        value_count=F.count,
        sketch=lambda hashed: F.hll_sketch_agg(hashed, SKETCH_BITS),
    )
    by_period = hashes.groupBy("period").agg(summaries.alias("_columns"))
    return by_period.select("period", F.inline("_columns"))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("period", "column_name").agg(
        F.sum("value_count").alias("value_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )


def estimate_distinct_counts(sketches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate distinct counts per period and for the whole table, using only the sketches."""
    placeholders = single_row_df(sketches.sparkSession).select(
        F.explode(F.lit(list(columns))).alias("column_name"),
        F.lit(0).alias("value_count"),
    )
    overall = merge_sketches(
        union_all([sketches, placeholders]).withColumn("period", F.lit(WHOLE_TABLE))
    )
    estimate = F.least(F.hll_sketch_estimate("sketch"), "value_count").alias(
        "distinct_estimate"
    )
    return union_all([sketches, overall]).select(
        "column_name", "period", "value_count", estimate
    )


def estimate_quantiles(
    df: DataFrame, group_col: str, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of each column's finite values within each group."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = per_column(
        columns,
        value_count=F.count,
        estimates=lambda column: F.percentile_approx(
            column, probabilities, QUANTILE_ACCURACY
        ),
    )
    percentile_estimates = F.arrays_zip(F.lit(list(percentiles)), "estimates")
    return (
        _precompute_sketch_inputs(df, group_col, columns, finite)
        .groupBy(group_col)
        .agg(summaries.alias("_columns"))
        .select(group_col, F.inline("_columns"))
        .select("*", F.inline(percentile_estimates).alias("percent", "estimate"))
        .select(group_col, "column_name", "percent", "value_count", "estimate")
    )


def get_top_values(df: DataFrame, top_n: int) -> DataFrame:
    """Return each string column's most frequent values and their share of its non-null values."""
    cells = df.unpivot(
        [], list(map(named, text_columns(df))), "column_name", "column_value"
    )
    value_counts = (
        cells.dropna().groupBy(*cells.columns).agg(F.count("*").alias("value_count"))
    )
    totals = value_counts.groupBy("column_name").agg(
        F.sum("value_count").alias("total")
    )
    # Filtering on the rank lets Spark keep only each task's top N rows before the shuffle.
    rank_window = Window.partitionBy("column_name").orderBy(
        F.desc("value_count"), "column_value"
    )
    ranked_df = value_counts.withColumn("value_rank", F.row_number().over(rank_window))
    top_values = ranked_df.filter(F.col("value_rank") <= top_n)
    return join_null_safe(top_values, totals, ["column_name"], "inner").select(
        "column_name",
        "value_rank",
        "column_value",
        "value_count",
        (F.col("value_count") / F.col("total")).alias("share"),
    )


def _precompute_sketch_inputs(
    df: DataFrame,
    group_col: str,
    column_names: Sequence[str],
    transform: Callable[[Column], Column],
) -> DataFrame:
    """Precompute sketch inputs, since Spark skips codegen for expressions in a sketch aggregate."""
    inputs = F.struct(*(transform(named(name)).alias(name) for name in column_names))
    return computed_once(df, _inputs=inputs).select(group_col, "_inputs.*")


def _min_max_aggregates(value: Column, suffix: str) -> list[Column]:
    return [F.min(value).alias(f"min_{suffix}"), F.max(value).alias(f"max_{suffix}")]


def _weighted_mean(value: Column, weight: Column) -> Column:
    return F.sum(value * weight) / F.sum(F.when(value.isNotNull(), weight))


def _with_row_counts(column_stats: DataFrame, dataset: str) -> DataFrame:
    """Derive row and null counts from each dataset's marker count, then drop the marker rows.

    The input must already be aggregated to one row per dataset and column.
    """
    is_marker = F.col("column_name").isNull()
    value_count = F.col("value_count")
    row_count = F.max(F.when(is_marker, value_count)).over(Window.partitionBy(dataset))
    profiles = column_stats.withColumn("row_count", row_count).filter(~is_marker)
    return profiles.withColumn("null_count", F.col("row_count") - value_count)
