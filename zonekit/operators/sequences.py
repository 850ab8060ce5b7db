"""Ordered per-key window scans that stay parallel under data skew.

A window sends all rows of a key to one task. Here a hot key is split into blocks of consecutive
rows. Each block is its own window partition, and gets carry-over values from a summary with one
row per block. The block boundaries only affect load balancing, never the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from zonekit.frames import with_column_steps, join_null_safe, get_shuffle_partitions

MIN_BLOCK_ROWS = 1_000

_BLOCK_COLUMN = "sequence_block"
_BLOCKS_PER_TASK = 4
_SAMPLES_PER_BLOCK = 32


class Measure(NamedTuple):
    """A window aggregate over preceding or following rows: the nearest non-null value or a sum."""

    value: Column
    adds_up: bool
    looks_ahead: bool

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Evaluate the measure over a window partitioned by ``keys``, excluding the current row."""
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        aggregate = (
            F.sum(self.value) if self.adds_up else F.last(self.value, ignorenulls=True)
        )
        return aggregate.over(window.rowsBetween(Window.unboundedPreceding, -1))

    def of_block(self, order: Sequence[str]) -> Column:
        """Return the partial aggregate that a block carries over to other blocks."""
        if self.adds_up:
            return F.sum(self.value)
        agg_func = F.min_by if self.looks_ahead else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), F.struct(*order)))

    def combine(self, *nearest_first: Column) -> Column:
        return (
            sum(map(F.zeroifnull, nearest_first))
            if self.adds_up
            else F.coalesce(*nearest_first)
        )


def previous_non_null(value: Column) -> Measure:
    """Return a measure for the last non-null value before the current row."""
    return Measure(value, adds_up=False, looks_ahead=False)


def next_non_null(value: Column) -> Measure:
    """Return a measure for the first non-null value after the current row."""
    return Measure(value, adds_up=False, looks_ahead=True)


def count_before(condition: Column) -> Measure:
    """Return a measure that counts the preceding rows matching a condition."""
    return Measure(condition.cast("int"), adds_up=True, looks_ahead=False)


def count_after(condition: Column) -> Measure:
    """Return a measure that counts the following rows matching a condition."""
    return Measure(condition.cast("int"), adds_up=True, looks_ahead=True)


class Sequences:
    """A skew-aware window over each key's ordered rows. Null keys are allowed; nulls sort first.

    Block boundaries are computed eagerly by sampling ``df``, which can be a cheaper approximation
    of the DataFrame to be scanned, such as a feed before deduplication.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.keys, self.order = list(keys), list(order)
        self._point = F.struct(
            F.struct(*keys).alias("key"), F.struct(*order).alias("position")
        )
        self._cuts, self._cut_count = self._choose_cuts(df)

    def scan(self, df: DataFrame, **measures: Measure) -> DataFrame:
        """Add a column for each measure."""
        if not self._cut_count:
            return df.withColumns(
                {
                    name: measure.combine(measure.over(self.keys, self.order))
                    for name, measure in measures.items()
                }
            )
        block_keys = [*self.keys, _BLOCK_COLUMN]
        is_hot_key = F.array_contains(
            F.array_distinct(self._cuts["key"]), self._point["key"]
        )
        df = self._with_block(df, is_hot_key)
        block_aggs, carry_columns, results = [], {}, {}
        for name, measure in measures.items():
            carry_name = f"_carry_{name}"
            block_aggs.append(measure.of_block(self.order).alias(carry_name))
            carry_columns[carry_name] = measure._replace(value=F.col(carry_name)).over(
                self.keys, [_BLOCK_COLUMN]
            )
            results[name] = measure.combine(
                measure.over(block_keys, self.order), F.col(carry_name)
            )
        # Safe to broadcast: at most two blocks per boundary, and the boundary count is bounded.
        summary = F.broadcast(
            df.filter(is_hot_key)
            .groupBy(*block_keys)
            .agg(*block_aggs)
            .withColumns(carry_columns)
        )
        return (
            join_null_safe(df, summary, block_keys, "left")
            .withColumns(results)
            .drop(_BLOCK_COLUMN, *carry_columns)
        )

    def periods(self, df: DataFrame, state: Column, time_column: str) -> DataFrame:
        """Return the rows where a key enters a new non-null state. Null means the key is absent.

        Adds a 1-based ``period_no`` and ``closed_at``, the time of the next state change, if any.
        """
        current = F.col("_now.state")
        previous = F.col("_before.state")
        with_state = df.withColumn("_now", F.struct(state.alias("state")))
        changes = self.scan(
            with_state, _before=previous_non_null(F.col("_now"))
        ).filter(~current.eqNullSafe(previous))
        return (
            self.scan(
                changes,
                _earlier=count_before(current.isNotNull()),
                closed_at=next_non_null(F.col(time_column)),
            )
            .filter(current.isNotNull())
            .withColumn("period_no", (F.col("_earlier") + 1).cast("int"))
            .drop("_now", "_before", "_earlier")
        )

    def _choose_cuts(self, df: DataFrame) -> tuple[Column | None, int]:
        """Return a sorted constant array of evenly spaced hot-key boundaries, and its size."""
        row_count = df.count()
        num_blocks = _BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        rows_per_block = max(MIN_BLOCK_ROWS, row_count // num_blocks)
        if row_count <= _BLOCKS_PER_TASK * rows_per_block:
            return None, 0
        stride = min(_SAMPLES_PER_BLOCK, rows_per_block)
        sort_keys = df.select(self._point.alias("point"))
        # The sample has about ``stride * num_blocks`` rows, regardless of input size.
        samples = sort_keys.sample(stride / rows_per_block, seed=0)
        sorted_samples = F.sort_array(F.collect_list("point"))
        quantiles = F.filter(sorted_samples, lambda _, i: i % stride == 0)
        serialized = F.transform(
            quantiles, lambda bound: F.array(F.to_json(bound["key"]), F.to_json(bound))
        )
        candidates = samples.agg(serialized).first()[0]
        key_counts = Counter(key for key, _ in candidates)
        bounds = {
            bound for key, bound in candidates if key_counts[key] >= _BLOCKS_PER_TASK
        }
        bounds_json = F.lit("[" + ",".join(sorted(bounds)) + "]")
        return F.sort_array(
            F.from_json(bounds_json, ArrayType(sort_keys.schema[0].dataType))
        ), len(bounds)

    def _with_block(self, df: DataFrame, is_hot_key: Column) -> DataFrame:
        """Add a block index by binary search: the boundary count at or before each hot-key row."""
        steps = [{"_point": F.when(is_hot_key, self._point)}]
        block_index = F.lit(0)
        for power in reversed(range(self._cut_count.bit_length())):
            next_index = block_index + (1 << power)
            name = f"_passed{power}"
            should_advance = F.get(self._cuts, next_index - 1) <= F.col("_point")
            steps.append(
                {name: F.when(should_advance, next_index).otherwise(block_index)}
            )
            block_index = F.col(name)
        return with_column_steps(df, [*steps, {_BLOCK_COLUMN: block_index}])
