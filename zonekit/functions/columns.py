"""General-purpose column expressions."""

from collections.abc import Callable, Iterable, Sequence
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def built_once[T](build: Callable[..., T]) -> Callable[..., T]:
    """Memoize an expression builder per SparkContext.

    A large expression can take a thousand JVM calls to build, which a streaming query would
    otherwise repeat in every micro-batch.
    """
    cached_build = cache(lambda _, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


@built_once
def applied[T](function: Callable[[Column], T], name: str) -> T:
    """Apply an expensive expression builder to the named column and memoize the result."""
    return function(F.col(name))


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col(quoted(name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a numeric array. ``combine`` must have identity 0.

    Doubling the offset on each pass takes log2(n) passes; appending to an array would take n.
    """

    def combine_at_offset(acc: Column, offset: Column) -> Column:
        return F.transform(
            acc,
            lambda x, idx: combine(F.coalesce(F.get(acc, idx - offset), F.lit(0)), x),
        )

    def scan(numbers: Column) -> Column:
        powers = F.sequence(
            F.lit(0), F.floor(F.log2(F.greatest(F.size(numbers) - 1, F.lit(1))))
        )
        offsets = F.transform(powers, lambda power: F.pow(F.lit(2), power).cast("int"))
        return F.aggregate(offsets, numbers, combine_at_offset)

    return let(values, scan)


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN that returns the result of the first true condition, or ``default``."""
    expr = None
    for condition, result in cases:
        expr = (
            F.when(condition, result) if expr is None else expr.when(condition, result)
        )
    return F.lit(default) if expr is None else expr.otherwise(default)


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree so that thousands still compile."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:])


def to_comma_separated(strings: Column | str) -> Column:
    """Sort an array of strings and join it with commas."""
    return F.array_join(F.sort_array(strings), ",")


def format_month(time_col: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.date_format(F.to_date(time_col), "yyyy-MM")


def before(time_col: str, cutoff: str) -> Column:
    """Check whether ``time_col`` is strictly before ``cutoff``, a date or timestamp string."""
    return F.col(time_col) < F.lit(cutoff).cast("timestamp_ntz")


def parse_strict_date(text: Column) -> Column:
    """Parse a date in exactly ``yyyy-MM-dd`` format, returning null for anything else."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def normalize_code(code: Column | str) -> Column:
    """Trim and uppercase a code, returning null if the result is empty."""
    return F.nullif(F.upper(F.trim(code)), F.lit(""))


def finite(number: Column) -> Column:
    """Cast a number to double, replacing NaN and infinite values with null."""
    value = number.cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def entry_id(*key_cols: Column | str) -> Column:
    """Hash an entry's natural key into a non-negative ID that is stable across reruns."""
    return F.shiftrightunsigned(F.xxhash64(*key_cols), 1)


def hash_key(*cols: Column | str) -> Column:
    """Compute a deterministic 128-bit hash key that is stable across loads.

    Each value is length-prefixed to distinguish ``("ab", "c")`` from ``("a", "bc")``, and null
    from the empty string.
    """
    values = [
        (F.col(col) if isinstance(col, str) else col).cast("string") for col in cols
    ]
    length_prefixed = [
        F.concat_ws(":", F.octet_length(value), value) for value in values
    ]
    return F.substring(F.sha2(F.concat_ws("|", *length_prefixed), 256), 1, 32)
