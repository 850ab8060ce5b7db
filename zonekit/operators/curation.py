"""Apply user-defined transformations and named business rules to a raw table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def curate(
    df: DataFrame, transformations: Mapping[str, Column], rules: Mapping[str, str]
) -> DataFrame:
    """Apply column transformations and list each row's violated rules in ``reason``.

    Each rule is a SQL predicate on the transformed row. A false or null result is a violation.
    """
    violations = [
        F.when(~F.expr(rule).eqNullSafe(True), name) for name, rule in rules.items()
    ]
    reason = F.nullif(F.concat_ws(",", *violations), F.lit(""))
    return df.withColumns(dict(transformations)).withColumn("reason", reason)


def to_signed_deltas(changes: DataFrame) -> DataFrame:
    """Convert upserts to deltas with a ``sign``: 1 for each new row and -1 for the row it replaces.

    Summing ``measure * sign`` updates totals incrementally without rescanning the table.
    """
    deltas = [
        F.struct(F.lit(sign).alias("sign"), F.col(row_image).alias("row"))
        for row_image, sign in (("new", 1), ("old", -1))
    ]
    return (
        changes.select(F.inline(F.array(*deltas)))
        .dropna(subset="row")
        .select("sign", "row.*")
    )
