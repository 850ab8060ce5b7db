"""Classify columns by matching their values against regex rules, and assign sensitivity levels."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonekit.frames import union_all
from zonekit.functions.columns import first_match
from zonekit.operators.profiling import per_column, text_columns

# Sensitivity levels, from lowest to highest.
LEVELS = ("Public", "Internal", "Confidential", "Highly Confidential")
NO_LABEL = "none"
UNLABELLED_LEVEL = "Internal"


class Rule(NamedTuple):
    """A classification rule: a label, a regex that must match the whole value, and a sensitivity.

    Patterns are also combined into a single regex, so they cannot use numbered backreferences.
    """

    label: str
    pattern: str
    sensitivity: str

    @property
    def count_column(self) -> str:
        return f"{self.label}_count"


STANDARD_RULES = (
    Rule("email", r"[^@ ]++@[^@ ]+\.[A-Za-z]{2,}", "Highly Confidential"),
    Rule(
        "phone",
        r"(\+[0-9]{1,3}[ -])?\(?[0-9]{3}\)?[ -][0-9]{3}[ -][0-9]{4}",
        "Highly Confidential",
    ),
    Rule("ip_address", r"([0-9]{1,3}\.){3}[0-9]{1,3}", "Confidential"),
    Rule("url", r"https?://[^ ]+", "Public"),
)


@dataclass(frozen=True)
class Classifier:
    """Label each column with its best-matching rule, if the match rate reaches ``min_percent``.

    Ties go to the earlier rule. Column names are ignored, and all values are scanned.
    """

    rules: Sequence[Rule] = STANDARD_RULES
    min_percent: int = 80

    def classify_cells(self, cells: DataFrame, dataset: str) -> DataFrame:
        """Classify the columns of raw datasets, returning one row per column."""
        aggregates = [expr.alias(name) for name, expr in self.cell_counts().items()]
        return self.labelled(cells.groupBy(dataset, "column_name").agg(*aggregates))

    def cell_counts(self) -> dict[str, Column]:
        """Return the count aggregates that determine a label. They are additive across batches."""
        return {
            name: count_fn(F.col("value")) for name, count_fn in self._counts().items()
        }

    def classify_tables(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Classify each text column of typed tables and add its table's highest sensitivity."""
        counts = union_all(
            table.agg(
                per_column(text_columns(table), **self._counts()).alias("_columns")
            ).select(F.lit(name).alias("table_name"), F.inline("_columns"))
            for name, table in tables.items()
        )
        rank = F.array_position(F.lit(list(LEVELS)), F.col("sensitivity"))
        max_sensitivity = F.max_by("sensitivity", rank).over(
            Window.partitionBy("table_name")
        )
        return self.labelled(counts).withColumn("table_sensitivity", max_sensitivity)

    def _counts(self) -> dict[str, Callable[[Column], Column]]:
        any_pattern = "|".join(rule.pattern for rule in self.rules)

        def count_matches(pattern: str, value: Column) -> Column:
            # Most values match no rule, so prefilter with one combined regex shared by all rules.
            return F.count_if(
                _is_full_match(value, any_pattern) & _is_full_match(value, pattern)
            )

        counters = {
            rule.count_column: partial(count_matches, rule.pattern)
            for rule in self.rules
        }
        return {"value_count": lambda value: F.count_if(value != ""), **counters}

    def labelled(self, counts: DataFrame) -> DataFrame:
        """Add ``label`` and ``sensitivity`` based on each column's match counts."""
        top_count = F.col("match_count")
        qualifies = (top_count > 0) & (
            top_count * 100 >= F.col("value_count") * self.min_percent
        )
        cases = [
            (qualifies & (F.col(rule.count_column) == top_count), rule)
            for rule in self.rules
        ]
        top_count_expr = F.array_max(
            F.array(*(rule.count_column for rule in self.rules))
        )
        return counts.withColumn("match_count", top_count_expr).withColumns(
            {
                "label": first_match(
                    ((cond, rule.label) for cond, rule in cases), NO_LABEL
                ),
                "sensitivity": first_match(
                    ((cond, rule.sensitivity) for cond, rule in cases), UNLABELLED_LEVEL
                ),
            }
        )


def _is_full_match(value: Column, pattern: str) -> Column:
    return value.rlike(rf"^(?:{pattern})\z")
