"""Normalize a wide table into entities by declared keys and find functional dependency violations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.frames import join_null_safe
from zonekit.functions.columns import first_match
from zonekit.storage import materialize


@dataclass(frozen=True)
class Entity:
    """A key and the attributes declared to be functionally dependent on it."""

    name: str
    key: str
    attributes: tuple[str, ...]

    def table(self, value_counts: DataFrame) -> DataFrame:
        """Return one row per key with each attribute's non-null mode, taking the smallest on ties."""

        def get_mode(name: str) -> Column:
            rank = F.when(F.col(name).isNotNull(), F.struct(-F.col("votes"), name))
            return F.min_by(name, rank).alias(name)

        return value_counts.groupBy(self.key).agg(*map(get_mode, self.attributes))

    def conflicts(self, value_counts: DataFrame) -> DataFrame:
        """Return the value counts for each (key, attribute) pair with multiple non-null values."""
        name = first_match((F.col(name).isNotNull(), name) for name in self.attributes)
        value = F.coalesce(*(F.col(name).cast("string") for name in self.attributes))
        values = value_counts.select(
            F.lit(self.name).alias("entity"),
            F.col(self.key).cast("string").alias("key_value"),
            name.alias("attribute_name"),
            value.alias("attribute_value"),
            *value_counts.drop(self.key, *self.attributes).columns,
        ).dropna(subset="attribute_value")
        join_keys = ["key_value", "attribute_name"]
        conflicting_keys = (
            values.groupBy(*join_keys).count().filter("count > 1").select(*join_keys)
        )
        return join_null_safe(values, conflicting_keys, join_keys, "left_semi")


def count_attribute_values(
    df: DataFrame, entities: Sequence[Entity], **metrics: Column
) -> dict[Entity, DataFrame]:
    """Count rows per key and attribute value for every entity in a single pass.

    Each output row has the key, one attribute (the others are null), the row count as ``votes``,
    and any additional ``metrics``.
    """
    grouping_sets = {
        (entity.key, name): entity for entity in entities for name in entity.attributes
    }
    columns = dict.fromkeys(name for pair in grouping_sets for name in pair)
    entity_name = first_match(
        (F.grouping(key) + F.grouping(name) == 0, entity.name)
        for (key, name), entity in grouping_sets.items()
    )
    metrics = {"votes": F.count("*"), **metrics}
    aggregated_df = df.groupingSets(list(grouping_sets), *columns).agg(
        entity_name.alias("_entity"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    value_counts = materialize(aggregated_df)

    def get_entity_counts(entity: Entity) -> DataFrame:
        entity_df = value_counts.filter(F.col("_entity") == entity.name).dropna(
            subset=entity.key
        )
        return entity_df.select(entity.key, *entity.attributes, *metrics)

    return {entity: get_entity_counts(entity) for entity in entities}
