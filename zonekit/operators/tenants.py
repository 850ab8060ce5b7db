"""Look up the tenant account and configuration for each bucket."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.frames import computed_once, join_null_safe
from zonekit.functions import json_text, keys
from zonekit.functions.columns import applied
from zonekit.lake import Lake

# Code of the lake-wide setting that holds the default database name prefix.
DEFAULT_PREFIX_CODE = "gluedb"

# JSON paths of the settings in a bucket config.
_REPLICATE_JSON_PATH = "$.replicate"
_TARGET_DATABASE_JSON_PATH = "$.repl_db_info.db_name"
_TARGET_SCHEMA = "$.repl_db_info.db_schema"
_PREFIX = "$.glue_database"


def parse_bucket_configs(configs: DataFrame) -> DataFrame:
    """Parse each bucket's JSON config. All settings in an invalid config are ignored."""
    config = F.col("_config")
    replicate = json_text.typed_at(config, _REPLICATE_JSON_PATH, "boolean")
    database, schema, prefix = (
        json_text.typed_at(config, path, "string")
        for path in (_TARGET_DATABASE_JSON_PATH, _TARGET_SCHEMA, _PREFIX)
    )
    should_replicate = replicate & database.isNotNull() & schema.isNotNull()
    is_valid = ~replicate | should_replicate
    return computed_once(
        configs, _config=applied(json_text.parse_for_lookup, "body")
    ).select(
        "bucket",
        F.when(is_valid, "valid").otherwise("invalid").alias("config_status"),
        F.when(should_replicate, True).alias("replicate"),
        F.when(should_replicate, database).alias("db_name"),
        F.when(should_replicate, schema).alias("db_schema"),
        F.when(is_valid & (prefix != ""), prefix).alias("prefix"),
    )


@dataclass(frozen=True)
class TenantRegistry:
    """Lookup tables for tenants, lake-wide settings and per-bucket configs.

    For duplicate tenants or settings, the row with the highest ``line_no`` takes precedence.
    """

    registry: DataFrame
    settings: DataFrame
    configs: DataFrame

    @classmethod
    def of(cls, lake: Lake) -> TenantRegistry:
        return cls(
            *map(lake.read, ("tenant_registry", "lake_settings", "bucket_configs"))
        )

    def with_owner(self, df: DataFrame) -> DataFrame:
        """Add both the tenant account and the bucket settings."""
        return self.with_settings(self.with_account(df))

    def with_account(self, df: DataFrame) -> DataFrame:
        """Join on ``tenant`` to add ``is_known`` and ``account_id`` (empty string if missing)."""
        accounts = self.registry.groupBy(F.col("acronym").alias("tenant")).agg(
            F.max_by("id", "line_no").alias("account_id"), F.lit(True).alias("is_known")
        )
        joined = join_null_safe(df, accounts, ["tenant"], "left")
        return joined.fillna({"account_id": "", "is_known": False})

    def with_settings(self, df: DataFrame) -> DataFrame:
        """Add the database name and replication target. Requires ``bucket`` and ``tenant``."""
        prefix_settings = self.settings.filter(F.col("code") == DEFAULT_PREFIX_CODE)
        default_prefix = prefix_settings.agg(F.max_by("acronym", "line_no")).scalar()
        database = keys.database_name(
            F.coalesce("prefix", default_prefix), F.col("tenant")
        )
        return (
            join_null_safe(df, parse_bucket_configs(self.configs), ["bucket"], "left")
            .fillna(
                {
                    "config_status": "absent",
                    "replicate": False,
                    "db_name": "",
                    "db_schema": "",
                }
            )
            .withColumn("database_name", database)
            .drop("prefix")
        )
