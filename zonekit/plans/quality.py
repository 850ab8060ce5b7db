"""Validate, profile and classify ingested data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.functions.columns import to_comma_separated, format_month
from zonekit.lake import Lake
from zonekit.operators import learning, profiling
from zonekit.operators.catalog import Catalog, explode_table_columns
from zonekit.operators.classification import Classifier
from zonekit.operators.conversion import ObjectStore
from zonekit.operators.loading import read_since_bookmark
from zonekit.operators.validation import FieldSpec, check_files, check_records
from zonekit.plans.wealth import TRADE_MEASURES
from zonekit.sources.objects import with_content
from zonekit.sources.records import read_file_cells, read_json_lines
from zonekit.storage import materialize

PORTAL_SCHEMA = {
    "id": FieldSpec(["bigint"], required=True),
    "visitor": FieldSpec(["bigint", "string"], required=True),
    "action": FieldSpec(["string"], required=True),
    "amount": FieldSpec(["bigint", "double"]),
    "ok": FieldSpec(["boolean"]),
    "coupon": FieldSpec(["string"]),
    "device": FieldSpec(["struct"]),
    "tags": FieldSpec(["array"]),
}


def validate_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate files against their catalog table's schema to catch mismatches before query time.

    Returns one result per table and file, also written to ``file_verdicts``. Malformed records and
    records with type mismatches go to that table's quarantine.
    """
    lake = Lake(spark, data_dir, work_dir)
    tables = (
        Catalog(lake)
        .tables()
        .select("table_id", "location", "data_columns", "partition_keys")
    )
    store = ObjectStore(lake)
    validated_df = check_files(
        with_content(store.listed_records(tables), store.contents())
    )
    summary_and_errors = F.concat(F.array(F.lit(None)), F.col("faults"))
    results = validated_df.select(
        *("table_id", "object_key", "records", "broken_records", "mistyped_records"),
        to_comma_separated("unknown_columns").alias("unknown_columns"),
        "status",
        F.inline(summary_and_errors),
    )
    return (
        lake.screened_table("file_verdicts", evidence=["record_no", "line"])
        .replace(results)
        .read()
    )


def validate_records(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schema: Mapping[str, FieldSpec] = PORTAL_SCHEMA,
) -> DataFrame:
    """Validate the portal records against the declared schema.

    Returns one row per line with all its validation errors. Valid records are written with typed
    columns to ``portal_valid``, and invalid records are quarantined with their raw line.
    """
    lake = Lake(spark, data_dir, work_dir)
    validated_df = check_records(
        read_json_lines(lake.read("portal_logs", spread=True)), schema
    )
    table = lake.screened_table("portal_valid", evidence=["line"])
    table.replace(validated_df.select("line_id", "dt", *schema, "reason", "line"))
    return table.screened().select(
        "line_id",
        F.col("reason").isNull().alias("is_valid"),
        F.coalesce("reason", F.lit("")).alias("reasons"),
    )


def profile_lake_columns(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Profile the raw datasets, computing counts, ranges and a mean per dataset and column.

    Values are compared as strings, and all statistics are exact. Writes to ``column_profiles``.
    """
    lake = Lake(spark, data_dir, work_dir)
    profiles = profiling.profile_files(ObjectStore(lake).record_files(), "location")
    count_columns = ["row_count", "null_count", "distinct_count"]
    range_columns = ["min_value", "max_value", "min_length", "max_length"]
    stats = profiles.select(
        "location", "column_name", *count_columns, *range_columns, "mean_value"
    )
    return lake.table("column_profiles").replace(stats).read()


def profile_columns(
    spark: SparkSession, data_dir: str, table: str = "fund_trades"
) -> DataFrame:
    """Profile a typed table: one row per column, with exact counts and a type-aware value range."""
    return profiling.profile_table(Lake(spark, data_dir).read(table, spread=True))


def profile_distinct_approx(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    table: str = "fund_trades",
) -> DataFrame:
    """Estimate each column's distinct count, per load month and across all months.

    Estimates come from persisted HyperLogLog sketches. Later runs process only newly added files.
    """
    lake = Lake(spark, data_dir, work_dir)
    df = lake.read(table)
    sketches = lake.table(f"sketches/{table}", merge=profiling.merge_sketches)
    bookmark_log = lake.table(f"bookmarks/sketches/{table}")
    new_df, bookmark = read_since_bookmark(
        df, bookmark_log, sketches.bookmark, "loaded_at"
    )
    sketches.append(
        profiling.build_hll_sketches(new_df, format_month("loaded_at")),
        bookmark=bookmark,
    )
    return profiling.estimate_distinct_counts(sketches.read(), df.columns)


def profile_quantiles_approx(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate percentiles of each trade measure by asset class."""
    records = Lake(spark, data_dir).read("fund_trades")
    return profiling.estimate_quantiles(
        records, "asset_class", TRADE_MEASURES, percents
    )


def profile_top_values(
    spark: SparkSession, data_dir: str, table: str = "fund_trades", count: int = 10
) -> DataFrame:
    """List each string column's most frequent values to find codes, placeholders and hot keys."""
    return profiling.get_top_values(Lake(spark, data_dir).read(table), count)


def classify_lake_columns(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect contact and network PII in the raw datasets, regardless of column names.

    Returns one row per dataset and column with its label and sensitivity, also written to
    ``column_classes``.
    """
    lake = Lake(spark, data_dir, work_dir)
    classified_df = Classifier().classify_cells(
        read_file_cells(ObjectStore(lake).record_files()), "location"
    )
    columns = [
        "location",
        "column_name",
        "value_count",
        "match_count",
        "label",
        "sensitivity",
    ]
    return lake.table("column_classes").replace(classified_df.select(*columns)).read()


def classify_table_sensitivity(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("crm_accounts", "fund_trades"),
) -> DataFrame:
    """Classify each typed table by the highest sensitivity among its columns.

    Returns one row per string column. Matches are counted per pattern, so even a few addresses in a
    free-text column are reported.
    """
    lake = Lake(spark, data_dir)
    classified_df = Classifier().classify_tables(
        {name: lake.read(name) for name in tables}
    )
    return classified_df.drop("match_count").withColumnRenamed(
        "ip_address_count", "ip_count"
    )


def classify_columns_learned(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Predict a label for every catalog column, based on stewards' labels for other tables.

    Returns one row per non-empty column with its steward and predicted labels. Saves the model for
    :func:`classify_with_saved_model`, along with its per-label agreement with the stewards.
    """
    lake = Lake(spark, data_dir, work_dir)
    features = _column_features(lake)
    labels = learning.get_latest_labels(lake.read("column_labels"))
    model = lake.table("column_model").replace(learning.train(features, labels)).read()
    predictions = learning.predict(features, model, labels).join(
        labels, learning.COLUMN_KEY, "left"
    )
    output_table = lake.table("column_predictions").replace(
        predictions.select(
            *learning.COLUMN_KEY,
            F.col("label").alias("steward_label"),
            "predicted_label",
            "confidence",
        )
    )
    lake.table("column_model_agreement").replace(
        learning.compute_label_agreement(output_table.read())
    )
    return output_table.read()


def classify_with_saved_model(
    spark: SparkSession, data_dir: str, work_dir: str
) -> DataFrame:
    """Classify every catalog column with the model saved in ``work_dir``, without retraining."""
    lake = Lake(spark, data_dir, work_dir)
    return learning.predict(_column_features(lake), lake.table("column_model").read())


def _column_features(lake: Lake) -> DataFrame:
    tables = Catalog(lake).tables()
    cells = read_file_cells(ObjectStore(lake).record_files())
    columns = explode_table_columns(tables).select("location", *learning.COLUMN_KEY)
    shape_counts = learning.count_value_shapes(cells, "location", "column_name")
    cataloged_df = materialize(
        shape_counts.join(columns, ["location", "column_name"]).drop("location")
    )
    return materialize(learning.extract_features(cataloged_df))
