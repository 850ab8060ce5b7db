"""Train a column classifier on data steward labels, including classes that no pattern detects.

A column's features are the shapes of its values (``12 Elm Road`` has the shape ``99 Aa Aa``) and
the tokens in its name. The model stores each feature's total weight per label, and features vote
for labels in proportion to those weights. Training is a single aggregation. The sums are integers,
so a table's own contribution can be subtracted exactly, giving leave-one-table-out predictions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.frames import join_null_safe, join_spread, latest, union_all
from zonekit.functions.columns import first_match
from zonekit.operators.classification import NO_LABEL

PII_LABELS = ("email", "phone", "ip_address", "person_name", "street_address")
LABELS = (NO_LABEL, "url", *PII_LABELS)
COLUMN_KEY = ["table_id", "column_name"]

# Fixed-point 1.0: the weight of a feature shared by all of a column's values.
_FIXED_POINT_SCALE = 1_000_000
# Column names are a weaker signal than values. The class prior only decides ambiguous cases.
_NAME_WEIGHT = 0.3
_PRIOR_WEIGHT = 0.02
# Smoothing term: a feature with this total training weight votes at half strength.
_HALF_STRENGTH = _FIXED_POINT_SCALE // 4


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest non-null label for each column."""
    latest_labels = latest(
        labels.dropna(subset="label"), COLUMN_KEY, ["labelled_at", "label_id"]
    )
    return latest_labels.select(*COLUMN_KEY, "label")


def count_value_shapes(cells: DataFrame, *group_cols: str) -> DataFrame:
    """Count non-null values per column and shape."""
    masked = F.regexp_replace(
        F.regexp_replace("value", r"[\p{L}&&\P{Lu}]+", "a"), r"\p{Lu}+", "A"
    )
    shape = F.translate(masked, "012345678", "999999999").alias("shape")
    return (
        cells.groupBy(*group_cols, shape)
        .agg(F.count("value").alias("values"))
        .filter("values > 0")
    )


def extract_features(shapes: DataFrame) -> DataFrame:
    """Convert shape counts to one row per catalog column and feature, with its ``weight``."""
    outline = F.regexp_replace(F.regexp_replace("shape", "9+", "9"), "(?: a)++", " a")
    symbols = F.array_join(F.sort_array(F.array_distinct(F.split("shape", ""))), "")
    feature_exprs = {"shape": F.col("shape"), "outline": outline, "symbols": symbols}
    totals = shapes.groupBy(*COLUMN_KEY).agg(F.sum("values").alias("total"))
    value_features = join_null_safe(shapes, totals, COLUMN_KEY, "inner").select(
        *COLUMN_KEY,
        F.explode(
            F.array(*(_feature_name(*item) for item in feature_exprs.items()))
        ).alias("feature"),
        _to_fixed_point(F.col("values") / F.col("total")).alias("weight"),
    )
    tokens = F.regexp_extract_all(F.lower("column_name"), F.lit(r"\p{L}+"), 0)
    name_features = totals.select(
        *COLUMN_KEY,
        F.explode(
            F.transform(tokens, lambda token: _feature_name("name", token))
        ).alias("feature"),
        _to_fixed_point(F.try_divide(F.lit(_NAME_WEIGHT), F.size(tokens))).alias(
            "weight"
        ),
    )
    priors = totals.select(
        *COLUMN_KEY,
        F.lit("prior").alias("feature"),
        _to_fixed_point(F.lit(_PRIOR_WEIGHT)).alias("weight"),
    )
    features = union_all([value_features, name_features, priors])
    return features.groupBy(*COLUMN_KEY, "feature").agg(F.sum("weight").alias("weight"))


def train(features: DataFrame, labels: DataFrame, *group_cols: str) -> DataFrame:
    """Train the model, returning one row per feature with its total weight for each label."""
    label_weights = [
        F.sum(F.when(F.col("label") == label, F.col("weight")).otherwise(0)).alias(
            label
        )
        for label in LABELS
    ]
    return (
        join_null_safe(features, labels, COLUMN_KEY, "inner")
        .groupBy(*group_cols, "feature")
        .agg(*label_weights)
    )


def predict(
    features: DataFrame, model: DataFrame, training_labels: DataFrame | None = None
) -> DataFrame:
    """Return one row per column, with its ``predicted_label`` and ``confidence``.

    If the model was trained on these columns, pass ``training_labels`` to exclude each table's own
    labels from its predictions and avoid label leakage.
    """
    evidence = join_spread(features, model, ["feature"], COLUMN_KEY, "left").fillna(
        0, list(LABELS)
    )
    if training_labels is not None:
        table_weights = train(features, training_labels, "table_id").select(
            "table_id", "feature", F.struct(*LABELS).alias("own")
        )
        evidence = join_null_safe(
            evidence, table_weights, ["table_id", "feature"], "left"
        ).withColumns(
            {label: F.col(label) - F.zeroifnull(f"own.{label}") for label in LABELS}
        )
    total = sum(map(F.col, LABELS))
    vote_weight = F.col("weight") / (total + _HALF_STRENGTH)
    scores = [
        F.sum(F.floor(vote_weight * F.col(label))).alias(label) for label in LABELS
    ]
    max_score = F.greatest(*LABELS)
    return (
        evidence.groupBy(*COLUMN_KEY)
        .agg(*scores)
        .select(
            *COLUMN_KEY,
            first_match((F.col(label) == max_score, label) for label in LABELS).alias(
                "predicted_label"
            ),
            F.zeroifnull(F.try_divide(max_score, total)).alias("confidence"),
        )
    )


def compute_label_agreement(predictions: DataFrame) -> DataFrame:
    """Compute the fraction of matching predictions for each steward label."""
    match_count = F.count_if(F.col("predicted_label") == F.col("steward_label"))
    return (
        predictions.dropna(subset="steward_label")
        .groupBy("steward_label")
        .agg(F.count("*").alias("columns"), match_count.alias("agreeing"))
        .withColumn("share", F.col("agreeing") / F.col("columns"))
    )


def _feature_name(prefix: str, value: Column) -> Column:
    return F.concat(F.lit(f"{prefix}:"), value)


def _to_fixed_point(fraction: Column) -> Column:
    return F.ceil(fraction * _FIXED_POINT_SCALE)
