"""Class weights and label distributions, overall and by feature."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number

from trialmill.errors import InputError
from trialmill.functions.values import map_lookup
from trialmill.operators.reshape import unpivot_columns
from trialmill.rules import LABEL


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return rows with a non-null label. Raise ``InputError`` if the label column is missing."""
    if LABEL not in df.columns:
        raise InputError(f"The cases have no {LABEL} column.")
    return df.filter(col(LABEL).isNotNull())


def class_counts(df: DataFrame, max_classes: int | None = None) -> dict[str, int]:
    """Count rows per class, sorted by label. Raise ``InputError`` if ``max_classes`` is set and exceeded."""
    counts_df = filter_labelled(df).groupBy(LABEL).count()
    counts = (
        counts_df.collect()
        if max_classes is None
        else counts_df.orderBy(LABEL).take(max_classes + 1)
    )
    if max_classes is not None and len(counts) > max_classes:
        raise InputError(f"{LABEL} has more than {max_classes} different values.")
    return dict(sorted(counts))


def balanced_weights(counts: Mapping[str, int]) -> dict[str, float]:
    """Compute per-class row weights so that all classes have equal total weight and the mean row weight is 1."""
    total = sum(counts.values())
    return {label: total / (len(counts) * count) for label, count in counts.items()}


def with_class_weights(df: DataFrame) -> DataFrame:
    """Return labelled rows with their ``class_rows`` count and balanced ``weight``."""
    counts, label = class_counts(df), col(LABEL)
    weights = balanced_weights(counts)
    return filter_labelled(df).withColumns(
        {
            "class_rows": map_lookup(label, counts, "bigint"),
            "weight": map_lookup(label, weights, "double"),
        }
    )


def class_distribution(df: DataFrame) -> DataFrame:
    """Return each severity's ``row_count``, ``share`` and ``position``, ranked by descending frequency.

    The unpartitioned windows process only one row per class.
    """
    rank_window = Window.orderBy(desc("row_count"), LABEL)
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts_df = df.groupBy(LABEL).agg(F.count("*").alias("row_count"))
    return counts_df.withColumns(
        {
            "share": col("row_count") / F.sum("row_count").over(total_window),
            "position": row_number().over(rank_window),
        }
    )


def distribution_by_feature(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each severity's ``row_count`` and ``share`` within each value of each feature."""
    unpivot_expr = unpivot_columns(
        features,
        "feature",
        feature_value=lambda name: coalesce(col(name).cast("string"), lit("none")),
    )
    counts_df = (
        df.groupBy(LABEL, *features)
        .count()
        .select(unpivot_expr, LABEL, "count")
        .groupBy("feature", "feature_value", LABEL)
        .agg(F.sum("count").alias("row_count"))
    )
    group_total = F.sum("row_count").over(
        Window.partitionBy("feature", "feature_value")
    )
    return counts_df.withColumn("share", col("row_count") / group_total)
