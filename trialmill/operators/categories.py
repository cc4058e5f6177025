"""Frequencies, vocabularies and distinct counts of feature columns, including high-cardinality ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, NumericType

from trialmill.functions.values import null_if_nan
from trialmill.operators.keyed import lookup
from trialmill.operators.ordering import with_position
from trialmill.operators.reshape import unpivot_columns

# 2^14 HyperLogLog registers give a standard error below 1%.
SKETCH_REGISTER_BITS = 14


def infer_column_roles(df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the categorical and numeric column names, based only on data type."""
    numeric_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | BooleanType)
    ]
    return [name for name in df.columns if name not in numeric_columns], numeric_columns


def _unpivot_categories(
    df: DataFrame, features: Sequence[str], *passthrough_columns: Column | str
) -> DataFrame:
    unpivot_expr = unpivot_columns(
        features, "feature", category=lambda name: col(name).cast("string")
    )
    return df.select(*passthrough_columns, unpivot_expr).filter(
        col("category").isNotNull()
    )


def category_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each non-null ``category`` per ``feature``."""
    return _unpivot_categories(df, features).groupBy("feature", "category").count()


def most_frequent_category() -> Column:
    """Aggregate ``category_counts`` to the most frequent category, breaking ties by the smallest value."""
    return min_by("category", struct(-col("count"), "category"))


def modes(counts_df: DataFrame) -> dict[str, str]:
    """Return the most frequent category per feature from the output of ``category_counts``."""
    return dict(counts_df.groupBy("feature").agg(most_frequent_category()).collect())


def fill_categories(df: DataFrame, fill_values: dict[str, str]) -> DataFrame:
    """Replace nulls with each column's fill value."""
    return df.fillna(fill_values) if fill_values else df


def one_hot_entries(
    train_df: DataFrame,
    df: DataFrame,
    features: Sequence[str],
    id_columns: Sequence[str],
) -> DataFrame:
    """Return the nonzero one-hot entries: ``feature``, ``category`` and ``position`` in the training vocabulary.

    The vocabulary is joined as a DataFrame rather than collected, so it can be of any size.
    """
    counts_df = category_counts(train_df, features)
    counts_df = counts_df.withColumn(
        "feature_no", array_position(lit(list(features)), col("feature"))
    )
    vocabulary_df = with_position(counts_df, ["feature_no", "category"], "position")
    entries_df = _unpivot_categories(
        fill_categories(df, modes(vocabulary_df)), features, *id_columns
    )
    return lookup(
        entries_df,
        vocabulary_df.select("feature", "category", "position"),
        ["feature", "category"],
    )


def find_unseen_categories(
    train_df: DataFrame, test_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return test categories not seen in training, with their ``test_rows`` count and ``share`` of all test rows."""
    categories_df = _unpivot_categories(
        train_df, features, lit(True).alias("known")
    ).union(_unpivot_categories(test_df, features, lit(False)))
    return (
        categories_df.groupBy("feature", "category")
        .agg(bool_or("known").alias("known"), count("*").alias("test_rows"))
        .filter(~col("known"))
        .drop("known")
        .withColumn("share", col("test_rows") / test_df.agg(count("*")).scalar())
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Report each column's role, missing and distinct value counts, and number of model inputs after encoding."""
    categorical_columns, numeric_columns = infer_column_roles(df)
    unpivot_expr = unpivot_columns(
        df.columns,
        "name",
        text=lambda name: (
            col(name) if name in categorical_columns else lit(None)
        ).cast("string"),
        number=lambda name: null_if_nan(
            col(name) if name in numeric_columns else lit(None)
        ),
    )
    counts_df = df.select(unpivot_expr).groupBy("name", "text", "number").count()
    is_missing = col("text").isNull() & col("number").isNull()

    def build_column_profile(name: str) -> Column:
        matches_column = col("name") == name
        distinct_count = count_if(matches_column & ~is_missing)
        return struct(
            lit(name).alias("column_name"),
            lit("numeric" if name in numeric_columns else "categorical").alias(
                "column_role"
            ),
            coalesce(
                F.sum(when(matches_column & is_missing, col("count"))), lit(0)
            ).alias("missing_rows"),
            distinct_count.alias("distinct_values"),
            (
                least(distinct_count, lit(1))
                if name in numeric_columns
                else distinct_count
            ).alias("encoded_width"),
        )

    return counts_df.agg(
        array(*map(build_column_profile, df.columns)).alias("profiles")
    ).select(inline("profiles"))


def estimate_cardinalities(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return non-null counts and approximate distinct counts for each feature, per study and overall.

    HyperLogLog sketches are built once per study, then merged for the overall estimate.
    """

    def build_sketch(name: str) -> Column:
        # Hash the values because the sketch would otherwise skip empty strings.
        value_hash = when(col(name).isNotNull(), xxhash64(name))
        return struct(
            count(name).alias("count"),
            hll_sketch_agg(value_hash, SKETCH_REGISTER_BITS).alias("sketch"),
        )

    def merge_sketches(name: str) -> Column:
        return struct(
            F.sum(f"{name}.count").alias("count"),
            hll_union_agg(f"{name}.sketch").alias("sketch"),
        )

    per_study_df = df.groupBy("study_id").agg(
        *(build_sketch(name).alias(name) for name in features)
    )
    overall_df = per_study_df.agg(
        lit("").alias("study_id"),
        *(merge_sketches(name).alias(name) for name in features),
    )
    sketches_df = overall_df.withColumn("scope", lit("all")).union(
        per_study_df.withColumn(
            "scope", explode(when(col("study_id").isNotNull(), lit(["study"])))
        )
    )
    estimates = unpivot_columns(
        features,
        "feature",
        value_count=lambda name: coalesce(f"{name}.count", lit(0)),
        approx_distinct=lambda name: hll_sketch_estimate(f"{name}.sketch"),
    )
    return sketches_df.select("scope", "study_id", estimates)
