"""Classification metrics for one or more models.

Predictions are first aggregated to counts per (true label, predicted label) pair, from which metrics are derived.
``by`` lists the grouping columns that identify a model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    create_map,
    explode,
    get_json_object,
    inline,
    lit,
    map_concat,
    map_from_entries,
    min_by,
    parse_json,
    sort_array,
    struct,
    to_json,
    to_variant_object,
    transform,
    try_divide,
    try_element_at,
    variant_get,
    when,
)

from trialmill.functions.values import map_lookup
from trialmill.operators.labels import filter_labelled
from trialmill.rules import CANDIDATE_MODELS, LABEL

MACRO, WEIGHTED = "macro avg", "weighted avg"

# Maps the report's score columns to their keys in the metrics document.
SCORES = {
    "precision_score": "precision",
    "recall_score": "recall",
    "f1_score": "f1-score",
}


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _count_label_pairs(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        filter_labelled(predictions)
        .groupBy(*by, LABEL, "predicted")
        .agg(count("*").alias("row_count"))
    )


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``row_count`` of every cell in each model's square confusion matrix, including zero counts."""
    matrices = (
        _count_label_pairs(predictions, by)
        .groupBy(*by)
        .agg(
            array_union(collect_set(LABEL), collect_set("predicted")).alias("labels"),
            map_from_entries(
                collect_list(struct(array(LABEL, "predicted"), "row_count"))
            ).alias("cells"),
        )
    )
    cells = matrices.withColumn(LABEL, explode("labels")).withColumn(
        "predicted", explode("labels")
    )
    row_count = coalesce(try_element_at("cells", array(LABEL, "predicted")), lit(0))
    return cells.select(*by, LABEL, "predicted", row_count.alias("row_count"))


def _compute_model_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per model with ``scored_rows``, ``correct_rows``, ``accuracy`` and the report's ``lines``."""
    is_actual = col(LABEL) == col("label")
    is_predicted = col("predicted") == col("label")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("row_count")).otherwise(0))

    true_positives = count_where(is_actual & is_predicted)
    support = count_where(is_actual)
    predicted_count = count_where(is_predicted)
    per_label = (
        _count_label_pairs(predictions, by)
        .withColumn("label", explode(array_distinct(array(LABEL, "predicted"))))
        .groupBy(*by, "label")
        .agg(
            true_positives.alias("right"),
            support.alias("support"),
            _safe_divide(true_positives, predicted_count).alias("precision_score"),
            _safe_divide(true_positives, support).alias("recall_score"),
            _safe_divide(2 * true_positives, predicted_count + support).alias(
                "f1_score"
            ),
        )
    )
    total = F.sum("support")

    def build_report_line(
        is_average: bool, label: Column, scores: Sequence[Column], row_count: Column
    ) -> Column:
        score_columns = (score.alias(name) for name, score in zip(SCORES, scores))
        return struct(
            lit(is_average).alias("is_average"),
            label.alias("label"),
            *score_columns,
            row_count.alias("support"),
        )

    label_lines = sort_array(
        collect_list(
            build_report_line(
                False, col("label"), [col(s) for s in SCORES], col("support")
            )
        )
    )
    average_lines = array(
        build_report_line(True, lit(MACRO), [avg(score) for score in SCORES], total),
        build_report_line(
            True,
            lit(WEIGHTED),
            [F.sum(col(score) * col("support")) / total for score in SCORES],
            total,
        ),
    )
    return (
        per_label.groupBy(*by)
        .agg(
            total.alias("scored_rows"),
            F.sum("right").alias("correct_rows"),
            (F.sum("right") / total).alias("accuracy"),
            concat(label_lines, average_lines).alias("lines"),
        )
        .filter(col("scored_rows") > 0)
    )


def classification_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support per label, plus the macro and weighted averages."""
    return _compute_model_metrics(predictions, by).select(*by, inline("lines"))


def metrics_documents(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each model's ``scored_rows``, ``correct_rows`` and the JSON ``document`` read by the accuracy gate."""

    def to_map_entry(line: Column) -> Column:
        scores = (line[score].alias(json_key) for score, json_key in SCORES.items())
        return struct(
            line["label"],
            to_variant_object(struct(*scores, line["support"].alias("support"))),
        )

    # Drop any class whose name collides with a summary key, so the summary takes precedence.
    lines = F.filter(
        "lines",
        lambda line: line["is_average"]
        | ~line["label"].isin("accuracy", MACRO, WEIGHTED),
    )
    report = map_concat(
        map_from_entries(transform(lines, to_map_entry)),
        create_map(lit("accuracy"), col("accuracy").cast("variant")),
    )
    accuracy = struct(col("accuracy").alias("value"))
    metrics = struct(accuracy.alias("accuracy"), report.alias("classification_report"))
    document = to_json(struct(metrics.alias("classification_metrics")))
    return _compute_model_metrics(predictions, by).select(
        *by, "scored_rows", "correct_rows", document.alias("document")
    )


def extract_accuracy(document: Column) -> Column:
    """Extract the accuracy from a metrics document."""
    return get_json_object(document, "$.classification_metrics.accuracy.value").cast(
        "double"
    )


def extract_f1(document: Column, average: str) -> Column:
    """Extract the macro or weighted F1 score from a metrics document."""
    path = f"$.classification_metrics.classification_report['{average}']['f1-score']"
    return get_json_object(document, path).cast("double")


def extract_classification_report(documents: DataFrame) -> DataFrame:
    """Extract the classification report from a metrics ``document``, adding its ``accuracy`` to every row."""
    path = "$.classification_metrics.classification_report"
    entries = explode(
        variant_get(parse_json("document"), path, "map<string, variant>")
    ).alias("label", "entry")
    return (
        documents.select("document", entries)
        .filter(col("label") != "accuracy")
        .select(
            col("label").isin(MACRO, WEIGHTED).alias("is_average"),
            "label",
            *(
                variant_get("entry", f'$["{json_key}"]', "double").alias(score)
                for score, json_key in SCORES.items()
            ),
            variant_get("entry", "$.support", "bigint").alias("support"),
            extract_accuracy(col("document")).alias("accuracy"),
        )
    )


def select_best_candidates(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each run's most accurate model and its first model in candidate order, with their accuracies."""
    accuracies = (
        filter_labelled(predictions)
        .groupBy(*by, "model_name")
        .agg((count_if(col(LABEL) == col("predicted")) / count("*")).alias("accuracy"))
    )
    candidate_index = map_lookup(
        col("model_name"),
        {name: index for index, name in enumerate(CANDIDATE_MODELS)},
        "int",
    )
    sort_key = struct(
        coalesce(candidate_index, lit(len(CANDIDATE_MODELS))), "model_name"
    )
    return accuracies.groupBy(*by).agg(
        min_by("model_name", struct(-col("accuracy"), sort_key)).alias("best_model"),
        F.max("accuracy").alias("best_accuracy"),
        min_by("model_name", sort_key).alias("first_model"),
        min_by("accuracy", sort_key).alias("first_accuracy"),
        count("*").cast("int").alias("candidate_count"),
    )
