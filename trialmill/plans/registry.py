"""The accuracy gate and the registry of models that passed it and are pending approval."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from trialmill.functions.values import current_timestamp_literal
from trialmill.operators.metrics import extract_accuracy
from trialmill.plans.evaluation import MODEL_KEYS
from trialmill.rules import MIN_ACCURACY, PENDING_APPROVAL
from trialmill.runtime import unique_name
from trialmill.sources.warehouse import Table, Warehouse

_REGISTRY_SCHEMA = (
    "run_id string, model_name string, accuracy double, approval_status string, model_path string, "
    "metrics_path string, document string, registered_at timestamp_ntz"
)


def get_registry_table(warehouse: Warehouse) -> Table:
    """Return the model registry table (one row per registered model), creating it if needed."""
    return warehouse.table("model_registry").create(_REGISTRY_SCHEMA, by_load=True)


def apply_accuracy_gate(
    warehouse: Warehouse, documents: DataFrame, min_accuracy: float = MIN_ACCURACY
) -> DataFrame:
    """Idempotently register every model whose metrics ``document`` reports at least ``min_accuracy``.

    Returns the documents with ``accuracy``, ``passed`` and ``approval_status``. Failing the gate does not raise.
    """
    gate_results = (
        documents.withColumn("accuracy", extract_accuracy(col("document")))
        .withColumn("passed", col("accuracy") >= min_accuracy)
        .withColumn("approval_status", when(col("passed"), PENDING_APPROVAL))
    )
    registry = get_registry_table(warehouse)
    new_models = gate_results.filter("passed").join(
        registry.read().select(*MODEL_KEYS), list(MODEL_KEYS), "left_anti"
    )
    registry.append(
        new_models.withColumn("registered_at", current_timestamp_literal("UTC")),
        unique_name("gate"),
    )
    return gate_results
