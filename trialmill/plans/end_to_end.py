"""End-to-end batch pipeline, from delivered files to scored requests."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from trialmill.plans.ingestion import ingest
from trialmill.plans.inputs import STAGING, Source
from trialmill.plans.landing import land_files
from trialmill.plans.scoring import score_requests
from trialmill.plans.training import retrain_from_store
from trialmill.rules import MIN_ACCURACY
from trialmill.runtime import run_concurrently
from trialmill.schema import SAFETY, TRIALS, Feed
from trialmill.sources.deliveries import Deliveries
from trialmill.sources.warehouse import Warehouse


def run_all(
    warehouse: Warehouse,
    run_id: str,
    trial_files: str | Deliveries,
    safety_files: str | Deliveries,
    requests: DataFrame,
    min_accuracy: float = MIN_ACCURACY,
) -> DataFrame:
    """Land and ingest both feeds, retrain, apply the accuracy gate, and score the requests.

    Rerunning with the same ``run_id`` resumes the run. Returns each scored record with the model's ``accuracy``
    and whether it was ``registered``. Predictions from a model that failed the gate are written to the run's
    ``shadow_scores`` folder instead of ``scores``.
    """

    def load_feed(feed: Feed, files: str | Deliveries) -> None:
        if run_id not in warehouse.staging(feed).loads():
            land_files(warehouse, feed, files)
        ingest(warehouse, feed, Source(STAGING, feed.file_format), run_id)

    run_concurrently(
        warehouse.spark,
        [
            partial(load_feed, TRIALS, trial_files),
            partial(load_feed, SAFETY, safety_files),
        ],
    )
    run = retrain_from_store(warehouse, run_id, min_accuracy)
    output_folder = warehouse.folder(
        f"runs/{run_id}/{'scores' if run.registered else 'shadow_scores'}"
    )
    scored = score_requests(requests, run.model_path, output_folder)
    return scored.withColumns(
        {"accuracy": lit(run.accuracy), "registered": lit(run.registered)}
    )
