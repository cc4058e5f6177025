"""End-to-end CLI tests, from file ingestion to request scoring."""

import json
from pathlib import Path

import pytest

from tests.support import assert_same_rows, make_raw_df, settings
from trialmill import cli
from trialmill.queries import tables
from trialmill.runtime import unique_name
from trialmill.schema import FEEDS, TRIALS
from trialmill.sources.jdbc import SETTINGS_PREFIX, Database


def test_pipeline_runs_end_to_end(spark, small_data, tmp_path, capsys):
    database = unique_name("cli")

    def run_cli(command: str) -> None:
        cli.main(
            command.format(here=tmp_path, db=f"--database {database}").split(), spark
        )

    for name, feed in FEEDS.items():
        (tmp_path / name).mkdir()
        for file_id, text in tables.deliveries(spark, small_data, feed).files.collect():
            (tmp_path / name / f"{file_id:04}.{feed.file_format}").write_bytes(
                text.encode()
            )
        run_cli(f"land {{db}} --feed {name} --files {{here}}/{name}")
        run_cli(
            f"ingest {{db}} --feed {name} --source staging --format {feed.file_format} --run-id first"
        )
    run_cli("build {db} --output {here}/split")
    run_cli(
        "train --input {here}/split/train --model {here}/model --candidates logistic_regression"
    )
    run_cli(
        "evaluate --model {here}/model --input {here}/split/test --output {here}/metrics"
    )
    run_cli(
        f"score --requests {small_data}/score_requests.parquet --model {{here}}/model --output {{here}}/scores"
    )

    metrics = json.loads(Path(capsys.readouterr().out.strip()).read_text())
    test_row_count = metrics["classification_metrics"]["classification_report"][
        "macro avg"
    ]["support"]
    assert (
        test_row_count
        == -(-3 * spark.table(f"{database}.model_ready_view").count() // 10)
        > 0
    )
    assert list((tmp_path / "scores" / "responses").glob("*.json"))


def test_store_round_trips_through_jdbc_export_and_import(spark, small_data, warehouse):
    source_store = tables.create_sandbox(spark, small_data, link=("psa_trials",)).store(
        TRIALS
    )
    with settings(
        spark, {f"{SETTINGS_PREFIX}url": "jdbc:derby:memory:cli_test;create=true"}
    ):
        cli.main(
            f"export --view {source_store.name} --remote-table trials --mode recreate".split(),
            spark,
        )
        target_args = f"--database {warehouse.database} --feed trials"
        cli.main(
            f"import-store {target_args} --remote-table trials --split-by row_id".split(),
            spark,
        )
    columns = ["row_id", *TRIALS.columns]
    assert_same_rows(
        warehouse.store(TRIALS).read().select(columns),
        source_store.read().select(columns),
    )


def test_remote_ingest_and_build_run_on_jdbc_tables(spark, tmp_path):
    trials = [
        "S1,007,D1,50,F,70,170,24,100,400,0,2023-01-05",
        "S1,p1,D1,50,F,70,170,24,100,200,0,",
        '"open',
    ]
    base_event = {
        "StudyID": "S1",
        "DrugName": "D1",
        "EventType": "Rash",
        "Severity": "mild",
    }
    events = [base_event | {"PatientID": patient_id} for patient_id in ("007", "P1")]
    with settings(
        spark, {f"{SETTINGS_PREFIX}url": "jdbc:derby:memory:cli_jobs_test;create=true"}
    ):
        database = Database.from_settings(spark)
        for name, texts in (("trials", trials), ("safety", [*map(json.dumps, events)])):
            database.reload(make_raw_df(spark, FEEDS[name], texts), f"raw_{name}")
            cli.main(["ingest-remote", "--feed", name], spark)
        cli.main(["ingest-remote", "--feed", "safety"], spark)
        for _ in range(2):
            cli.main(
                f"build-remote --remote-table mart --view-name latest --output {tmp_path}".split(),
                spark,
            )
    row_counts = [
        database.read(spark, name).count()
        for name in ("quarantine_trials", "stg_safety", "psa_safety")
    ]
    assert row_counts == [1, 4, 2]
    assert database.read(
        spark, "latest", columns=["PatientID", "HighBiomarker"]
    ).collect() == [("007", 1)]


def test_exits_when_required_options_are_missing():
    with pytest.raises(SystemExit):
        cli.main(["ingest", "--feed", "trials"])
