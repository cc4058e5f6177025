"""Test write semantics and failure recovery for tables, output folders and databases."""

import random
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import assert_true, col, lit

from tests.support import (
    assert_same_rows,
    collect_sorted_column,
    make_df,
    settings,
    crash_after_catalog_changes,
)
from trialmill import runtime
from trialmill.errors import InputError
from trialmill.plans.maintenance import maintain
from trialmill.rules import MISSING_MARKERS
from trialmill.sources import filesystem, folders
from trialmill.sources.jdbc import PASSWORD_VARIABLE, SETTINGS_PREFIX, Database
from trialmill.sources.warehouse import Warehouse, loaded_after


def make_failing_df(spark):
    return spark.range(0, 100, 1, 4).filter(
        assert_true(col("id") < 99, "stopped on purpose").isNull()
    )


def test_append_is_idempotent_per_load_id(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(2), "monday")
    assert collect_sorted_column(table.append(spark.range(50), "monday"), "id") == [
        0,
        1,
    ]
    table.append(spark.range(5, 6), "2025-01-07")
    assert collect_sorted_column(table.read(), "id") == [0, 1, 5]
    assert table.loads() == {"monday": 1, "2025-01-07": 2}


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(2), "good")
    for write in (table.append, table.replace):
        with pytest.raises(Exception, match="stopped on purpose"):
            write(make_failing_df(spark), "bad")
    assert (collect_sorted_column(table.read(), "id"), table.loads()) == (
        [0, 1],
        {"good": 1},
    )


@pytest.mark.parametrize("by_load", [False, True])
def test_replace_preserves_schema_and_can_read_from_target(spark, tmp_path, by_load):
    warehouse = Warehouse(
        spark, runtime.unique_name("test"), str(tmp_path / "it's a folder")
    )
    table = warehouse.table("numbers").create("id int, note string", by_load)
    table.replace(spark.range(3).withColumn("extra", lit(1)))
    table.replace(table.read().filter("id > 0"))
    assert table.read().dtypes[:2] == [("id", "int"), ("note", "string")]
    assert "extra" not in table.read().columns
    assert collect_sorted_column(table.read(), "id") == [1, 2]


def test_table_tracks_whether_changes_were_append_only(spark, warehouse):
    table = warehouse.table("numbers")
    for load_id in "ab":
        table.append(spark.range(2), load_id)
    assert [table.only_grew_since(load_no) for load_no in (0, 1, 2)] == [
        False,
        True,
        True,
    ]
    table.withdraw(table.read_load("a").filter("id = 1"), ["id"])
    table.append(spark.range(2), "c")
    assert [table.only_grew_since(load_no) for load_no in (1, 2, 3)] == [
        False,
        False,
        True,
    ]


@pytest.mark.parametrize(
    ("change", "after"),
    [
        (lambda table: table.replace(table.spark.range(7, 9), "anew"), [7, 8]),
        (lambda table: table.withdraw(table.read().filter("id = 1"), ["id"]), [0, 0]),
        (maintain, [0, 0, 1, 1]),
    ],
    ids=["replace", "withdraw", "maintain"],
)
def test_change_is_atomic_on_crash_after_any_statement(spark, warehouse, change, after):
    for num_changes in count(1):
        table = warehouse.table(f"numbers_{num_changes}")
        for load_id in "ab":
            table.append(spark.range(0, 2, 1, 1), load_id)
        table.publish_view()
        crashed = crash_after_catalog_changes(spark, num_changes, lambda: change(table))
        table.append(spark.range(20, 21, 1, 1), "later")
        assert collect_sorted_column(table.read_view(), "id") in (
            [*after, 20],
            *[[0, 0, 1, 1, 20]] * crashed,
        )
        if not crashed:
            break


def test_maintenance_preserves_rows_and_deletes_only_unused_folders_from_current_run(
    spark, warehouse
):
    table = warehouse.table("numbers")
    table.append(spark.range(50), "replaced")
    table.replace(spark.range(3), "a")
    table.append(spark.range(3, 6).withColumn("provenance", lit("kept")), "b")
    table.append(spark.range(6, 9), "c")
    spark.range(0, 1, 1, 1).write.parquet(
        other_run_path := f"{table.home}/files_of_another_run"
    )
    expected_rows = table.read().drop("part_no").toArrow()
    loads = table.loads()
    first, second = maintain(table), maintain(table)
    assert (
        first.files_before
        > first.files_after
        == second.files_before
        == second.files_after
        == 2
    )
    assert second.left_unused == [other_run_path]
    assert_same_rows(table.read().drop("part_no"), expected_rows)
    assert (
        table.loads(),
        collect_sorted_column(table.read().filter(loaded_after(loads["b"])), "id"),
    ) == (loads, [6, 7, 8])
    retried_load_df = table.append(
        spark.range(0).withColumn("provenance", lit("")), "b"
    )
    assert sorted(retried_load_df.collect()) == [(3, "kept"), (4, "kept"), (5, "kept")]


def test_replace_rejects_managed_table(spark, warehouse):
    table = warehouse.table("managed")
    spark.range(2).write.saveAsTable(table.name)
    with pytest.raises(InputError, match="not an external table"):
        table.replace(spark.range(1))


def test_writes_to_shallow_copy_leave_original_unchanged(spark, warehouse):
    original = warehouse.table("original")
    original.replace(spark.range(2))
    copy = warehouse.table("copy").start_from(f"SELECT * FROM {original.name}")
    copy.append(spark.range(5, 6), "more")
    assert (collect_sorted_column(copy.publish_view(), "id"), copy.loads()) == (
        [0, 1, 5],
        {"opening": 1, "more": 2},
    )
    copy.replace(spark.range(9, 10), "anew")
    assert (collect_sorted_column(copy.publish_view(), "id"), copy.loads()) == (
        [9],
        {"anew": 3},
    )
    assert collect_sorted_column(original.read(), "id") == [0, 1]


def test_name_validation_prevents_sql_injection(spark, warehouse):
    with pytest.raises(InputError):
        warehouse.table("a; DROP TABLE b")
    with pytest.raises(InputError):
        warehouse.table("a").append(spark.range(1), "x/y")


def test_output_is_replaced_only_by_successful_write(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not written by the job")
    folders.write_csv(spark.range(5), str(tmp_path))
    folders.write_csv(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="stopped on purpose"):
        folders.write_csv(make_failing_df(spark), str(tmp_path))
    assert collect_sorted_column(
        folders.read_csv(spark, str(tmp_path), {"id": "bigint"}), "id"
    ) == [0, 1]
    assert collect_sorted_column(
        spark.read.csv(str(tmp_path), header=True, pathGlobFilter="*.csv"), "id"
    ) == ["0", "1"]
    assert unrelated_file.exists()


def test_external_readers_see_only_latest_write_and_interrupted_swap_is_detected(
    spark, tmp_path
):
    folder = str(tmp_path / "out")
    original_move = filesystem.move
    move_counter = count()
    folders.write_json_lines(spark.range(5), folder)
    with patch.object(
        filesystem,
        "move",
        lambda *paths: original_move(*paths) if next(move_counter) < 2 else 1 / 0,
    ):
        with pytest.raises(ZeroDivisionError):
            folders.write_json_lines(spark.range(9), folder)
    with pytest.raises(InputError, match="run it again"):
        folders.read_json_lines(spark, folder, "id bigint")
    folders.resume_replacement(spark, folder)
    assert collect_sorted_column(
        folders.read_json_lines(spark, folder, "id bigint"), "id"
    ) == list(range(9))
    folders.write_json_lines(spark.range(2), folder)
    assert collect_sorted_column(
        spark.read.json(folder, recursiveFileLookup=True), "id"
    ) == [0, 1]


def test_read_cases_rejects_rows_wider_than_header(spark, tmp_path):
    (tmp_path / "train.csv").write_text('severity,age\n"Mi,ld"\n')
    assert folders.read_cases(spark, str(tmp_path)).collect() == [("Mi,ld", None)]
    (tmp_path / "wide.csv").write_text("severity,age\nMild,1,2\n")
    with pytest.raises(Exception, match="wider than its header"):
        folders.read_cases(spark, str(tmp_path)).count()


@pytest.mark.parametrize("separator", [",", "\t"])
def test_delimited_text_round_trip_preserves_values(spark, tmp_path, separator):
    rng = random.Random(2)
    tokens = [
        *'",\t\n\r\\ #0é\0',
        "\r\n",
        "\N{BYTE ORDER MARK}",
        "\N{LINE SEPARATOR}",
        "\N{PILL}",
        "NA",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(4000)]
    rows = [
        (first, rng.lognormvariate(0, 50), last)
        for first, last in zip(texts, [None, *texts])
    ]
    schema = "first string, number double, last string"
    folders.write_csv(
        make_df(spark, schema, rows).repartition(3), str(tmp_path), separator
    )
    expected = [
        [None if value in MISSING_MARKERS else value for value in row] for row in rows
    ]
    actual_df = folders.read_csv(spark, str(tmp_path), {"number": "double"}, separator)
    assert_same_rows(actual_df, make_df(spark, schema, expected))
    assert collect_sorted_column(actual_df, "number") == sorted(row[1] for row in rows)


def test_read_cases_maps_source_column_names(spark, tmp_path):
    (tmp_path / "train.csv").write_bytes(
        b"Severity,PatientID,Age\r\nMild,007,41\r\n,008,n/a\r\nSevere,009,NaN\r\n"
    )
    (tmp_path / "readme.txt").write_text("ignored")
    cases_df = folders.read_cases(spark, str(tmp_path))
    assert cases_df.dtypes == [
        ("severity", "string"),
        ("patient_id", "string"),
        ("age", "double"),
    ]
    assert sorted(map(tuple, cases_df.collect())) == [
        ("Mild", "007", 41.0),
        ("Severe", "009", None),
    ]


def test_read_cases_requires_csv_file_with_label_column(spark, tmp_path):
    for folder in (tmp_path, tmp_path / "missing"):
        with pytest.raises(InputError, match="no CSV file"):
            folders.read_cases(spark, str(folder))
    (tmp_path / "train.csv").write_text("age\n1\n")
    with pytest.raises(InputError, match="no severity column"):
        folders.read_cases(spark, str(tmp_path))


def test_database_reload_append_and_recreate(spark):
    database = Database(
        {"url": "jdbc:derby:memory:storage_test;create=true"}, connections=3
    )
    df = make_df(
        spark,
        "id bigint, note string",
        [(1, None), (2, ""), (30, "é "), (None, "x" * 40_000)],
    )
    for _ in range(2):
        database.reload(df, "notes")
        database.append(df, "notes")
    assert_same_rows(database.read(spark, "notes", split_by="id"), df.union(df))
    assert database.read(spark, "notes", columns=["note"]).columns == ["note"]
    database.reload(df.select("id"), "notes")
    assert database.read(spark, "notes").columns == ["id", "note"]
    database.recreate(df.select("id"), "notes")
    assert database.read(spark, "notes").columns == ["id"]


def test_database_reads_settings_from_conf_and_env_and_hides_password(
    spark, monkeypatch
):
    assert Database.from_settings(spark) is None
    # The URL and password are dummy values for this test.
    monkeypatch.setenv(PASSWORD_VARIABLE, "not-a-real-password")
    with settings(spark, {f"{SETTINGS_PREFIX}url": "jdbc:mysql://db.invalid/trials"}):
        database = Database.from_settings(spark)
    assert database.options == {
        "url": "jdbc:mysql://db.invalid/trials",
        "password": "not-a-real-password",
    }
    assert "password" not in repr(database)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    root = Path(runtime.checkpoint_root(spark).removeprefix("file:"))
    assert spark.conf.get("spark.checkpoint.dir", str(root)) == str(root)
    scratch_files = runtime.materialize(spark.range(3)).inputFiles()
    assert scratch_files and all(
        Path(path.removeprefix("file://")).is_relative_to(root)
        for path in scratch_files
    )


def test_scratch_cleanup_deletes_only_files_created_in_scope(spark, tmp_path):
    existing_df = runtime.materialize(spark.range(3))
    with runtime.freeing_scratch(spark):
        (scoped_files,) = runtime.run_concurrently(
            spark, [lambda: runtime.materialize(spark.range(3)).inputFiles()]
        )
    assert not any(filesystem.exists(spark, path) for path in scoped_files)
    assert existing_df.count() == 3
    assert (
        not filesystem.remove_if_owned(
            spark, filesystem.qualify_path(spark, str(tmp_path))
        )
        and tmp_path.exists()
    )
