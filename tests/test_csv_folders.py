"""Tests for reading CSV files written by external tools."""

import pytest

from tests.support import settings
from trialmill.sources import folders

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": 2_000}
NOTES = {
    "plain": "plain",
    '"a, b"': "a, b",
    '"say ""hi"""': 'say "hi"',
    " padded ": " padded ",
    "": None,
}


def read_notes(spark, folder, lines, line_end="\n"):
    (folder / "cases.csv").write_bytes(line_end.join(lines).encode())
    return folders.read_csv(spark, str(folder), {"id": "bigint"})


@pytest.mark.parametrize("mark, line_end", [("", "\n"), ("\ufeff", "\r\n"), ("", "\r")])
def test_large_file_is_split_into_multiple_partitions(spark, tmp_path, mark, line_end):
    raw_notes = list(NOTES) * 400
    lines = [f"{mark}id,note", *(f"{i},{note}" for i, note in enumerate(raw_notes)), ""]
    with settings(spark, SMALL_SPLITS_CONF):
        df = read_notes(spark, tmp_path, lines, line_end)
        assert df.rdd.getNumPartitions() > 10
        assert sorted(map(tuple, df.collect())) == [
            (i, NOTES[note]) for i, note in enumerate(raw_notes)
        ]


def test_multiline_values_are_not_split_across_partitions(spark, tmp_path):
    lines = ["id,note", *(f'{i},"first\n{i},second"' for i in range(1000))]
    with settings(spark, SMALL_SPLITS_CONF):
        rows = read_notes(spark, tmp_path, lines).collect()
    assert sorted(map(tuple, rows)) == [(i, f"first\n{i},second") for i in range(1000)]


def test_reads_value_with_many_escaped_quotes(spark, tmp_path):
    assert (
        read_notes(spark, tmp_path, ["id,note", '1,"' + 'a""' * 20_000 + '"'])
        .first()
        .note
        == 'a"' * 20_000
    )


def test_record_with_extra_fields_raises_despite_column_pruning(spark, tmp_path):
    with pytest.raises(Exception, match="wider than its header"):
        read_notes(spark, tmp_path, ["id,note,site", "1,a,b", "2,a,b,c"]).select(
            "id"
        ).collect()
