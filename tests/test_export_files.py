"""Whole CSV export files: quoting, headers, numbering over files and what is set aside.

The records are made up for the tests.
"""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from courtline import jobs
from courtline.sources import readers

HEADER = "match_id,Pt,TB?,Svr,1stIn,2ndIn,isAce,isUnret,isRallyWinner,isForced,isUnforced,isDouble,PtWinner,PtsAfter,Notes"
FLAGS = "FALSE,FALSE,TRUE,FALSE,FALSE,FALSE"


def line(match="20150101-M-A", tb="0", svr="1", first="1", second="", flags=FLAGS, winner="2", after="15-0", notes=""):
    return ",".join([match, "7", tb, svr, first, second, flags, winner, after, notes])


FILES = {
    # Files are numbered, not listed, in order.
    2: "\n".join([HEADER, line(after="GM", notes='"said ""out"", left\nthen, came back"'), line(match="B", notes="NA"),
                  line(match="B", winner="3"), line(match="B", notes=" padded "), "", line(match="B", second="x")]) + "\r\n",
    1: "\r\n".join([HEADER, line(), line(winner=""), line(notes='say "no"'), line() + ",more", "B,1"]),
    3: HEADER.replace("Svr", "Server") + "\n" + line(),
    # Another tool: other order and spelling, a further column, NA for missing values.
    10: "Extra,Notes,PtsAfter,PtWinner,isDouble,isUnforced,isForced,isRallyWinner,isUnret,isAce,2ndIn,1stIn,Svr,TB.,match_id\n"
        "9,NA,NA,1,FALSE,NA,FALSE,FALSE,FALSE,TRUE,NA,0,2,1,B\n9,,,1,,FALSE,FALSE,FALSE,maybe,TRUE,1,0,2,1,B\n"
        "9,,,1,,FALSE,FALSE,FALSE,,TRUE,1,0,2,1,B\n9,x,,1,,FALSE,FALSE,FALSE,,TRUE,1,0,2,1,NA\n",
    11: "", 12: None,
}


@pytest.fixture(scope="module")
def loaded(spark):
    exports = spark.createDataFrame(list(FILES.items()), "file_id long, content string").repartition(3)
    return readers.exported_points(readers.export_records(exports).cache())


def test_points_of_exports(loaded):
    rows = {(r.match_id, r.point_seq): r for r in loaded.valid.collect()}
    a, b = "20150101-M-A", "B"
    # The short record of B in file 1 takes its first number.
    assert sorted(rows) == [(a, 1), (a, 3), (a, 5), (b, 2), (b, 4), (b, 6), (b, 8)]
    assert rows[a, 5].Notes == 'said "out", left\nthen, came back' and rows[a, 5].PtsAfter == "GM"
    assert rows[a, 3].Notes == 'say "no"' and rows[a, 1].Notes == "" and rows[b, 2].Notes is None and rows[b, 4].Notes == " padded "
    last = rows[b, 8]
    assert (last.X2ndIn, last.TB, last.Svr, last.isAce, last.isUnret, last.isDouble, last.PtsAfter) == (1, 1, 2, True, None, None, "")
    assert rows[b, 6].PtsAfter is None and rows[b, 6].X2ndIn is None and rows[b, 6].isUnforced is None


def test_records_set_aside_have_a_reason(loaded):
    found = sorted((r.file_id, r.place, r.reason) for r in loaded.quarantine.collect())
    assert found == [(1, 2, "bad_PtWinner"), (1, 4, "wrong_number_of_fields"), (1, 5, "wrong_number_of_fields"), (2, 3, "bad_PtWinner"),
                     (2, 5, "bad_X2ndIn"), (3, 0, "no_column_Svr"), (10, 2, "bad_isUnret"), (10, 4, "match_id_null"),
                     (11, 0, "no_column_match_id"), (12, 0, "no_column_match_id")]


def test_ingest_reads_a_table_of_exports(spark, tmp_path):
    many = {k: HEADER + "\n" + "\n".join([line(notes=f"{k}-{i}") for i in range(40)]) for k in range(12)}
    pq.write_table(pa.table({"file_id": list(many), "content": list(many.values())}), tmp_path / "point_exports.parquet")
    for _ in range(2):
        rows = jobs.points_csv_ingest(spark, str(tmp_path)).orderBy("point_seq").collect()
        assert [(r.point_seq, r.Notes) for r in rows] == [(40 * k + i + 1, f"{k}-{i}") for k in range(12) for i in range(40)]


def test_csv_folder_keeps_quotes_blanks_and_order(spark, tmp_path):
    folder = tmp_path / "points.csv"
    os.mkdir(folder)
    for name, content in (("b.csv", FILES[2]), ("a.csv", FILES[1])):
        (folder / name).write_text(content, newline="")
    rows = readers.read_points(spark, str(tmp_path / "points.parquet")).orderBy("point_seq").collect()
    assert [r.Notes for r in rows] == ["", "", 'say "no"', "", None, 'said "out", left\nthen, came back', None, "", " padded ", ""]
    assert rows[0].Gm1 is None and rows[0].Pt == 7
