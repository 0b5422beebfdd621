"""Streaming loads, written tables and samples."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from courtline import jobs
from courtline.plans import cleaning, exploration, match_table
from courtline.sources import readers
from courtline.sources.schemas import MATCH_INFO_SCHEMA
from courtline.streaming import ingest
from tests.frames import assert_matches_sql, duck


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_points_stream_equals_batch_load(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(jobs.points_stream_ingest(spark, data_dir), readers.POINTS_LOAD_SQL, data_dir,
                       ["match_id", "point_seq"])


def test_points_stream_restart_writes_nothing_twice(spark, odd_dir):
    first = jobs.points_stream_ingest(spark, odd_dir).count()
    # Same output and checkpoint folders: the query resumes and finds no new file.
    again = jobs.points_stream_ingest(spark, odd_dir)
    assert again.count() == first
    raw = spark.read.parquet(jobs.output_for(spark, "points_stream", odd_dir) + "/table/valid")
    assert raw.select("batch_id").distinct().count() == 1


def test_points_stream_quarantines_with_reason(spark, odd_dir):
    jobs.points_stream_ingest(spark, odd_dir)
    base = jobs.output_for(spark, "points_stream", odd_dir) + "/table"
    quarantined = ingest.quarantined_points(spark, base)
    expected = duck(odd_dir).execute("""
        SELECT count(*) FROM points
        WHERE NOT (match_id IS NOT NULL AND point_seq IS NOT NULL AND Svr IN (1, 2)
          AND PtWinner IN (1, 2) AND X1stIn IN (0, 1) AND (X2ndIn IS NULL OR X2ndIn IN (0, 1))
          AND TB IN (0, 1))""").fetchone()[0]
    assert quarantined.count() == expected
    assert quarantined.where("reason IS NULL").count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_match_info_stream_equals_current_table(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(jobs.match_info_stream_upsert(spark, data_dir),
                       ingest.MATCH_INFO_STREAM_UPSERT_SQL, data_dir, ["match_id"])


def _info_rows(surface: str, loaded: dt.datetime):
    names = [f.name for f in MATCH_INFO_SCHEMA.fields]
    # Made-up match description for the test.
    row = {"match_id": "20150101-M-Test_Open-F-A_B-C_D", "player1": "A B", "player2": "C D",
           "pl1_hand": "R", "pl2_hand": "R", "match_date": "20150101", "tournament": "Test Open",
           "round": "F", "match_time": None, "court": None, "umpire": None, "surface": surface,
           "best_of": 3, "final_tb": "A", "charted_by": "test", "ingested_at": loaded}
    return {n: [row[n]] for n in names}


def test_late_arriving_older_description_does_not_replace(spark):
    folder = tempfile.mkdtemp(prefix="courtline-stream-src-")
    out = tempfile.mkdtemp(prefix="courtline-stream-out-")
    fields = [pa.field(f.name, {"StringType()": pa.string(), "IntegerType()": pa.int32(),
                                "TimestampType()": pa.timestamp("us", tz="UTC")}[repr(f.dataType)])
              for f in MATCH_INFO_SCHEMA.fields]
    schema = pa.schema(fields)
    newer = dt.datetime(2020, 5, 1, tzinfo=dt.timezone.utc)
    older = dt.datetime(2019, 5, 1, tzinfo=dt.timezone.utc)
    pq.write_table(pa.table(_info_rows("clay", newer), schema=schema),
                   os.path.join(folder, "part-1.parquet"))
    ingest.upsert_match_info(spark, folder, out + "/table", out + "/checkpoint")
    pq.write_table(pa.table(_info_rows("Grass", older), schema=schema),
                   os.path.join(folder, "part-2.parquet"))
    ingest.upsert_match_info(spark, folder, out + "/table", out + "/checkpoint")
    rows = ingest.current_match_info(spark, out + "/table").collect()
    assert [(r["surface"], r["ingested_at"].year) for r in rows] == [("Clay", 2020)]
    # Each batch has added its own folder and left the other alone.
    assert sorted(os.listdir(out + "/table")) == ["batch_id=0", "batch_id=1"]


def test_merged_descriptions_are_not_merged_again(spark, odd_dir):
    first = jobs.match_info_current(spark, odd_dir)
    again = jobs.match_info_current(spark, odd_dir)
    assert first.inputFiles() == again.inputFiles() and again.count() == first.count()


def test_clean_points_snapshot_matches_sql(spark, sf001):
    assert_matches_sql(jobs.clean_points_snapshot(spark, sf001), cleaning.CLEAN_POINTS_SNAPSHOT_SQL,
                       sf001, ["match_id", "point_seq"])


def _complete_copies(base):
    return sorted(d for d in os.listdir(base)
                  if os.path.exists(os.path.join(base, d, "_SUCCESS")))


def test_clean_points_snapshot_is_reused_on_rerun(spark, sf0001):
    first = jobs.clean_points_snapshot(spark, sf0001).count()
    assert jobs.clean_points_snapshot(spark, sf0001).count() == first
    base = jobs.output_for(spark, "clean_points_snapshot", sf0001)
    assert len(_complete_copies(base)) == 1


def test_sorted_player_outcomes_files_hold_the_order(spark, sf001):
    jobs.sorted_player_outcomes(spark, sf001)
    base = jobs.output_for(spark, "sorted_player_outcomes", sf001)
    (copy,) = _complete_copies(base)
    target = os.path.join(base, copy)
    parts = sorted(f for f in os.listdir(target) if f.endswith(".parquet"))
    in_file_order = []
    for part in parts:
        t = pq.read_table(os.path.join(target, part), columns=["match_id", "WL"])
        in_file_order.extend(zip(t.column("match_id").to_pylist(), t.column("WL").to_pylist()))
    expected = duck(sf001).execute(exploration.SORTED_PLAYER_OUTCOMES_SQL).fetchall()
    assert in_file_order == [tuple(r) for r in expected]


def test_audit_sample_draws_ten_distinct_matches(spark, sf001):
    sample = [r["match_id"] for r in jobs.audit_sample(spark, sf001).collect()]
    table = {r["match_id"] for r in jobs.match_table_build(spark, sf001).collect()}
    assert len(sample) == 10 and len(set(sample)) == 10
    assert set(sample) <= table
    assert sample and sorted(sample) == sorted(
        r[0] for r in duck(sf001).execute(match_table.AUDIT_SAMPLE_SQL).fetchall())


def test_match_table_quality_report(spark, sf001):
    report = jobs.match_table_quality(spark, sf001).toPandas()
    assert len(report) == 62
    assert (report["n_rows"] == report["n_rows"][0]).all()
    assert (report["duplicate_rows"] == 0).all()


def _made_up_points(spark):
    """Two made-up valid points and one with an impossible server."""
    when = dt.datetime(2024, 1, 1)
    rows = [("2019-01-01-M-Test-A-B", 1, 1, 1, "15-0", 0, 1, None, None, when),
            ("2019-01-01-M-Test-A-B", 2, 1, 2, "15-15", 0, 0, 1, None, when),
            ("2019-01-01-M-Test-A-B", 3, 7, 2, "15-30", 0, 1, None, None, when)]
    return spark.createDataFrame(
        rows, "match_id string, point_seq bigint, Svr int, PtWinner int, PtsAfter string, "
              "TB int, X1stIn int, X2ndIn int, Notes string, ingested_at timestamp")


def test_replayed_batch_adds_no_rows_and_partial_folder_is_passed_over(spark):
    target = tempfile.mkdtemp(prefix="courtline-batch-")
    batch = _made_up_points(spark)
    ingest.write_point_batch(batch, 0, target)
    ingest.write_point_batch(batch, 0, target)
    assert spark.read.parquet(target + "/valid").count() == 2
    assert spark.read.parquet(target + "/quarantine").count() == 1

    # An empty folder, as an aborted write leaves it, is written into.
    os.makedirs(os.path.join(target, "valid", "batch_id=1"))
    os.makedirs(os.path.join(target, "quarantine", "batch_id=1"))
    ingest.write_point_batch(batch, 1, target)
    assert spark.read.parquet(target + "/valid").count() == 4

    # Data without a success marker is neither trusted nor removed, and the batch is written anew.
    partial = os.path.join(target, "valid", "batch_id=2", "attempt=0")
    os.makedirs(partial)
    pq.write_table(pa.table({"match_id": ["x"]}), os.path.join(partial, "part-0.parquet"))
    ingest.write_point_batch(batch, 2, target)
    assert ingest._read_batches(spark, target + "/valid").count() == 6
    assert os.path.exists(os.path.join(partial, "part-0.parquet"))
