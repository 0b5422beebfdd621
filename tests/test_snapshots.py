"""Saved derived tables: reused while the inputs stay the same, rebuilt when they change."""

import os
import tempfile

from courtline import jobs
from courtline.sources import snapshots
from tests.frames import assert_frames_match


def _write_rows(spark, folder, rows, mode="overwrite"):
    spark.createDataFrame(rows, "k long, v string").write.mode(mode).parquet(folder)


def test_table_is_built_once_and_rebuilt_after_inputs_change(spark):
    root = tempfile.mkdtemp(prefix="courtline-snap-")
    source = os.path.join(root, "input")
    base = os.path.join(root, "saved")
    _write_rows(spark, source, [(1, "a"), (2, "b"), (2, "b")])
    calls = []

    def build():
        calls.append(1)
        return spark.read.parquet(source).groupBy("k").count()

    first = snapshots.reuse_or_write(spark, base, [source], build)
    again = snapshots.reuse_or_write(spark, base, [source], build)
    assert len(calls) == 1
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect())) \
        == [(1, 1), (2, 2)]

    _write_rows(spark, source, [(3, "c")], mode="append")
    changed = snapshots.reuse_or_write(spark, base, [source], build)
    assert len(calls) == 2
    assert sorted(map(tuple, changed.collect())) == [(1, 1), (2, 2), (3, 1)]


def test_partial_copy_is_never_read(spark):
    root = tempfile.mkdtemp(prefix="courtline-snap-")
    source = os.path.join(root, "input")
    base = os.path.join(root, "saved")
    _write_rows(spark, source, [(1, "a")])
    key = snapshots.input_state(spark, [source])
    # A copy whose write stopped before Spark's success marker.
    broken = os.path.join(base, key + "-000000000000")
    _write_rows(spark, broken, [(99, "broken")])
    os.remove(os.path.join(broken, "_SUCCESS"))
    assert snapshots.completed_copy(spark, base, key) is None
    out = snapshots.reuse_or_write(spark, base, [source],
                                   lambda: spark.read.parquet(source))
    assert [tuple(r) for r in out.collect()] == [(1, "a")]
    assert snapshots.completed_copy(spark, base, key) != broken


def test_saved_match_table_equals_computed_one(spark, sf0001):
    computed = jobs.match_table_build(spark, sf0001).toPandas()
    saved = jobs.match_table_saved(spark, sf0001)
    assert saved.columns == list(computed.columns)
    assert_frames_match(saved.toPandas(), computed, ["match_id"])
