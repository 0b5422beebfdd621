"""Interrupted writes, changed code and failing fits."""

from __future__ import annotations

import numpy as np
import pytest

from courtline.ml import selection
from courtline.ml.moments import moments
from courtline.sources import sinks, snapshots
from courtline.streaming import ingest


def test_merge_resumes_after_an_aborted_write(spark, tmp_path):
    path = str(tmp_path / "table")
    (tmp_path / "table" / "v000001-aborted").mkdir(parents=True)
    combine = lambda current, new: new if current is None else current.union(new)
    sinks.merge_versioned(spark, spark.range(2), path, combine)
    (tmp_path / "table" / "v000002-aborted").mkdir()
    assert sinks.merge_versioned(spark, spark.range(3), path, combine).count() == 5
    assert sinks.read_current(spark, path).count() == 5


def test_stream_batch_resumes_after_a_write_stopped_while_committing(spark, tmp_path):
    base = str(tmp_path / "valid")
    folder = ingest._batch_folder(base, 0)
    spark.range(9).write.parquet(f"{folder}/{ingest.ATTEMPT_COLUMN}=0")
    (tmp_path / "valid" / "batch_id=0" / "attempt=0" / "_SUCCESS").unlink()
    for _ in range(2):
        ingest._write_batch_once(spark.range(3), folder)
    assert ingest._read_batches(spark, base).count() == 3


def test_changed_code_computes_a_saved_table_anew(spark, tmp_path, monkeypatch):
    source, base = str(tmp_path / "in"), str(tmp_path / "out")
    spark.range(1).write.parquet(source)
    assert snapshots.reuse_or_write(spark, base, [source], lambda: spark.range(2)).count() == 2
    assert snapshots.reuse_or_write(spark, base, [source], lambda: spark.range(3)).count() == 2
    monkeypatch.setattr(snapshots, "code_state", lambda: "other code")
    assert snapshots.reuse_or_write(spark, base, [source], lambda: spark.range(3)).count() == 3


def test_forward_path_goes_on_past_collinear_predictors(spark):
    draw = np.random.default_rng(0).normal(size=(50, 3))
    rows = spark.createDataFrame([(float(a + b), float(a), float(a), float(b), float(c)) for a, b, c in draw], "y double, a double, a2 double, b double, c double")
    path = selection.forward_selection(moments(rows, ["y", "a", "a2", "b", "c"]), "y", ["a", "a2", "b", "c"])
    assert [step.k for step in path] == [1, 2, 3, 4]
