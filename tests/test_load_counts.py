"""Counts that the loading jobs leave beside their tables."""

import os

import pytest

from courtline import jobs
from courtline.sources import readers
from tests.frames import duck


def _counts(spark, name, folder):
    base = jobs.output_for(spark, name, folder)
    (copy,) = [d for d in os.listdir(base) if os.path.exists(os.path.join(base, d, "_SUCCESS"))]
    return spark.read.parquet(os.path.join(base, copy)).first().asDict()


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_counts_of_loaded_points(spark, request, which):
    folder = request.getfixturevalue(which)
    kept = jobs.points_load(spark, folder).count()
    counts = _counts(spark, "points_counts", folder)
    assert counts["read"] == duck(folder).execute("SELECT count(*) FROM points").fetchone()[0]
    raw = readers.read_points(spark, readers.table_path(folder, "points"))
    assert counts["quarantined"] == readers.validate_points(raw).quarantine.count()
    assert counts["kept"] == kept


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_counts_of_loaded_net_rows(spark, request, which):
    folder = request.getfixturevalue(which)
    kept = jobs.net_stats_load(spark, folder).count()
    counts = _counts(spark, "net_stats_counts", folder)
    read = duck(folder).execute("SELECT count(*) FROM net_stats").fetchone()[0]
    assert counts == {"read": read, "repeats_removed": read - kept, "kept": kept}
