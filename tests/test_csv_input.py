"""Jobs read the comma-separated exports the same way as the Parquet tables."""

import os
import tempfile

import pandas as pd
import pytest

from courtline import jobs
from courtline.sources import readers
from tests.frames import assert_frames_match

# Header spellings of the original exports for renamed columns.
EXPORT_NAMES = {"TB": "TB.", "X1stIn": "1stIn", "X2ndIn": "2ndIn"}


def _read_export(path: str) -> pd.DataFrame:
    """The table as an export writes it: integers stay integers next to NA."""
    df = pd.read_parquet(path, dtype_backend="numpy_nullable")
    df["ingested_at"] = df["ingested_at"].dt.strftime("%Y-%m-%d %H:%M:%S.%f")
    return df


@pytest.fixture(scope="module")
def csv_dir(sf0001):
    folder = tempfile.mkdtemp(prefix="courtline-csv-")
    points = _read_export(os.path.join(sf0001, "points.parquet"))
    # The export has no point number column: file order is point order.
    points = points.sort_values(["match_id", "point_seq"]).drop(columns=["point_seq"])
    points.rename(columns=EXPORT_NAMES).to_csv(os.path.join(folder, "points.csv"),
                                               index=False, na_rep="NA")
    net = _read_export(os.path.join(sf0001, "net_stats.parquet"))
    net.to_csv(os.path.join(folder, "net_stats.csv"), index=False, na_rep="NA")
    return folder


def test_csv_points_keep_file_order(spark, csv_dir, sf0001):
    got = readers.read_points(spark, readers.table_path(csv_dir, "points")).toPandas()
    want = pd.read_parquet(os.path.join(sf0001, "points.parquet")) \
        .sort_values(["match_id", "point_seq"])
    assert len(got) == len(want)
    for match_id, rows in got.groupby("match_id"):
        assert rows["point_seq"].is_monotonic_increasing
    got_order = got.sort_values(["match_id", "point_seq"])["Pt"].tolist()
    assert got_order == want["Pt"].tolist()


@pytest.mark.parametrize("name", ["match_table_build", "clean_match_ids", "net_points",
                                  "match_table_saved", "difference_features"])
def test_jobs_agree_on_csv_and_parquet(spark, csv_dir, sf0001, name):
    from_csv = getattr(jobs, name)(spark, csv_dir).toPandas()
    from_parquet = getattr(jobs, name)(spark, sf0001).toPandas()
    assert_frames_match(from_csv, from_parquet, ["match_id"])
