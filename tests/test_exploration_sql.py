"""Exploration, quality and loading jobs agree with DuckDB statements."""

import pytest

from courtline import jobs
from courtline.plans import exploration, match_info
from courtline.sources import readers
from tests.frames import assert_matches_sql

CASES = [
    ("player_outcomes", exploration.PLAYER_OUTCOMES_SQL, ["match_id", "WL"]),
    ("winner_loser_distributions", exploration.WINNER_LOSER_DISTRIBUTIONS_SQL, ["metric", "WL"]),
    ("yearly_stat_means", exploration.YEARLY_STAT_MEANS_SQL, ["year", "metric", "WL"]),
    ("winner_loser_mean_gap", exploration.WINNER_LOSER_MEAN_GAP_SQL, ["metric"]),
    ("outcome_histograms", exploration.OUTCOME_HISTOGRAMS_SQL, ["metric", "WL", "bin"]),
    ("surface_outcome_means", match_info.SURFACE_OUTCOME_MEANS_SQL, ["surface", "metric", "WL"]),
    ("player_career_stats", match_info.PLAYER_CAREER_STATS_SQL, ["player"]),
]


@pytest.mark.parametrize("name,statement,key", CASES, ids=[c[0] for c in CASES])
def test_exploration_matches_sql(spark, sf001, name, statement, key):
    assert_matches_sql(getattr(jobs, name)(spark, sf001), statement, sf001, key, tol=1e-9)


RAW = [
    ("missing_by_column", jobs.MISSING_BY_COLUMN_SQL, ["column"]),
    ("raw_missing_share", jobs.RAW_MISSING_SHARE_SQL, None),
    ("duplicate_check", jobs.DUPLICATE_CHECK_SQL, None),
    ("net_stats_load", readers.NET_STATS_LOAD_SQL, None),
    ("points_load", readers.POINTS_LOAD_SQL, ["match_id", "point_seq"]),
    ("match_info_current", match_info.MATCH_INFO_CURRENT_SQL, ["match_id"]),
]


@pytest.mark.parametrize("name,statement,key", RAW, ids=[c[0] for c in RAW])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_raw_table_jobs_match_sql(spark, request, which, name, statement, key):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), statement, data_dir, key)
