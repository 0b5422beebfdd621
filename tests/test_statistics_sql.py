"""Each match statistic agrees with its group-pivot-join statement in DuckDB."""

import pytest

from courtline import jobs
from courtline.plans import cleaning, match_table, net, statistics
from tests.frames import assert_matches_sql

CASES = [
    ("match_winner", statistics.MATCH_WINNER_SQL),
    ("points_won", statistics.POINTS_WON_SQL),
    ("first_serve_in", statistics.FIRST_SERVE_IN_SQL),
    ("first_serve_won", statistics.FIRST_SERVE_WON_SQL),
    ("second_serve_won", statistics.SECOND_SERVE_WON_SQL),
    ("aces_double_faults", statistics.ACES_DOUBLE_FAULTS_SQL),
    ("winners_errors", statistics.WINNERS_ERRORS_SQL),
    ("break_points", statistics.BREAK_POINTS_SQL),
    ("forced_points", statistics.FORCED_POINTS_SQL),
    ("unreturnable_serves", statistics.UNRETURNABLE_SERVES_SQL),
    ("net_points", net.NET_POINTS_SQL),
    ("net_missing_side", net.NET_MISSING_SIDE_SQL),
    ("match_table_build", match_table.MATCH_TABLE_SQL),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_statistic_matches_sql(spark, request, which, name, statement):
    data_dir = request.getfixturevalue(which)
    result = getattr(jobs, name)(spark, data_dir)
    if which == "odd_dir" and name in NEEDS_CONSISTENT_NET_ROWS:
        # The odd tables carry two different NetPoints rows for one player of
        # some matches, which these jobs must refuse.
        with pytest.raises(Exception, match="conflicting NetPoints rows"):
            result.collect()
        return
    assert_matches_sql(result, statement, data_dir, ["match_id"])


NEEDS_CONSISTENT_NET_ROWS = {"net_points", "match_table_build"}


CLEANING = [
    ("retired_matches", cleaning.RETIRED_MATCHES_SQL, ["match_id"]),
    ("unfinished_matches", cleaning.UNFINISHED_MATCHES_SQL, ["match_id"]),
    ("last_point_per_match", cleaning.LAST_POINT_PER_MATCH_SQL, ["match_id"]),
    ("clean_match_ids", cleaning.CLEAN_MATCH_STATUS_SQL, ["match_id"]),
    ("rejected_matches_summary", cleaning.REJECTED_MATCHES_SUMMARY_SQL, ["status", "year"]),
    ("matches_per_year", cleaning.MATCHES_PER_YEAR_SQL, ["year"]),
    ("team_event_filter", cleaning.TEAM_EVENT_FILTER_SQL, ["match_id", "point_seq"]),
    ("season_filter", cleaning.SEASON_FILTER_SQL, ["match_id", "point_seq"]),
    ("match_point_profile", cleaning.MATCH_POINT_PROFILE_SQL, ["match_id"]),
]


@pytest.mark.parametrize("name,statement,key", CLEANING, ids=[c[0] for c in CLEANING])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_cleaning_matches_sql(spark, request, which, name, statement, key):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), statement, data_dir, key)
