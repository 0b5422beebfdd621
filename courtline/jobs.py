"""Runnable jobs: each takes a session and a folder of input tables.

The folder holds one Parquet table per name (``points.parquet``,
``net_stats.parquet``, ``match_info.parquet``). Every job reads what it needs
with the declared schemas, builds its plan from the library's operators and
returns the result as a DataFrame without collecting it. Jobs that must
leave a table behind write it under ``courtline.output.dir`` (or the
checkpoint folder) and return the table read back.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import quality
from courtline.operators.sampling import sample_rows
from courtline.plans import cleaning, exploration, games, history, lineage, modelling, players, statistics
from courtline.plans import match_info as info
from courtline.plans.match_table import match_features
from courtline.plans.net import net_missing_side as _net_missing_side
from courtline.plans.net import net_points as _net_points
from courtline.session import output_path
from courtline.sources import readers, sinks, snapshots
from courtline.streaming import ingest

SPLIT_SEED = "10000"
TRAIN_FRACTION = 0.8
AUDIT_SIZE = 10
#: Files of the point log that one micro-batch takes in, so that a failed one repeats little work.
STREAM_FILES = 1000


def points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_points(spark, readers.table_path(data_dir, "points"))


def net_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_net_stats(spark, readers.table_path(data_dir, "net_stats"))


def match_info_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_match_info(spark, readers.table_path(data_dir, "match_info"))


# Cleaning ------------------------------------------------------------------

def retired_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches whose last point's note mentions a retirement."""
    return cleaning.retired_matches(points_table(spark, data_dir))


def unfinished_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches not retired whose last score is not a finished game."""
    return cleaning.unfinished_matches(points_table(spark, data_dir))


def last_point_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last recorded point of every match, with its score, note and winner."""
    return cleaning.last_point_per_match(points_table(spark, data_dir))


def team_event_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points outside team events, by key."""
    return cleaning.team_event_filter(points_table(spark, data_dir)).select("match_id", "point_seq")


def season_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of the 2014-2019 seasons with their year."""
    return cleaning.season_filter(points_table(spark, data_dir)) \
        .select("match_id", "point_seq", "year")


def clean_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match with ``kept`` or the reason cleaning rejects it."""
    return cleaning.match_status(points_table(spark, data_dir))


def rejected_matches_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches per cleaning status and year."""
    return cleaning.rejected_matches_summary(points_table(spark, data_dir))


def matches_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean matches per season year."""
    return cleaning.matches_per_year(points_table(spark, data_dir))


def matches_per_year_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate clean matches per season year, with a distinct-count sketch."""
    return cleaning.matches_per_year_approx(points_table(spark, data_dir))


def match_point_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-match totals of points, tiebreak points, load times and rally length."""
    return cleaning.match_point_profile(points_table(spark, data_dir))


def match_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each match entered or left the clean set as its points were loaded."""
    return history.match_status_history(points_table(spark, data_dir))


def score_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded scores that contradict the points played, per match, and what they do to its cleaning status.

    The points with a wrong score are written beside the expected one, once per state of the point log.
    """
    inputs = [readers.stored_path(spark, readers.table_path(data_dir, "points"))]
    replayed = snapshots.reuse_or_write(spark, output_for(spark, "points_replayed", data_dir), inputs,
                                        lambda: games.replayed_points(points_table(spark, data_dir)))
    snapshots.ensure_written(spark, output_for(spark, "points_wrong_score", data_dir), inputs,
                             lambda folder: sinks.save_table(replayed.where(games.wrong_score()).drop("retired"), folder))
    return games.score_replay_audit(replayed)


# Match statistics ----------------------------------------------------------

def _block(spark: SparkSession, data_dir: str, block) -> DataFrame:
    return statistics.block_table(points_table(spark, data_dir), block)


def match_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner and loser of each clean match."""
    return _block(spark, data_dir, statistics.match_winner_block())


def points_won(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points won by each side and the rounded share."""
    return _block(spark, data_dir, statistics.points_won_block())


def first_serve_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """First serves in, per server."""
    return _block(spark, data_dir, statistics.first_serve_in_block())


def first_serve_won(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-serve points won by the server and the matching return share."""
    return _block(spark, data_dir, statistics.first_serve_won_block())


def second_serve_won(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-serve points won by the server, double faults lost."""
    return _block(spark, data_dir, statistics.second_serve_won_block())


def aces_double_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aces and double faults per server."""
    return _block(spark, data_dir, statistics.aces_double_faults_block())


def winners_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winners, unforced errors and their ratio per side."""
    return _block(spark, data_dir, statistics.winners_errors_block())


def break_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break points faced, saved and won per side."""
    return _block(spark, data_dir, statistics.break_points_block())


def forced_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points won on a forced error per side."""
    return _block(spark, data_dir, statistics.forced_points_block())


def unreturnable_serves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreturnable serves per server."""
    return _block(spark, data_dir, statistics.unreturnable_serves_block())


def net_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net points played, won and won share per player."""
    return _net_points(net_stats_table(spark, data_dir))


def net_missing_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches whose NetPoints rows cover only one player."""
    return _net_missing_side(net_stats_table(spark, data_dir))


def match_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 62-column match table over the clean matches."""
    return match_features(points_table(spark, data_dir), net_stats_table(spark, data_dir))


def match_table_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match table, written once per state of the point and net tables.

    Exploration and modelling jobs start from it. The first of them
    aggregates the point log and writes the table to the shared output
    folder; later ones read it back, keyed by the state of the input files,
    instead of scanning the whole log again.
    """
    return spark.read.parquet(_saved_match_table_folder(spark, data_dir))


def _match_table_inputs(spark: SparkSession, data_dir: str) -> list[str]:
    return [readers.stored_path(spark, readers.table_path(data_dir, name))
            for name in ("points", "net_stats")]


def _saved_match_table_folder(spark: SparkSession, data_dir: str) -> str:
    return snapshots.ensure_written(
        spark, output_for(spark, "match_table_saved", data_dir),
        _match_table_inputs(spark, data_dir),
        lambda folder: match_table_build(spark, data_dir).write.mode("errorifexists")
        .parquet(folder))


def match_table_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match table with null for 0/0 break-point shares on one scale."""
    return match_features(points_table(spark, data_dir), net_stats_table(spark, data_dir),
                          mode="corrected")


def output_for(spark: SparkSession, name: str, data_dir: str) -> str:
    """Output folder of job ``name`` for the input tables in ``data_dir``."""
    tag = hashlib.md5(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    return output_path(spark, f"{name}/{base}-{tag}")


# Loading ---------------------------------------------------------------------

def points_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid typed point rows; invalid rows go to a quarantine with a reason.

    The quarantine and the counts of rows read, quarantined and kept are
    written once per state of the point log, under the output folder; a rerun
    over unchanged input finds them and writes nothing.
    """
    path = readers.table_path(data_dir, "points")
    result = readers.points_load(spark, path)
    snapshots.ensure_written(spark, output_for(spark, "points_quarantine", data_dir),
                             [readers.stored_path(spark, path)],
                             lambda folder: sinks.save_table(result.quarantine, folder))
    snapshots.ensure_written(spark, output_for(spark, "points_counts", data_dir),
                             [readers.stored_path(spark, path)],
                             lambda folder: sinks.save_table(result.counts(), folder))
    return result.valid


def exported_points(spark: SparkSession, data_dir: str) -> readers.LoadResult:
    """The points of the CSV exports, whose parsed records are written once per state of the exports."""
    path = readers.table_path(data_dir, "point_exports")
    records = snapshots.reuse_or_write(
        spark, output_for(spark, "points_csv_records", data_dir), [path],
        lambda: readers.export_records(spark.read.parquet(path)))
    return readers.exported_points(records)


def points_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed points of the charting CSV exports, numbered in the order of the files and their records.

    Records and files that can't be used go to a quarantine with a reason,
    written once per state of the exports.
    """
    result = exported_points(spark, data_dir)
    snapshots.ensure_written(spark, output_for(spark, "points_csv_quarantine", data_dir),
                             [readers.table_path(data_dir, "point_exports")],
                             lambda folder: sinks.save_table(result.quarantine, folder))
    return result.valid


def net_stats_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the net table, typed as declared.

    The counts of rows read, removed as repeats and kept are written once per
    state of the table, under the output folder.
    """
    path = readers.table_path(data_dir, "net_stats")
    result = readers.net_stats_load(spark, path)
    snapshots.ensure_written(spark, output_for(spark, "net_stats_counts", data_dir),
                             [readers.stored_path(spark, path)],
                             lambda folder: sinks.save_table(result.counts(), folder))
    return result.distinct


def match_info_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the match descriptions into a keyed table; the latest load wins.

    Descriptions that are merged already are not merged again.
    """
    target = output_for(spark, "match_info_current", data_dir)
    path = readers.stored_path(spark, readers.table_path(data_dir, "match_info"))
    return sinks.merge_versioned(spark, match_info_table(spark, data_dir), target, info.merge_current,
                                 source=snapshots.table_key(spark, [path]))


def clean_points_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed points of clean matches partitioned by year and read them back.

    Written once per state of the point log; a rerun over unchanged input
    reads the existing copy.
    """
    path = readers.table_path(data_dir, "points")
    cols = ["match_id", "point_seq", "Svr", "PtWinner", "PtsAfter", "TB", "X1stIn", "X2ndIn",
            "isAce", "isDouble", "isUnret", "isRallyWinner", "isForced", "isUnforced", "Notes",
            "year"]
    snapshot = cleaning.clean_points(points_table(spark, data_dir)).select(*cols)
    target = snapshots.ensure_written(
        spark, output_for(spark, "clean_points_snapshot", data_dir),
        [readers.stored_path(spark, path)],
        lambda folder: sinks.save_table(snapshot, folder, partition_by=["year"]))
    # The declared schema keeps ``year`` a string instead of an inferred number.
    return spark.read.schema(snapshot.schema).parquet(target).select(*cols)


# Quality ---------------------------------------------------------------------

def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per column of the raw point log."""
    return quality.missing_by_column(points_table(spark, data_dir))


def raw_missing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing cells over all columns of the raw point log."""
    return quality.missing_fraction(points_table(spark, data_dir))


def duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows of the raw net table."""
    return quality.duplicate_check(net_stats_table(spark, data_dir))


def match_table_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report on the saved match table, written beside it and read back.

    The report is keyed by the files of the saved table, so it is computed
    once per saved table.
    """
    saved = _saved_match_table_folder(spark, data_dir)

    def write_report(folder: str) -> None:
        table = spark.read.parquet(saved)
        repeated = quality.duplicate_check(table).first()["n_repeated"]
        report = quality.missing_by_column(table).withColumn(
            "duplicate_rows", F.lit(repeated).cast("long"))
        sinks.save_table(report, folder)

    beside = saved.rstrip("/").rsplit("/", 1)[0] + "/quality"
    return sinks.load_table(spark, snapshots.ensure_written(spark, beside, [saved], write_report))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten match ids of the match table for a manual check."""
    return sample_rows(match_table_saved(spark, data_dir), "match_id", AUDIT_SIZE, SPLIT_SEED)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 80/20 split of the clean matches."""
    return modelling.train_test_split(match_table_saved(spark, data_dir), SPLIT_SEED,
                                      TRAIN_FRACTION)


# Exploration -----------------------------------------------------------------

def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.player_outcomes(match_table_saved(spark, data_dir))


def player_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per clean match, one per player, with W or L."""
    return _outcomes(spark, data_dir)


def sorted_player_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player rows written in match order, loser before winner, once per input state."""
    target = snapshots.ensure_written(
        spark, output_for(spark, "sorted_player_outcomes", data_dir),
        _match_table_inputs(spark, data_dir),
        lambda folder: sinks.write_ordered(_outcomes(spark, data_dir), folder, ["match_id", "WL"]))
    return sinks.load_table(spark, target).select("match_id", "WL").orderBy("match_id", "WL")


def winner_loser_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location and spread of each statistic for winners and losers."""
    return exploration.outcome_distributions(_outcomes(spark, data_dir))


def outcome_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each statistic for winners and losers."""
    return exploration.outcome_quartiles_approx(_outcomes(spark, data_dir))


def outcome_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of each statistic for winners and losers on shared edges."""
    return exploration.outcome_histograms(_outcomes(spark, data_dir))


def yearly_stat_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each statistic per year and outcome."""
    return exploration.yearly_stat_means(_outcomes(spark, data_dir))


def winner_loser_mean_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winners' mean minus losers' mean per statistic."""
    return exploration.winner_loser_mean_gap(_outcomes(spark, data_dir))


def _info_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return info.current_match_info(match_info_table(spark, data_dir))


def surface_outcome_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each statistic per surface and outcome."""
    return info.surface_outcome_means(match_table_saved(spark, data_dir),
                                      _info_current(spark, data_dir))


def player_career_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, wins and mean serve statistics per player."""
    return info.player_career_stats(match_table_saved(spark, data_dir),
                                    _info_current(spark, data_dir))


def hold_share_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the server wins the game from each score within it."""
    return games.hold_share_by_score(points_table(spark, data_dir))


def match_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sources hold each match and where it drops out of the match table."""
    return lineage.match_source_audit(points_table(spark, data_dir), net_stats_table(spark, data_dir),
                                      match_info_table(spark, data_dir))


def player_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players ranked by results weighted with the strength of their opponents."""
    return players.player_strength(match_winner(spark, data_dir), _info_current(spark, data_dir))


def player_serve_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player's serve and return with the strength of the opponents taken out."""
    return players.player_serve_return(points_table(spark, data_dir), _info_current(spark, data_dir))


def prematch_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final predictors of each match from both players' earlier matches."""
    return players.prematch_form(match_table_saved(spark, data_dir), _info_current(spark, data_dir))


# Modelling -------------------------------------------------------------------

def _match_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_table_saved(spark, data_dir)


def difference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and the 13 difference predictors per clean match."""
    return modelling.difference_features(_match_table(spark, data_dir))


def individual_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and the 26 per-side predictors per clean match."""
    return modelling.individual_features(_match_table(spark, data_dir))


def individual_features_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and the 28 per-side predictors, forced points won included."""
    return modelling.individual_features_corrected(_match_table(spark, data_dir))


def prematch_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the final predictors forecast the latest matches from earlier ones."""
    return modelling.forecast_errors(spark, prematch_form(spark, data_dir))


def surface_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set errors of the four classifiers fitted per court surface."""
    return modelling.surface_errors(spark, _match_table(spark, data_dir), _info_current(spark, data_dir))


def logistic_fit_existence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the final logistic model has no finite fit, overall and per surface, and why."""
    return modelling.fit_existence(spark, _match_table(spark, data_dir), _info_current(spark, data_dir))


def _split(spark: SparkSession, data_dir: str, which: str = "difference") -> modelling.Split:
    return modelling.prepare(_match_table(spark, data_dir), which, written=True)


def best_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest-RSS subset of the 13 differences for every size."""
    split = _split(spark, data_dir)
    path = modelling.selection_path(split.train, modelling.DIFFERENCE_PREDICTORS, "exhaustive")
    return modelling.path_frame(spark, path)


def forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy forward path over the 26 per-side predictors."""
    split = _split(spark, data_dir, "individual")
    path = modelling.selection_path(split.train, modelling.INDIVIDUAL_PREDICTORS, "forward")
    return modelling.path_frame(spark, path, with_added=True)


def forward_selection_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """What greedy selection over the 26 per-side predictors loses against the best subset of each size."""
    return modelling.selection_loss(spark, _split(spark, data_dir, "individual").train)


def select_by_bic(spark: SparkSession, data_dir: str, path: str = "exhaustive") -> DataFrame:
    """Least-squares coefficients of the lowest-BIC model on a selection path."""
    which, candidates = (("difference", modelling.DIFFERENCE_PREDICTORS) if path == "exhaustive"
                         else ("individual", modelling.INDIVIDUAL_PREDICTORS))
    split = _split(spark, data_dir, which)
    step, coefs = modelling.bic_choice(split.train, candidates, path)
    return modelling.coefficient_frame(spark, step, coefs)


def logistic_fit(spark: SparkSession, data_dir: str,
                 predictors=tuple(modelling.FINAL_PREDICTORS)) -> DataFrame:
    """Logistic regression of the label on ``predictors`` over the training rows."""
    split = _split(spark, data_dir).complete(predictors)
    return modelling.logistic.fit(split.train, modelling.LABEL, list(predictors)).summary(spark)


def logistic_predictions(spark: SparkSession, data_dir: str,
                         predictors=tuple(modelling.FINAL_PREDICTORS)) -> DataFrame:
    """Holdout probabilities and classes of the logistic model."""
    return modelling.logistic_predictions(_split(spark, data_dir), list(predictors))


def lda_fit(spark: SparkSession, data_dir: str,
            predictors=tuple(modelling.FINAL_PREDICTORS)) -> DataFrame:
    """Holdout predictions of linear discriminant analysis."""
    return modelling.discriminant_predictions(_split(spark, data_dir), list(predictors), "lda")


def qda_fit(spark: SparkSession, data_dir: str,
            predictors=tuple(modelling.FINAL_PREDICTORS)) -> DataFrame:
    """Holdout predictions of quadratic discriminant analysis."""
    return modelling.discriminant_predictions(_split(spark, data_dir), list(predictors), "qda")


def decision_tree_fit(spark: SparkSession, data_dir: str,
                      predictors=tuple(modelling.FINAL_PREDICTORS)) -> DataFrame:
    """Holdout predictions of the unpruned deviance tree."""
    _, scored = modelling.tree_predictions(_split(spark, data_dir), list(predictors))
    return scored


def decision_tree_holdout_error(spark: SparkSession, data_dir: str,
                                predictors=tuple(modelling.FINAL_PREDICTORS)) -> DataFrame:
    """Size and holdout error of the unpruned deviance tree."""
    return modelling.tree_holdout_error(spark, _split(spark, data_dir), list(predictors))


def classifier_holdout_errors(spark: SparkSession, data_dir: str,
                              predictors=tuple(modelling.FINAL_PREDICTORS)) -> DataFrame:
    """Test-set errors of the four classifiers with the same predictors."""
    errors = modelling.classifier_errors(_split(spark, data_dir), list(predictors))
    return modelling.errors_frame(spark, errors)


def final_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set errors of the four classifiers with the six final predictors."""
    return classifier_holdout_errors(spark, data_dir, tuple(modelling.FINAL_PREDICTORS))


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """BIC-selected differences against BIC-selected per-side predictors."""
    return modelling.feature_set_comparison(spark, _match_table(spark, data_dir), written=True)


def final_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients and fit of the six-predictor logistic model."""
    return logistic_fit(spark, data_dir).select(*modelling.FINAL_REPORT_COLUMNS)


def export_match_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final model's verdict on each clean match of the CSV exports, which it was not fitted on."""
    return modelling.new_match_predictions(_split(spark, data_dir).train, points_csv_ingest(spark, data_dir))


def predictor_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """General dominance of the six final predictors, ranked."""
    return modelling.dominance_ranking(spark, _split(spark, data_dir).train)


def dominance_full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """General, conditional and complete dominance for every pair of final predictors."""
    return modelling.dominance_pairs(spark, _split(spark, data_dir).train)


# Streaming -------------------------------------------------------------------

def points_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the point log into a typed table with a quarantine, then read it.

    The query's checkpoint sits beside its output, so running the job again
    resumes from the files already consumed and writes nothing twice.
    """
    base = output_for(spark, "points_stream", data_dir)
    ingest.ingest_points(spark, readers.table_path(data_dir, "points"), base + "/table",
                         base + "/checkpoint", max_files_per_trigger=STREAM_FILES)
    return ingest.ingested_points(spark, base + "/table")


def match_info_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream match descriptions into the keyed table; the latest load wins."""
    base = output_for(spark, "match_info_stream", data_dir)
    ingest.upsert_match_info(spark, readers.table_path(data_dir, "match_info"),
                             base + "/table", base + "/checkpoint")
    return ingest.current_match_info(spark, base + "/table") \
        .select("match_id", "surface", "ingested_at")


# The same results in SQL ---------------------------------------------------------
# DuckDB statements over views named after the input tables (points, net_stats,
# match_info). They state what the jobs above return in a second, independent
# form, written the way a table-at-a-time analysis would; the tests run both
# over the same tables and compare.

MISSING_BY_COLUMN_SQL = """
SELECT column_name AS "column", n_missing, n_rows FROM (
  SELECT * FROM (SELECT count(*) AS n_rows,
    count(*) FILTER (WHERE match_id IS NULL) AS match_id,
    count(*) FILTER (WHERE point_seq IS NULL) AS point_seq,
    count(*) FILTER (WHERE Pt IS NULL) AS Pt,
    count(*) FILTER (WHERE Set1 IS NULL) AS Set1,
    count(*) FILTER (WHERE Set2 IS NULL) AS Set2,
    count(*) FILTER (WHERE Gm1 IS NULL) AS Gm1,
    count(*) FILTER (WHERE Gm2 IS NULL) AS Gm2,
    count(*) FILTER (WHERE TB IS NULL) AS TB,
    count(*) FILTER (WHERE Svr IS NULL) AS Svr,
    count(*) FILTER (WHERE first_serve IS NULL) AS first_serve,
    count(*) FILTER (WHERE second_serve IS NULL) AS second_serve,
    count(*) FILTER (WHERE X1stIn IS NULL) AS X1stIn,
    count(*) FILTER (WHERE X2ndIn IS NULL) AS X2ndIn,
    count(*) FILTER (WHERE isAce IS NULL) AS isAce,
    count(*) FILTER (WHERE isUnret IS NULL) AS isUnret,
    count(*) FILTER (WHERE isRallyWinner IS NULL) AS isRallyWinner,
    count(*) FILTER (WHERE isForced IS NULL) AS isForced,
    count(*) FILTER (WHERE isUnforced IS NULL) AS isUnforced,
    count(*) FILTER (WHERE isDouble IS NULL) AS isDouble,
    count(*) FILTER (WHERE rallyCount IS NULL) AS rallyCount,
    count(*) FILTER (WHERE PtWinner IS NULL) AS PtWinner,
    count(*) FILTER (WHERE PtsAfter IS NULL) AS PtsAfter,
    count(*) FILTER (WHERE Notes IS NULL) AS Notes,
    count(*) FILTER (WHERE ingested_at IS NULL) AS ingested_at
  FROM points)
  UNPIVOT (n_missing FOR column_name IN (match_id, point_seq, Pt, Set1, Set2, Gm1, Gm2, TB, Svr,
    first_serve, second_serve, X1stIn, X2ndIn, isAce, isUnret, isRallyWinner, isForced,
    isUnforced, isDouble, rallyCount, PtWinner, PtsAfter, Notes, ingested_at))
)
"""

RAW_MISSING_SHARE_SQL = """
SELECT max(n_rows) AS n_rows, CAST(count(*) AS BIGINT) AS n_columns,
       CAST(sum(n_missing) AS BIGINT) AS n_missing,
       sum(n_missing) / (max(n_rows) * count(*)) AS missing_share
FROM (""" + MISSING_BY_COLUMN_SQL + """)
"""

DUPLICATE_CHECK_SQL = """
WITH t AS (SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM net_stats)) AS n_distinct
           FROM net_stats)
SELECT n_rows, n_distinct, n_rows - n_distinct AS n_repeated, n_rows > n_distinct AS has_duplicates
FROM t
"""
