"""Declared schemas of the three raw tables.

Readers apply these schemas instead of inferring types, so every job's
schema is known before it runs and a drifting file fails loudly.
"""

from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _fields(spec):
    return StructType([StructField(name, kind, True) for name, kind in spec])


POINTS_SCHEMA = _fields([
    ("match_id", StringType()),
    ("point_seq", LongType()),
    ("Pt", IntegerType()),
    ("Set1", IntegerType()),
    ("Set2", IntegerType()),
    ("Gm1", IntegerType()),
    ("Gm2", IntegerType()),
    ("TB", IntegerType()),
    ("Svr", IntegerType()),
    ("first_serve", StringType()),
    ("second_serve", StringType()),
    ("X1stIn", IntegerType()),
    ("X2ndIn", IntegerType()),
    ("isAce", BooleanType()),
    ("isUnret", BooleanType()),
    ("isRallyWinner", BooleanType()),
    ("isForced", BooleanType()),
    ("isUnforced", BooleanType()),
    ("isDouble", BooleanType()),
    ("rallyCount", IntegerType()),
    ("PtWinner", IntegerType()),
    ("PtsAfter", StringType()),
    ("Notes", StringType()),
    ("ingested_at", TimestampType()),
])

NET_STATS_SCHEMA = _fields([
    ("match_id", StringType()),
    ("player", IntegerType()),
    ("row", StringType()),
    ("net_pts", LongType()),
    ("pts_won", LongType()),
    ("net_winner", LongType()),
    ("induced_forced", LongType()),
    ("net_unforced", LongType()),
    ("passed_at_net", LongType()),
    ("passing_shot_induced_forced", LongType()),
    ("total_shots", LongType()),
    ("ingested_at", TimestampType()),
])

MATCH_INFO_SCHEMA = _fields([
    ("match_id", StringType()),
    ("player1", StringType()),
    ("player2", StringType()),
    ("pl1_hand", StringType()),
    ("pl2_hand", StringType()),
    ("match_date", StringType()),
    ("tournament", StringType()),
    ("round", StringType()),
    ("match_time", StringType()),
    ("court", StringType()),
    ("surface", StringType()),
    ("umpire", StringType()),
    ("best_of", IntegerType()),
    ("final_tb", StringType()),
    ("charted_by", StringType()),
    ("ingested_at", TimestampType()),
])

SCHEMAS = {
    "points": POINTS_SCHEMA,
    "net_stats": NET_STATS_SCHEMA,
    "match_info": MATCH_INFO_SCHEMA,
}
