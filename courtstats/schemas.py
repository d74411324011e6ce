"""Column lists and schemas of the raw extracts and the curated tables.

Names and types here are what the upstream extracts deliver
and downstream readers, so they are stated once, in natural order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw season-totals extract: 64 upper-case columns in landing order, with the
# type each is cast to when curated.
STATS_MAPPING: list[tuple[str, str]] = [
    ("PLAYER_ID", "bigint"), ("PLAYER_NAME", "string"), ("NICKNAME", "string"),
    ("TEAM_ID", "bigint"), ("TEAM_ABBREVIATION", "string"), ("AGE", "double"),
    ("GP", "int"), ("W", "int"), ("L", "int"), ("W_PCT", "double"), ("MIN", "double"),
    ("FGM", "int"), ("FGA", "int"), ("FG_PCT", "double"), ("FG3M", "int"), ("FG3A", "int"),
    ("FG3_PCT", "double"), ("FTM", "int"), ("FTA", "int"), ("FT_PCT", "double"),
    ("OREB", "int"), ("DREB", "int"), ("REB", "int"), ("AST", "int"), ("TOV", "int"),
    ("STL", "int"), ("BLK", "int"), ("BLKA", "int"), ("PF", "int"), ("PFD", "int"),
    ("PTS", "int"), ("PLUS_MINUS", "int"), ("NBA_FANTASY_PTS", "double"), ("DD2", "int"),
    ("TD3", "int"),
    ("GP_RANK", "int"), ("W_RANK", "int"), ("L_RANK", "int"), ("W_PCT_RANK", "int"),
    ("MIN_RANK", "int"), ("FGM_RANK", "int"), ("FGA_RANK", "int"), ("FG_PCT_RANK", "int"),
    ("FG3M_RANK", "int"), ("FG3A_RANK", "int"), ("FG3_PCT_RANK", "int"), ("FTM_RANK", "int"),
    ("FTA_RANK", "int"), ("FT_PCT_RANK", "int"), ("OREB_RANK", "int"), ("DREB_RANK", "int"),
    ("REB_RANK", "int"), ("AST_RANK", "int"), ("TOV_RANK", "int"), ("STL_RANK", "int"),
    ("BLK_RANK", "int"), ("BLKA_RANK", "int"), ("PF_RANK", "int"), ("PFD_RANK", "int"),
    ("PTS_RANK", "int"), ("PLUS_MINUS_RANK", "int"), ("NBA_FANTASY_PTS_RANK", "int"),
    ("DD2_RANK", "int"), ("TD3_RANK", "int"),
]
RAW_TOTALS_COLUMNS: list[str] = [name for name, _ in STATS_MAPPING]

# The 29 season measures that carry a supplied rank column ``<MEASURE>_RANK``.
TOTALS_MEASURES: list[str] = [n[: -len("_RANK")] for n in RAW_TOTALS_COLUMNS if n.endswith("_RANK")]

# Raw player-profile extract: 12 columns and their curated types.  Height,
# birthdate and the draft fields stay text here and are cleaned afterwards.
PROFILE_MAPPING: list[tuple[str, str]] = [
    ("PLAYER_ID", "bigint"), ("PLAYER_NAME", "string"), ("TEAM_NAME", "string"),
    ("POSITION", "string"), ("HEIGHT", "string"), ("WEIGHT", "int"), ("COUNTRY", "string"),
    ("BIRTHDATE", "string"), ("DRAFT_YEAR", "string"), ("DRAFT_NUMBER", "string"),
    ("FROM_YEAR", "int"), ("TO_YEAR", "int"),
]
RAW_PROFILE_COLUMNS: list[str] = [name for name, _ in PROFILE_MAPPING]

# Per-game rates of the curated stats table: (rate column, numerator, scale).
PER_GAME_RATES: list[tuple[str, str]] = [
    ("pts_per_game", "pts"), ("reb_per_game", "reb"), ("ast_per_game", "ast"),
    ("tov_per_game", "tov"), ("stl_per_game", "stl"), ("blk_per_game", "blk"),
    ("min_per_game", "min"),
]

# Rate ranks of the curated stats table: (rank column, rate column, highest first).
RATE_RANKS: list[tuple[str, str, bool]] = [
    ("pts_per_game_rank", "pts_per_game", True),
    ("reb_per_game_rank", "reb_per_game", True),
    ("ast_per_game_rank", "ast_per_game", True),
    ("tov_per_game_rank", "tov_per_game", False),
    ("stl_per_game_rank", "stl_per_game", True),
    ("blk_per_game_rank", "blk_per_game", True),
    ("min_per_game_rank", "min_per_game", True),
    ("pts_per_shot_rank", "pts_per_shot", True),
]


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType(),
    "date": T.DateType(), "boolean": T.BooleanType(), "timestamp_ntz": T.TimestampNTZType(),
}


def _struct(ddl: str) -> T.StructType:
    """A flat schema from "name type, ..." text (importable without a session)."""
    fields = []
    for item in ddl.split(","):
        name, dtype = item.split()
        fields.append(T.StructField(name, _TYPES[dtype]))
    return T.StructType(fields)


# Curated player_stats: 81 columns in table order; the logical key is player_id.
PLAYER_STATS_SCHEMA = _struct(
    "player_id bigint, player_name string, nickname string, team_id bigint, "
    "team_abbreviation string, age double, gp int, w int, l int, w_pct double, min double, "
    "fgm int, fga int, fg_pct double, fg3m int, fg3a int, fg3_pct double, ftm int, fta int, "
    "ft_pct double, oreb int, dreb int, reb int, ast int, tov int, stl int, blk int, blka int, "
    "pf int, pfd int, pts int, plus_minus int, nba_fantasy_pts double, dd2 int, td3 int, "
    "ingestion_date date, pts_per_game double, reb_per_game double, ast_per_game double, "
    "tov_per_game double, stl_per_game double, blk_per_game double, min_per_game double, "
    "gp_rank int, w_rank int, l_rank int, w_pct_rank int, min_rank int, fgm_rank int, "
    "fga_rank int, fg_pct_rank int, fg3m_rank int, fg3a_rank int, fg3_pct_rank int, "
    "ftm_rank int, fta_rank int, ft_pct_rank int, oreb_rank int, dreb_rank int, reb_rank int, "
    "ast_rank int, tov_rank int, stl_rank int, blk_rank int, blka_rank int, pf_rank int, "
    "pfd_rank int, pts_rank int, plus_minus_rank int, nba_fantasy_pts_rank int, dd2_rank int, "
    "td3_rank int, pts_per_game_rank int, reb_per_game_rank int, ast_per_game_rank int, "
    "tov_per_game_rank int, stl_per_game_rank int, blk_per_game_rank int, "
    "min_per_game_rank int, pts_per_shot double, pts_per_shot_rank int"
)

# Curated player_metadata: 15 columns in table order; the logical key is player_id.
PLAYER_METADATA_SCHEMA = _struct(
    "player_id bigint, player_name string, team_name string, position string, height string, "
    "height_cm double, weight int, country string, birthdate date, draft_year int, "
    "draft_number int, from_year int, to_year int, ingestion_date date, weight_kg double"
)

# The per-game box-score feed.
GAME_LOG_SCHEMA = _struct(
    "player_id bigint, player_name string, nickname string, team_id bigint, "
    "team_abbreviation string, age double, game_id bigint, game_date date, season string, "
    "season_type string, is_home boolean, opponent_team_id bigint, won boolean, min double, "
    "fgm int, fga int, fg3m int, fg3a int, ftm int, fta int, oreb int, dreb int, reb int, "
    "ast int, tov int, stl int, blk int, blka int, pf int, pfd int, pts int, plus_minus int, "
    "nba_fantasy_pts double, dd2 int, td3 int, ingested_at timestamp_ntz"
)
GAME_LOG_COLUMNS: list[str] = GAME_LOG_SCHEMA.fieldNames()

# One row of the feed is identified by player, game and side; ingested_at orders deliveries.
GAME_ROW_KEY: list[str] = ["player_id", "game_id", "is_home"]

# The feed's team pseudo-player, which carries team rebounds and turnovers.
TEAM_PSEUDO_PLAYER_ID = 39000000000

# Box-score counting columns, fgm through td3, in feed order.
COUNT_COLUMNS: list[str] = [
    "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "tov", "stl",
    "blk", "blka", "pf", "pfd", "pts", "plus_minus", "nba_fantasy_pts", "dd2", "td3",
]

# Landed extract metadata columns that precede the raw values.
TOTALS_EXTRACT_META = ["extract_id", "season", "season_type", "date_to", "source_file", "landed_at"]
PROFILE_EXTRACT_META = ["extract_id", "run_date", "source_file", "landed_at"]

# Raw-file prefixes and the dataset each feeds.
RAW_PREFIXES: list[tuple[str, str]] = [("raw_stats/", "stats"), ("raw_metadata/", "profiles")]
