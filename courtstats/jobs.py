"""Runnable jobs over a folder of tables.

Each function takes a session and the folder holding the input tables
(``<name>.parquet``), runs one job end to end and returns its result as a
DataFrame.  Jobs that write tables (snapshots, landed extracts, stream sinks)
write them to a fresh folder under the session's checkpoint folder and return a
DataFrame read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtstats import storage
from courtstats.plans import extracts, feed, landing, lineups, profiles, reports, seasons, stats, teams, versions
from courtstats.sources.tables import read_table

CURATED_STATS_COLUMNS = [
    "player_id", "player_name", "gp", "fga", "pts", "tov_rank", "ingestion_date", "pts_per_game",
    "tov_per_game", "min_per_game", "pts_per_shot", "pts_per_game_rank", "tov_per_game_rank", "pts_per_shot_rank",
]


def _t(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


def _final_stats(spark, tables, run_date=None, ranks=True):
    return stats.stats_table(spark, _t(spark, tables, "totals_extract"), run_date, ranks=ranks)


def _final_metadata(spark, tables, run_date=None):
    return profiles.metadata_table(spark, _t(spark, tables, "profile_extract"), run_date)


def _curated_snapshots(spark, tables, run_date=None):
    root = storage.new_work_dir(spark, "player-stats")
    return stats.run_stats_curation(spark, _t(spark, tables, "totals_extract"), root, run_date)


# --- curation -------------------------------------------------------------------------


def curate_player_stats(spark: SparkSession, tables: str, run_date=None) -> DataFrame:
    """``run_date`` stamps the rows (default: today)."""
    table = _curated_snapshots(spark, tables, run_date)
    return table.read().select(*CURATED_STATS_COLUMNS)


def curate_player_metadata(spark: SparkSession, tables: str, run_date=None) -> DataFrame:
    """``run_date`` stamps the rows (default: today)."""
    root = storage.new_work_dir(spark, "player-metadata")
    table = profiles.run_metadata_curation(spark, _t(spark, tables, "profile_extract"), root, run_date)
    return table.read().select(*profiles.METADATA_COLUMNS)


SEASON_STATS_COLUMNS = [
    "season", "season_type", "player_id", "player_name", "gp", "pts", "pts_per_game", "pts_per_game_rank", "last_changed_extract",
]


def recover_player_ids(spark: SparkSession, tables: str, run_date=None) -> DataFrame:
    """Fill in player ids by name, curate both tables with them and list the rows left without one."""
    from courtstats.plans import recovery

    root = storage.new_work_dir(spark, "recovered-ids")
    totals, landed_profiles = _t(spark, tables, "totals_extract"), _t(spark, tables, "profile_extract")
    recovery.recoverable_ids(totals, landed_profiles).write.parquet(f"{root}/recovered")
    recovered = spark.read.parquet(f"{root}/recovered")
    totals = recovery.with_recovered_ids(totals, recovered, "stats")
    landed_profiles = recovery.with_recovered_ids(landed_profiles, recovered, "profiles")
    stats.run_stats_curation(spark, totals, f"{root}/stats", run_date)
    profiles.run_metadata_curation(spark, landed_profiles, f"{root}/metadata", run_date)
    recovery.still_without_id(totals).write.parquet(f"{root}/without-id/stats")
    recovery.still_without_id(landed_profiles).write.parquet(f"{root}/without-id/profiles")
    return recovered.select(*recovery.REPORT_COLUMNS)


def multi_season_stats(spark: SparkSession, tables: str, run_date=None) -> DataFrame:
    """Upsert all landed totals into one table of many seasons, rewriting only what changed."""
    table = seasons.season_stats_table(spark, f"{storage.new_work_dir(spark, 'season-stats')}/player_stats")
    seasons.apply_season_extracts(table, _t(spark, tables, "totals_extract"), run_date)
    return table.read().select(*SEASON_STATS_COLUMNS)


def stats_as_of(spark: SparkSession, tables: str, version: int = 5) -> DataFrame:
    return _curated_snapshots(spark, tables).read(version).select(*CURATED_STATS_COLUMNS)


def snapshot_diff(spark: SparkSession, tables: str, old: int = 5, new: int = 9) -> DataFrame:
    return versions.snapshot_diff(_curated_snapshots(spark, tables), old, new)


def expire_stats_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Store a version per extract, then delete all but the last of each month."""
    table = _curated_snapshots(spark, tables)
    landed = _t(spark, tables, "totals_extract").groupBy(F.col("extract_id").cast("bigint").alias("version"))
    return versions.expire_versions(
        table, landed.agg(F.max("landed_at").alias("landed_at")), f"{storage.new_work_dir(spark, 'expired')}/versions"
    )


def player_lookup(spark: SparkSession, tables: str, name: str | None = None, version: int | None = None) -> DataFrame:
    """Without a name, looks up the player with the most points in the chosen version."""
    table = _curated_snapshots(spark, tables)
    if name is None:
        top = table.read(version).where(F.col("pts").isNotNull()).orderBy(F.col("pts").desc(), "player_id").select("player_name")
        first = top.first()
        name = first[0] if first else ""
    return versions.player_lookup(table, name, version)


def rank_movement(spark: SparkSession, tables: str) -> DataFrame:
    staged = stats.stage_stats_extracts(_t(spark, tables, "totals_extract")).checkpoint(eager=True)
    return versions.rank_movement(staged, versions.extract_ids(staged))


def merge_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    staged = stats.stage_stats_extracts(_t(spark, tables, "totals_extract")).checkpoint(eager=True)
    return versions.merge_outcomes(staged, versions.extract_ids(staged))


def profile_history(spark: SparkSession, tables: str) -> DataFrame:
    """The history as it is written to its own table."""
    path = f"{storage.new_work_dir(spark, 'profile-history')}/profile_history"
    profiles.profile_history(_t(spark, tables, "profile_extract")).write.parquet(path)
    return spark.read.parquet(path)


def profile_changes(spark: SparkSession, tables: str) -> DataFrame:
    return profiles.profile_changes(_t(spark, tables, "profile_extract"))


# --- reports over the curated tables ---------------------------------------------------------


def top_scorer_country(spark: SparkSession, tables: str) -> DataFrame:
    return reports.top_scorer_country(_final_stats(spark, tables, ranks=False), _final_metadata(spark, tables))


def stats_with_profile(spark: SparkSession, tables: str) -> DataFrame:
    return reports.stats_with_profile(_final_stats(spark, tables, ranks=False), _final_metadata(spark, tables))


def players_without_profile(spark: SparkSession, tables: str) -> DataFrame:
    return reports.players_without_profile(_final_stats(spark, tables, ranks=False), _final_metadata(spark, tables))


def report_totals_averages(spark: SparkSession, tables: str) -> DataFrame:
    return reports.report_totals_averages(_final_stats(spark, tables, ranks=False))


def report_shooting(spark: SparkSession, tables: str, min_attempts: int = 0) -> DataFrame:
    return reports.report_shooting(_final_stats(spark, tables, ranks=False), min_attempts)


def report_efficiency(spark: SparkSession, tables: str, min_attempts: int = 0) -> DataFrame:
    return reports.report_efficiency(_final_stats(spark, tables), min_attempts)


def top_players(spark: SparkSession, tables: str, metric: str = "pts_per_game", k: int = 10, ascending: bool = False) -> DataFrame:
    return reports.top_players(_final_stats(spark, tables, ranks=metric.endswith("_rank")), metric, k, ascending)


def rate_leaders(spark: SparkSession, tables: str) -> DataFrame:
    return reports.rate_leaders(_final_stats(spark, tables, ranks=False))


def country_leaders(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    return reports.country_leaders(_final_stats(spark, tables, ranks=False), _final_metadata(spark, tables), k)


def position_averages(spark: SparkSession, tables: str) -> DataFrame:
    return reports.position_averages(_final_stats(spark, tables, ranks=False), _final_metadata(spark, tables))


def draft_class_summary(spark: SparkSession, tables: str) -> DataFrame:
    return reports.draft_class_summary(_final_stats(spark, tables, ranks=False), _final_metadata(spark, tables))


def body_metrics_by_position(spark: SparkSession, tables: str) -> DataFrame:
    return reports.body_metrics_by_position(_final_metadata(spark, tables))


def team_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    return reports.team_mismatch(_final_stats(spark, tables, ranks=False), _final_metadata(spark, tables), _t(spark, tables, "teams"))


def team_production(spark: SparkSession, tables: str) -> DataFrame:
    return reports.team_production(_final_stats(spark, tables, ranks=False), _t(spark, tables, "teams"))


def curated_table_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Publish both curated tables under their names and profile every column."""
    from courtstats import catalog

    catalog.declare_tables(spark)
    catalog.publish(_final_stats(spark, tables), "player_stats")
    catalog.publish(_final_metadata(spark, tables), "player_metadata")
    return catalog.column_profile(spark)


def rebuild_from_feed(spark: SparkSession, tables: str, run_date=None) -> DataFrame:
    """Land, curate and join every season of the feed."""
    from courtstats.plans import rebuild

    root = storage.new_work_dir(spark, "rebuild")
    done = rebuild.rebuild(spark, _t(spark, tables, "game_log"), _t(spark, tables, "profile_responses"), root, run_date)
    return rebuild.season_report(done)


def metric_correlations(spark: SparkSession, tables: str) -> DataFrame:
    return reports.metric_correlations(_final_stats(spark, tables, ranks=False))


# --- extracts, responses and events -------------------------------------------------------


def land_season_totals(spark: SparkSession, tables: str) -> DataFrame:
    root = storage.new_work_dir(spark, "raw-stats")
    _, totals = extracts.land_season_totals(spark, _t(spark, tables, "game_log"), root)
    return totals.select(
        "PLAYER_ID", "PLAYER_NAME", "TEAM_ABBREVIATION", "AGE", "GP", "W", "L", "W_PCT", "MIN", "FGA",
        "FG_PCT", "TOV", "PTS", "GP_RANK", "TOV_RANK", "PTS_RANK",
    )


def land_player_profiles(spark: SparkSession, tables: str) -> DataFrame:
    root = storage.new_work_dir(spark, "raw-metadata")
    _, landed = extracts.land_player_profiles(
        spark, _t(spark, tables, "game_log"), _t(spark, tables, "profile_responses"), f"{root}/raw", f"{root}/rejects"
    )
    return landed


def parse_profile_responses(spark: SparkSession, tables: str) -> DataFrame:
    return extracts.parse_profile_responses(_t(spark, tables, "profile_responses"))


def profile_fetch_health(spark: SparkSession, tables: str) -> DataFrame:
    return extracts.profile_fetch_health(_t(spark, tables, "profile_responses"))


def totals_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    return extracts.totals_reconciliation(_t(spark, tables, "totals_extract"), _t(spark, tables, "game_log"))


def route_object_events(spark: SparkSession, tables: str) -> DataFrame:
    from courtstats.operators.routing import route_object_events as route

    return route(_t(spark, tables, "object_events"))


def landing_audit(spark: SparkSession, tables: str) -> DataFrame:
    return landing.landing_audit(
        _t(spark, tables, "totals_extract"), _t(spark, tables, "profile_extract"), _t(spark, tables, "object_events")
    )


def refresh_monitor(spark: SparkSession, tables: str) -> DataFrame:
    return landing.refresh_monitor(_t(spark, tables, "totals_extract"), _t(spark, tables, "profile_extract"))


def event_driven_stats_refresh(spark: SparkSession, tables: str) -> DataFrame:
    root = storage.new_work_dir(spark, "event-stats")
    table = landing.event_driven_stats_refresh(
        spark, _t(spark, tables, "totals_extract"), _t(spark, tables, "object_events"), root
    )
    return table.read().select(*CURATED_STATS_COLUMNS)


def raw_csv_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    root = storage.new_work_dir(spark, "raw-csv")
    return landing.raw_csv_round_trip(spark, _t(spark, tables, "totals_extract"), root)


# --- the game feed ------------------------------------------------------------------------


def _feed(fn):
    def job(spark: SparkSession, tables: str, **parameters) -> DataFrame:
        return fn(_t(spark, tables, "game_log"), **parameters)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


game_log_current = _feed(feed.current_rows)
late_game_rows = _feed(feed.late_game_rows)
double_double_audit = _feed(feed.double_double_audit)
player_name_variants = _feed(feed.player_name_variants)
dnp_counts = _feed(feed.dnp_counts)
season_totals_by_season = _feed(feed.season_totals_by_season)
per36_rates = _feed(feed.per36_rates)
monthly_player_averages = _feed(feed.monthly_player_averages)
home_away_splits = _feed(feed.home_away_splits)
season_scoring_leaders = _feed(feed.season_scoring_leaders)
back_to_back_splits = _feed(feed.back_to_back_splits)
weekly_fantasy_leaders = _feed(feed.weekly_fantasy_leaders)
career_highs = _feed(feed.career_highs)
rolling_ten_game_points = _feed(feed.rolling_ten_game_points)
scoring_streaks = _feed(feed.scoring_streaks)
cumulative_player_points = _feed(feed.cumulative_player_points)
player_team_stints = _feed(feed.player_team_stints)
age_scoring_curve = _feed(feed.age_scoring_curve)
approx_scoring_quantiles = _feed(feed.approx_scoring_quantiles)
approx_distinct_players = _feed(feed.approx_distinct_players)
stat_corrections = _feed(feed.stat_corrections)
team_game_context = _feed(lineups.team_game_context)
player_impact_ratings = _feed(lineups.player_impact_ratings)
teammate_pairs = _feed(lineups.teammate_pairs)
team_game_scores = _feed(teams.team_game_scores)
head_to_head_records = _feed(teams.head_to_head_records)
team_points_allowed = _feed(teams.team_points_allowed)
elo_team_ratings = _feed(teams.elo_team_ratings)
team_strength_ratings = _feed(teams.team_strength_ratings)


def game_log_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Write passing and failing current rows apart; the keys and reasons of the failing ones."""
    return feed.write_validated(_t(spark, tables, "game_log"), storage.new_work_dir(spark, "validation"))


def unknown_team_rows(spark: SparkSession, tables: str) -> DataFrame:
    return feed.unknown_team_rows(_t(spark, tables, "game_log"), _t(spark, tables, "teams"))


def team_standings(spark: SparkSession, tables: str) -> DataFrame:
    return teams.team_standings(_t(spark, tables, "game_log"), _t(spark, tables, "teams"))


# --- streams ----------------------------------------------------------------------------


def _stream_root(spark: SparkSession, label: str) -> str:
    return storage.new_work_dir(spark, label)


def stream_player_stats(spark: SparkSession, tables: str) -> DataFrame:
    from courtstats.sources.tables import stream_table
    from courtstats.streaming import extracts as s

    table = s.stream_player_stats(stream_table(spark, tables, "totals_extract"), _stream_root(spark, "stream-stats"))
    return table.read().select(*CURATED_STATS_COLUMNS)


def stream_player_metadata(spark: SparkSession, tables: str) -> DataFrame:
    from courtstats.sources.tables import stream_table
    from courtstats.streaming import extracts as s

    table = s.stream_player_metadata(stream_table(spark, tables, "profile_extract"), _stream_root(spark, "stream-metadata"))
    return table.read().select(*profiles.METADATA_COLUMNS)


def _feed_stream(spark: SparkSession, tables: str, view: str | None, label: str) -> DataFrame:
    from courtstats.sources.tables import stream_table
    from courtstats.streaming import feed as s

    views = {view} if view else set()
    out = s.maintain_feed_tables(stream_table(spark, tables, "game_log"), _stream_root(spark, label), views)
    return out.latest(view or s.CURRENT).drop(s.MONTH)


def stream_game_log_current(spark: SparkSession, tables: str) -> DataFrame:
    return _feed_stream(spark, tables, None, "stream-current")


def stream_season_totals(spark: SparkSession, tables: str) -> DataFrame:
    return _feed_stream(spark, tables, "season_totals", "stream-totals")


def stream_validation_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    return _feed_stream(spark, tables, "quarantine", "stream-quarantine")


def stream_team_scores(spark: SparkSession, tables: str) -> DataFrame:
    return _feed_stream(spark, tables, "team_scores", "stream-team-scores")


def stream_arrivals_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    from courtstats.sources.tables import stream_table
    from courtstats.streaming import feed as s

    return s.arrivals_by_hour(stream_table(spark, tables, "game_log"), _stream_root(spark, "stream-arrivals"))


def stream_object_routing(spark: SparkSession, tables: str) -> DataFrame:
    """Curate every landed file when its event arrives; the events routed."""
    from courtstats.sources.tables import stream_table
    from courtstats.streaming import events as s

    root = _stream_root(spark, "stream-routing")
    curate = s.announced_curations(_t(spark, tables, "totals_extract"), _t(spark, tables, "profile_extract"), f"{root}/curated")
    out = s.route_stream(stream_table(spark, tables, "object_events"), root, on_route=curate, side_by_side=True)
    return out.latest(s.ROUTED).select(*s.ROUTED_COLUMNS)


# --- models ------------------------------------------------------------------------------


def player_archetype_clusters(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    from courtstats.plans.models import player_archetype_clusters as clusters

    return clusters(_final_stats(spark, tables, ranks=False), k)


def player_development_forecast(spark: SparkSession, tables: str, season: str = "2024-25") -> DataFrame:
    """Forecast the season after ``season``; how well ``season`` itself could be forecast is written beside it."""
    from courtstats.plans import forecast

    root = storage.new_work_dir(spark, "development")
    forecast.season_lines(_t(spark, tables, "game_log"), season).write.parquet(f"{root}/lines")
    lines = spark.read.parquet(f"{root}/lines")
    forecast.forecast_errors(lines, season).write.parquet(f"{root}/errors")
    return forecast.player_development_forecast(lines, season)


def win_probability_model(spark: SparkSession, tables: str) -> DataFrame:
    from courtstats.plans.models import win_probability_model as model

    return model(_t(spark, tables, "game_log"))


# --- single operators over the tables ---------------------------------------------------------
# Each runs one step of the pipelines on the given tables, for inspection and
# for checking that step on its own.


def csv_land(spark: SparkSession, tables: str) -> DataFrame:
    """Land every totals extract as header CSV at its object key; the landed files and row counts."""
    from courtstats.schemas import RAW_TOTALS_COLUMNS
    from courtstats.sources.csv_files import land_csv_by_key, scan_csv

    root = storage.new_work_dir(spark, "csv-land")
    land_csv_by_key(_t(spark, tables, "totals_extract"), root, "source_file", RAW_TOTALS_COLUMNS)
    back = scan_csv(spark, root, RAW_TOTALS_COLUMNS)
    return back.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))


def csv_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every landed totals CSV under a prefix read back recursively, all 64 columns as text."""
    from courtstats.schemas import RAW_TOTALS_COLUMNS
    from courtstats.sources.csv_files import land_csv_by_key, scan_csv

    root = storage.new_work_dir(spark, "csv-scan")
    land_csv_by_key(_t(spark, tables, "totals_extract"), root, "source_file", RAW_TOTALS_COLUMNS)
    return scan_csv(spark, root, RAW_TOTALS_COLUMNS)


def profile_json_extract(spark: SparkSession, tables: str) -> DataFrame:
    """The twelve profile fields of the first record of every usable response."""
    from courtstats.operators.responses import PROFILE_FIELDS, decode_responses

    decoded = decode_responses(_t(spark, tables, "profile_responses"))
    return decoded.where(F.col("status") == "ok").select("request_id", *PROFILE_FIELDS)


def failed_record_split(spark: SparkSession, tables: str) -> DataFrame:
    """Responses that yield no profile, with the reason."""
    from courtstats.operators.responses import decode_responses

    decoded = decode_responses(_t(spark, tables, "profile_responses"))
    return decoded.where(F.col("status") != "ok").select(
        "request_id", F.col("requested_player_id").alias("player_id"), "requested_at", "http_status", F.col("status").alias("reason")
    )


def declared_table(spark: SparkSession, tables: str) -> DataFrame:
    """The final player_stats conformed to its declared 81-column schema."""
    from courtstats.operators.mapping import conform
    from courtstats.schemas import PLAYER_STATS_SCHEMA

    return conform(_final_stats(spark, tables), PLAYER_STATS_SCHEMA)


def sql_view(spark: SparkSession, tables: str) -> DataFrame:
    """The curated tables exposed to SQL by name, here for scoring by country and position."""
    stats.stats_table(spark, _t(spark, tables, "totals_extract"), ranks=False).createOrReplaceTempView("player_stats")
    _final_metadata(spark, tables).createOrReplaceTempView("player_metadata")
    return spark.sql(
        """
        SELECT country, position, count(*) AS players, round(avg(pts_per_game), 2) AS mean_pts_per_game
        FROM player_metadata JOIN player_stats USING (player_id)
        GROUP BY country, position
        """
    )


def snapshot_write(spark: SparkSession, tables: str) -> DataFrame:
    """Write one player_stats version per extract; the stored history with its snapshot_id."""
    return _curated_snapshots(spark, tables).history()


def snapshot_read(spark: SparkSession, tables: str, version: int = 5) -> DataFrame:
    """One stored version of player_stats, read from its snapshot folder."""
    return _curated_snapshots(spark, tables).read(version)


def stats_type_mapping(spark: SparkSession, tables: str) -> DataFrame:
    """Every landed totals row typed by the 64-column mapping."""
    from courtstats.operators.mapping import apply_mapping
    from courtstats.schemas import STATS_MAPPING

    return apply_mapping(_t(spark, tables, "totals_extract"), STATS_MAPPING, keep=["extract_id"])


def profile_type_mapping(spark: SparkSession, tables: str) -> DataFrame:
    """Every landed profile row typed by the 12-column mapping."""
    from courtstats.operators.mapping import apply_mapping
    from courtstats.schemas import PROFILE_MAPPING

    return apply_mapping(_t(spark, tables, "profile_extract"), PROFILE_MAPPING, keep=["extract_id"])


def season_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Feed rows of the 2024-25 regular season up to 1 March 2025."""
    return extracts.season_filter(_t(spark, tables, "game_log"))


def distinct_players(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct players of the filtered season: the ids whose profiles are looked up."""
    return extracts.season_filter(_t(spark, tables, "game_log")).select("player_id").distinct()


def season_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Typed season totals per player from the feed, all 64 extract columns."""
    return extracts.season_totals(_t(spark, tables, "game_log"))


def totals_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """The 29 measure ranks of the season totals."""
    from courtstats.schemas import TOTALS_MEASURES

    return extracts.season_totals(_t(spark, tables, "game_log")).select("PLAYER_ID", *[f"{m}_RANK" for m in TOTALS_MEASURES])


def _staged_stats(spark, tables, ranks=False):
    return stats.stage_stats_extracts(_t(spark, tables, "totals_extract"), ranks=ranks)


def per_game_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Per-game rates of every staged extract row."""
    from courtstats.schemas import PER_GAME_RATES

    return _staged_stats(spark, tables).select("extract_id", "player_id", "gp", *[r for r, _ in PER_GAME_RATES])


def points_per_shot(spark: SparkSession, tables: str) -> DataFrame:
    return _staged_stats(spark, tables).select("extract_id", "player_id", "pts", "fga", "pts_per_shot")


def ingestion_stamp(spark: SparkSession, tables: str) -> DataFrame:
    return _staged_stats(spark, tables).select("extract_id", "player_id", "ingestion_date")


def rank_desc(spark: SparkSession, tables: str) -> DataFrame:
    """The seven highest-first rate ranks, within each extract."""
    from courtstats.schemas import RATE_RANKS

    return _staged_stats(spark, tables, ranks=True).select("extract_id", "player_id", *[r for r, _, d in RATE_RANKS if d])


def rank_asc(spark: SparkSession, tables: str) -> DataFrame:
    """The lowest-first turnover rank (NULL rates first), within each extract."""
    return _staged_stats(spark, tables, ranks=True).select("extract_id", "player_id", "tov_per_game", "tov_per_game_rank")


def _staged_profiles(spark, tables):
    return profiles.stage_profile_extracts(_t(spark, tables, "profile_extract"))


def draft_sentinel_to_null(spark: SparkSession, tables: str) -> DataFrame:
    return _staged_profiles(spark, tables).select("extract_id", "player_id", "draft_year", "draft_number")


def birthdate_parse(spark: SparkSession, tables: str) -> DataFrame:
    return _staged_profiles(spark, tables).select("extract_id", "player_id", "birthdate")


def height_to_cm(spark: SparkSession, tables: str) -> DataFrame:
    return _staged_profiles(spark, tables).select("extract_id", "player_id", "height", "height_cm")


def weight_to_kg(spark: SparkSession, tables: str) -> DataFrame:
    return _staged_profiles(spark, tables).select("extract_id", "player_id", "weight", "weight_kg")


def rows_at_max(spark: SparkSession, tables: str) -> DataFrame:
    """All player_stats rows at the maximum points per game (ties kept)."""
    from courtstats.operators.ranking import rows_at_best

    return rows_at_best(_final_stats(spark, tables), "pts_per_game")


def global_max(spark: SparkSession, tables: str) -> DataFrame:
    """The maximum points per game (NULL when there is none)."""
    return _final_stats(spark, tables, ranks=False).agg(F.max("pts_per_game").alias("max_pts_per_game"))


def profile_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles found for the players of the season totals (misses drop out)."""
    found, _ = extracts.profile_lookup(_t(spark, tables, "game_log"), _t(spark, tables, "profile_responses"))
    return found


def totals_extract_pipeline(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the feed and land a raw totals extract; the landed CSV read back as text."""
    from courtstats.schemas import RAW_TOTALS_COLUMNS
    from courtstats.sources.csv_files import scan_csv

    root = storage.new_work_dir(spark, "totals-pipeline")
    extracts.land_season_totals(spark, _t(spark, tables, "game_log"), root)
    return scan_csv(spark, root, RAW_TOTALS_COLUMNS)


def profile_extract_pipeline(spark: SparkSession, tables: str) -> DataFrame:
    """Look up and land a raw profile extract; the landed CSV read back as text."""
    from courtstats.schemas import RAW_PROFILE_COLUMNS
    from courtstats.sources.csv_files import scan_csv

    root = storage.new_work_dir(spark, "profile-pipeline")
    extracts.land_player_profiles(
        spark, _t(spark, tables, "game_log"), _t(spark, tables, "profile_responses"), f"{root}/raw", f"{root}/rejects"
    )
    return scan_csv(spark, f"{root}/raw", RAW_PROFILE_COLUMNS)


def stats_pipeline(spark: SparkSession, tables: str) -> DataFrame:
    """The deployed stats job end to end: landed CSV extracts -> all 81 player_stats columns."""
    from courtstats.schemas import RAW_TOTALS_COLUMNS
    from courtstats.sources.csv_files import land_csv_by_key

    root = storage.new_work_dir(spark, "stats-pipeline")
    land_csv_by_key(_t(spark, tables, "totals_extract"), f"{root}/bucket", "source_file", RAW_TOTALS_COLUMNS)
    table = stats.stats_job(spark, f"{root}/warehouse", "league", "player_stats", f"{root}/bucket", "raw_stats")
    return table.read()


def profile_pipeline(spark: SparkSession, tables: str) -> DataFrame:
    """The deployed profile job end to end: landed CSV extracts -> all 15 player_metadata columns."""
    from courtstats.schemas import RAW_PROFILE_COLUMNS
    from courtstats.sources.csv_files import land_csv_by_key

    root = storage.new_work_dir(spark, "profile-pipeline")
    land_csv_by_key(_t(spark, tables, "profile_extract"), f"{root}/bucket", "source_file", RAW_PROFILE_COLUMNS)
    table = profiles.metadata_job(spark, f"{root}/warehouse", "league", "player_metadata", f"{root}/bucket", "raw_metadata")
    return table.read()


# Pipeline step names for jobs above.
merge_upsert = curate_player_stats
player_filter = player_lookup
object_event_routing = route_object_events
stream_upsert = stream_player_stats
