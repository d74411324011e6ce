"""What line-ups tell: the effect of players and pairs on the margin, and who is missing before a game."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtstats.functions.rates import guarded_ratio
from courtstats.operators.least_squares import sparse_ridge
from courtstats.plans.feed import current_rows, played, regular_season
from courtstats.plans.teams import sides
from courtstats.schemas import GAME_ROW_KEY

#: What sides and line-ups are made of.
CONTEXT_COLUMNS = [*GAME_ROW_KEY, "team_id", "opponent_team_id", "game_date", "season", "season_type", "won", "min", "pts"]


def player_impact_ratings(game_log: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Each player's effect on the game margin over 48 minutes, per regular season.

    A ridge regression explains every game's home margin by the minutes of all
    players on both sides and one home advantage per season, so a player is not
    credited for strong teammates or weak opponents.  ``penalty`` pulls the
    ratings of players with few minutes towards zero.
    """
    rows = current_rows(regular_season(game_log))
    sign = F.when(F.col("is_home"), 1.0).otherwise(-1.0)
    on_floor = (F.col("min") > 0) & (F.col("min") <= 80)
    game = Window.partitionBy("season", "game_id")
    side = F.when(on_floor, F.col("is_home"))
    used = rows.select(
        "season", "game_id", "player_id", "team_id", "min", sign.alias("sign"), on_floor.alias("on_floor"),
        F.coalesce(F.sum(sign * F.col("pts")).over(game), F.lit(0.0)).alias("margin"),
        (F.min(side).over(game) != F.max(side).over(game)).alias("both_sides"),
    ).where("on_floor and both_sides and game_id is not null").drop("on_floor", "both_sides").checkpoint()
    players = used.groupBy("season", "player_id").agg(
        F.count(F.lit(1)).alias("games"), F.sum("min").alias("minutes"), F.mode("team_id", True).alias("team_id")
    ).checkpoint()
    cells = used.groupBy("season", "game_id", "player_id").agg(
        F.first("margin").alias("target"), F.sum(F.col("sign") * F.col("min") / 48).alias("weight")
    )
    names = {"season": "system", "game_id": "row", "player_id": "unknown", "team_id": "near", "games": "cells"}
    solved = sparse_ridge(cells.withColumnsRenamed(names), players.drop("minutes").withColumnsRenamed(names), penalty)
    ratings = solved.withColumnsRenamed({"system": "season", "unknown": "player_id", "value": "rating"})
    return players.join(ratings, ["season", "player_id"]).select("season", "player_id", "games", "minutes", "rating")


def team_game_context(game_log: DataFrame) -> DataFrame:
    """What is known of each side of a game before tip-off, from the team's earlier games of the season.

    Days of rest, games in the last seven days, share of games won by the team and by
    its opponent, and how many players of the team's last game are missing from this one's line-up.
    """
    current = current_rows(game_log).select(*CONTEXT_COLUMNS).checkpoint()
    own = sides(current).where(F.col("team_id").isNotNull()).select("game_id", "is_home", "team_id", "season", "game_date", "won")
    day = F.unix_date("game_date")
    earlier = Window.partitionBy("team_id", "season").orderBy(day)
    before = earlier.rangeBetween(Window.unboundedPreceding, -1)
    form = own.select(
        "*",
        F.max(F.struct("game_date", "game_id", "is_home")).over(before).alias("last"),
        F.count(F.lit(1)).over(earlier.rangeBetween(-7, -1)).alias("games_last_7_days"),
        guarded_ratio(F.sum(F.col("won").cast("int")).over(before), F.count(F.lit(1)).over(before), 3).alias("prior_win_pct"),
    )
    other = form.select("game_id", (~F.col("is_home")).alias("is_home"), F.col("prior_win_pct").alias("opponent_prior_win_pct"))
    return form.join(other, ["game_id", "is_home"], "left").join(_absent(current, form), ["game_id", "is_home"], "left").select(
        "game_id", "is_home", "team_id", "game_date",
        F.date_diff("game_date", "last.game_date").alias("rest_days"),
        "games_last_7_days", "prior_win_pct",
        F.when(F.col("last").isNotNull(), F.col("opponent_prior_win_pct")).alias("opponent_prior_win_pct"),
        F.when(F.col("last").isNotNull(), F.coalesce("absent", F.lit(0))).alias("absent_players"),
    )


def _absent(current: DataFrame, form: DataFrame) -> DataFrame:
    """Per side, how many players of the team's last game did not play in this one."""
    lineups = played(current).select("game_id", "is_home", "player_id").distinct()
    last = lineups.select(F.col("game_id").alias("last_game"), F.col("is_home").alias("last_home"), "player_id")
    expected = form.select("game_id", "is_home", F.col("last.game_id").alias("last_game"), F.col("last.is_home").alias("last_home")).join(
        last, ["last_game", "last_home"]
    )
    missing = expected.join(lineups, ["game_id", "is_home", "player_id"], "left_anti")
    return missing.groupBy("game_id", "is_home").agg(F.count(F.lit(1)).alias("absent"))


def teammate_pairs(game_log: DataFrame) -> DataFrame:
    """How a team fares with both of two teammates and with only one of them, per regular season.

    Games in which exactly one played follow from the games of each player and
    those of the pair, so only pairs that shared a line-up are ever formed.
    """
    home = F.col("is_home")
    on_floor = F.when(F.col("min").isNotNull(), F.col("player_id"))
    games = current_rows(regular_season(game_log), ["game_id"]).groupBy("game_id").agg(
        F.max("season").alias("season"),
        F.coalesce(F.sum(F.when(home, F.col("pts")).otherwise(-F.col("pts"))), F.lit(0)).alias("margin"),
        (F.min("is_home") != F.max("is_home")).alias("both_sides"),
        *[F.max(F.when(home == side, F.col("team_id"))).alias(f"team_{side}") for side in (True, False)],
        *[F.collect_list(F.when(home == side, on_floor)).alias(f"players_{side}") for side in (True, False)],
    ).where("both_sides")
    own = F.struct(F.col("team_True").alias("team_id"), F.col("margin"), F.col("players_True").alias("players"))
    other = F.struct(F.col("team_False").alias("team_id"), (-F.col("margin")).alias("margin"), F.col("players_False").alias("players"))
    lineups = games.select("season", F.inline(F.array(own, other))).where(F.col("team_id").isNotNull())
    firsts = lineups.select("*", F.explode("players").alias("player_a"))
    # A player also makes a pair with themselves: these rows count all games of the player.
    pairs = firsts.select("*", F.explode(F.filter("players", lambda p: p >= F.col("player_a"))).alias("player_b"))
    team = ["season", "team_id"]
    tally = pairs.groupBy(*team, "player_a", "player_b").agg(F.count(F.lit(1)).alias("n"), F.sum("margin").alias("sum")).checkpoint()
    single = tally.where("player_a = player_b")
    a = single.select(*team, "player_a", F.col("n").alias("n_a"), F.col("sum").alias("sum_a"))
    b = single.select(*team, "player_b", F.col("n").alias("n_b"), F.col("sum").alias("sum_b"))
    apart = F.col("n_a") + F.col("n_b") - 2 * F.col("n")
    return tally.where("player_a < player_b").join(a, [*team, "player_a"]).join(b, [*team, "player_b"]).select(
        *team, "player_a", "player_b",
        F.col("n").alias("games_together"),
        (F.col("sum") / F.col("n")).alias("avg_margin_together"),
        apart.alias("games_apart"),
        F.when(apart > 0, (F.col("sum_a") + F.col("sum_b") - 2 * F.col("sum")) / apart).alias("avg_margin_apart"),
    )
