"""Dashboard reports as DataFrame plans.

Each report takes the warehouse tables and its parameters and returns a lazy
DataFrame. Fact rows are reduced per ``player_id`` (a map-side partial
aggregate, which also absorbs hot players) before they meet the player and
team dimensions, so joins see one row per player instead of one per stat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldhouse.functions.feeds import SEVERITY, severity_rank, upcoming_week
from fieldhouse.functions.labels import label_name, player_label, sorted_join, stat_label
from fieldhouse.functions.scoring import SKILL_POSITIONS
from fieldhouse.operators.filters import ALL, for_period, for_player, for_position, open_injuries, skill_players
from fieldhouse.operators.joins import null_safe_join, player_dimension, with_team_label
from fieldhouse.operators.topk import top_k, top_k_per_group

GROUP_KEYS = ["player_name", "position", "team"]
DEFAULT_SOURCES = ["espn", "sleeper", "yahoo"]


def _ratio(total: Column, count: Column) -> Column:
    """total / count, null when count is 0."""
    return F.when(count > 0, total / count)


# --- leaderboards -----------------------------------------------------------

def top_performers(stats: DataFrame, players: DataFrame, teams: DataFrame, season: int = 2025,
                   week: int | None = 5, position: str = ALL, k: int = 10) -> DataFrame:
    """The k best (player name, position, team) groups by summed stored points, with their stat labels.

    Points are summed per player first, then per group; labels are built only
    for the k winning groups, so the label text of every other player is never
    assembled.
    """
    rows = for_period(stats, season, week).select("player_id", "stat_type", "value", "fantasy_points")
    dim = player_dimension(for_position(players, position), teams)
    per_player = rows.groupBy("player_id").agg(F.sum("fantasy_points").alias("fantasy_points"))
    groups = (per_player.join(dim, "player_id")
              .groupBy(*GROUP_KEYS).agg(F.sum("fantasy_points").alias("fantasy_points")))
    order = [F.col("fantasy_points").desc_nulls_first()] + [F.col(c).asc_nulls_last() for c in GROUP_KEYS]
    best = top_k(groups, order, k)
    winners = null_safe_join(dim, F.broadcast(best.select(*GROUP_KEYS)), GROUP_KEYS)
    labels = (rows.join(winners, "player_id")
              .groupBy(*GROUP_KEYS).agg(sorted_join(stat_label(F.col("stat_type"), F.col("value"))).alias("key_stats")))
    return (null_safe_join(best, labels, GROUP_KEYS, "left")
            .select(*GROUP_KEYS, "fantasy_points", "key_stats").orderBy(*order))


def season_top_performers(stats: DataFrame, players: DataFrame, teams: DataFrame, season: int = 2025,
                          position: str = ALL, k: int = 10) -> DataFrame:
    """``top_performers`` over every week of a season."""
    return top_performers(stats, players, teams, season, None, position, k)


# --- trends -----------------------------------------------------------------

def player_trend(stats: DataFrame, player_id: int = 7, season: int = 2025) -> DataFrame:
    """One player's summed points and stat labels per week of a season; weeks without rows are absent."""
    rows = for_player(for_period(stats, season), player_id)
    return (rows.groupBy("week")
            .agg(F.sum("fantasy_points").alias("fantasy_points"),
                 sorted_join(stat_label(F.col("stat_type"), F.col("value"))).alias("stats"))
            .orderBy(F.col("week").asc_nulls_last()))


def _weekly_partials(stats: DataFrame, keys: list[str]) -> DataFrame:
    return stats.groupBy("player_id", *keys).agg(
        F.sum("fantasy_points").alias("_sum"), F.count("fantasy_points").alias("_n"),
        F.count(F.lit(1)).alias("_rows"))


def position_weekly_average(stats: DataFrame, players: DataFrame, position: str = "WR",
                            season: int = 2025) -> DataFrame:
    """Mean stored points per stat row (not per player) of one position, week by week."""
    partial = _weekly_partials(for_period(stats, season), ["week"])
    pos = players.where(F.col("position") == F.lit(position)).select("player_id")
    return (partial.join(pos, "player_id").groupBy("week")
            .agg(_ratio(F.sum("_sum"), F.sum("_n")).alias("avg_fantasy_points"))
            .orderBy(F.col("week").asc_nulls_last()))


def position_weekly_averages(stats: DataFrame, players: DataFrame) -> DataFrame:
    """``position_weekly_average`` for every position, season and week at once, with the row count."""
    partial = _weekly_partials(stats, ["season", "week"])
    pos = players.where(F.col("position").isNotNull()).select("player_id", "position")
    return (partial.join(pos, "player_id").groupBy("position", "season", "week")
            .agg(_ratio(F.sum("_sum"), F.sum("_n")).alias("avg_fantasy_points"),
                 F.sum("_rows").alias("stat_rows")))


def player_vs_position_trend(stats: DataFrame, players: DataFrame, player_id: int = 7,
                             season: int = 2025) -> DataFrame:
    """The player's weekly points beside the weekly per-row average of the player's position.

    A full outer join on week (null-safe, so a null week is one row) keeps each
    series' own weeks. The position comes from a one-row lookup that exists only
    when the player has stat rows that season, so a player without rows gives
    an empty result, and a null position matches no peers.
    """
    season_rows = for_period(stats, season)
    trend = player_trend(stats, player_id, season).select("week", F.col("fantasy_points").alias("player_points"))
    active = for_player(season_rows, player_id).select("player_id")
    position = for_player(players, player_id).join(active, "player_id", "left_semi").select("position")
    peers = players.join(position, "position").select("player_id")
    average = (_weekly_partials(season_rows, ["week"]).join(peers, "player_id").groupBy("week")
               .agg(_ratio(F.sum("_sum"), F.sum("_n")).alias("position_avg"))
               .withColumnRenamed("week", "_avg_week"))
    joined = (trend.join(average, trend["week"].eqNullSafe(average["_avg_week"]), "full")
              .withColumn("week", F.coalesce(F.col("week"), F.col("_avg_week"))))
    return joined.select("week", "player_points", "position_avg").orderBy(F.col("week").asc_nulls_last())


# --- teams ------------------------------------------------------------------

def _skill_player_season(stats: DataFrame, players: DataFrame, teams: DataFrame, season: int) -> DataFrame:
    partial = (for_period(stats, season).groupBy("player_id")
               .agg(F.sum("fantasy_points").alias("_sum"), F.count("fantasy_points").alias("_n")))
    dim = player_dimension(skill_players(players), teams)
    return partial.join(dim, "player_id")


def team_performance(stats: DataFrame, players: DataFrame, teams: DataFrame, season: int = 2025) -> DataFrame:
    """Per team label: mean stored points per skill-position stat row and the distinct players."""
    return (_skill_player_season(stats, players, teams, season).groupBy("team")
            .agg(_ratio(F.sum("_sum"), F.sum("_n")).alias("avg_fantasy_points"),
                 F.count(F.lit(1)).alias("player_count"))
            .orderBy(F.col("avg_fantasy_points").desc_nulls_first()))


def team_position_value(stats: DataFrame, players: DataFrame, teams: DataFrame, season: int = 2025) -> DataFrame:
    """Per (team label, skill position): mean stored points per stat row and distinct players."""
    return (_skill_player_season(stats, players, teams, season).groupBy("team", "position")
            .agg(_ratio(F.sum("_sum"), F.sum("_n")).alias("avg_fantasy_points"),
                 F.count(F.lit(1)).alias("player_count"))
            .orderBy(F.col("team").asc_nulls_last(), F.col("position").asc_nulls_last()))


def approx_team_player_counts(stats: DataFrame, players: DataFrame, teams: DataFrame, season: int = 2025,
                              lg_config_k: int = 14) -> DataFrame:
    """``team_performance`` with the distinct player count estimated by an HLL sketch.

    The sketch (lgConfigK 14, about 0.8 % standard error; exact in its list
    mode for small groups) is a mergeable per-team state, so team counts over
    several seasons or partitions combine without recounting players.
    """
    return (_skill_player_season(stats, players, teams, season).groupBy("team")
            .agg(_ratio(F.sum("_sum"), F.sum("_n")).alias("avg_fantasy_points"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("player_id", lg_config_k)).alias("player_count"))
            .orderBy(F.col("avg_fantasy_points").desc_nulls_first()))


# --- player picker ----------------------------------------------------------

def player_directory(players: DataFrame) -> DataFrame:
    """Every player with the label used to pick one, by name then player_id."""
    return (players.select("player_id", "name", "position", "team",
                           player_label(F.col("name"), F.col("position"), F.col("team")).alias("label"))
            .orderBy("name", "player_id"))


def find_player(players: DataFrame, label: str) -> DataFrame:
    """The player with the smallest player_id whose name equals the label's name part exactly."""
    name = label_name(F.lit(label))
    return (players.where(F.col("name") == name).select("player_id", "name", "position", "team")
            .orderBy("player_id").limit(1))


# --- projections ------------------------------------------------------------

def next_week_projections(projections: DataFrame, players: DataFrame, teams: DataFrame, season: int = 2025,
                          week: int = 5, position: str = ALL) -> DataFrame:
    """Every projection row of the week after ``week`` with player, team and source, in no order."""
    target = upcoming_week(week)
    rows = for_period(projections, season, target).select(
        "player_id", "source", "projected_points", "stat_category", "projected_value")
    dim = player_dimension(for_position(players, position), teams)
    return (rows.join(dim, "player_id")
            .select("player_name", "position", "team", "source", "projected_points", "stat_category",
                    "projected_value"))


def projection_listing(next_week: DataFrame) -> DataFrame:
    """Next week's projection rows, best points first."""
    return next_week.orderBy(F.col("projected_points").desc_nulls_first(), F.col("player_name").asc_nulls_last())


def consensus(columns: list[str]) -> Column:
    """Unweighted mean of the non-null columns; null when all are null."""
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in columns), F.lit(0.0))
    present = sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))
    return F.when(present > 0, total / present)


def projection_comparison(next_week: DataFrame, sources: list[str] | None = None, by: list[str] | None = None) -> DataFrame:
    """One column per source with its mean projected points, plus their consensus ``avg_projection``, for each value of ``by``."""
    sources = sources or DEFAULT_SOURCES
    kept = next_week.where(F.col("player_name").isNotNull() & F.col("position").isNotNull()
                         & F.col("team").isNotNull() & F.col("projected_points").isNotNull()
                         & F.col("source").isin(*sources))
    pivoted = kept.groupBy(*(by or []), *GROUP_KEYS).pivot("source", sources).agg(F.avg("projected_points"))
    return pivoted.withColumn("avg_projection", consensus(sources))


def top_projections(comparison: DataFrame, position: str = ALL, k: int = 15) -> DataFrame:
    """The k best consensus projections overall, or the whole ranking of one position."""
    order = [F.col("avg_projection").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in GROUP_KEYS]
    return top_k(comparison, order, k) if position == ALL else comparison.orderBy(*order)


def top_projections_by_position(comparison: DataFrame, k: int = 10) -> DataFrame:
    """The k best consensus projections in each skill position."""
    order = [F.col("avg_projection").desc_nulls_last(), F.col("player_name").asc_nulls_last(),
             F.col("team").asc_nulls_last()]
    ranked = top_k_per_group(skill_players(comparison), ["position"], order, k)
    return ranked.orderBy(F.array_position(F.array(*[F.lit(p) for p in SKILL_POSITIONS]), F.col("position")),
                          *order)


# --- injuries ---------------------------------------------------------------

INJURY_COLUMNS = ["player_name", "position", "team", "injury_type", "body_part", "practice_status",
                  "game_status", "report_date", "notes"]


def injury_report(injuries: DataFrame, players: DataFrame, teams: DataFrame, position: str = ALL) -> DataFrame:
    """Open injury reports with player, team, statuses and notes, newest first."""
    dim = player_dimension(for_position(players, position), teams)
    return (open_injuries(injuries).join(dim, "player_id").select(*INJURY_COLUMNS)
            .orderBy(F.col("report_date").desc_nulls_first(), F.col("player_name").asc_nulls_last()))


def _open_counts(injuries: DataFrame, extra: list[str]) -> DataFrame:
    """Open reports counted per player (and ``extra`` columns) before meeting the player table."""
    return open_injuries(injuries).groupBy("player_id", *extra).agg(F.count(F.lit(1)).alias("_n"))


def injuries_by_status(injuries: DataFrame, players: DataFrame) -> DataFrame:
    """Open reports of known players per game status, in order of severity."""
    counts = _open_counts(injuries.where(F.col("game_status").isin(*SEVERITY)), ["game_status"])
    return (counts.join(players.select("player_id"), "player_id").groupBy("game_status")
            .agg(F.sum("_n").alias("count")).orderBy(severity_rank(F.col("game_status"))))


def injuries_by_position(injuries: DataFrame, players: DataFrame) -> DataFrame:
    """Open reports per non-null player position, most first."""
    pos = players.where(F.col("position").isNotNull()).select("player_id", "position")
    return (_open_counts(injuries, []).join(pos, "player_id").groupBy("position")
            .agg(F.sum("_n").alias("count")).orderBy(F.col("count").desc()))


def injuries_by_team(injuries: DataFrame, players: DataFrame, teams: DataFrame, k: int = 10) -> DataFrame:
    """The k team labels with the most open reports."""
    dim = player_dimension(players, teams).select("player_id", "team")
    counts = (_open_counts(injuries, []).join(dim, "player_id").where(F.col("team").isNotNull())
              .groupBy("team").agg(F.sum("_n").alias("count")))
    return top_k(counts, [F.col("count").desc(), F.col("team").asc()], k)


def team_weekly_points(stats: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Per team label, season and week: summed stored points of its skill players and how many scored.

    The weekly series behind the team views; stat rows are summed per player
    and week first, so the team roll-up joins one row per player-week.
    """
    weekly = (stats.groupBy("player_id", "season", "week")
              .agg(F.sum("fantasy_points").alias("_points"), F.count("fantasy_points").alias("_n")))
    dim = player_dimension(skill_players(players), teams).select("player_id", "team")
    return (weekly.join(dim, "player_id").groupBy("team", "season", "week")
            .agg(F.sum("_points").alias("fantasy_points"),
                 F.count(F.when(F.col("_n") > 0, True)).alias("scoring_players"),
                 F.count(F.lit(1)).alias("players")))
