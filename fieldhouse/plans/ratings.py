"""Team ratings: scoring margins adjusted for the strength of the opponents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATINGS = "season int, team_id long, games long, avg_margin double, rating double"


def team_ratings(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Per season and team: games, mean scoring margin, and a rating in points.

    A rating is the mean margin plus the mean rating of the opponents met; ratings add up to 0 within each group of teams
    that games link. Records of one team, told by their abbreviation, count as one. A game stored several times, even with
    home and away swapped, counts once, by its newest record. Games without a season, a team or a score are left out.

    Spark reduces the games to one row per pair of opponents; only these rows of a season meet in one task.
    """
    coded = teams.where(F.col("team_id").isNotNull() & F.col("abbreviation").isNotNull()).select("team_id", "abbreviation")
    named = (coded.join(coded.groupBy("abbreviation").agg(F.min("team_id").alias("team")), "abbreviation")
             .groupBy("team_id").agg(F.min("team").alias("team")))
    side = lambda name: named.select(F.col("team_id").alias(f"{name}_team_id"), F.col("team").alias(name))
    played = (games.dropna(subset=["season", "home_team_id", "away_team_id", "home_score", "away_score"])
              .join(side("home"), "home_team_id", "left").join(side("away"), "away_team_id", "left")
              .withColumns({"home": F.coalesce("home", "home_team_id"), "away": F.coalesce("away", "away_team_id")})
              .where("home <> away")
              .select("season", "week", "game_date", "game_id", F.least("home", "away").alias("low"), F.greatest("home", "away").alias("high"),
                      (F.when(F.col("home") < F.col("away"), 1).otherwise(-1) * (F.col("home_score") - F.col("away_score"))).alias("margin")))
    pairs = (played.groupBy("season", "week", "game_date", "low", "high").agg(F.max(F.struct("game_id", "margin")).alias("newest"))
             .groupBy("season", "low", "high").agg(F.count("*").alias("games"), F.sum("newest.margin").alias("margin")))
    return pairs.groupBy("season").applyInPandas(rate_season, RATINGS)


def rate_season(pairs: pd.DataFrame) -> pd.DataFrame:
    """Solve a season's ratings from its pairs of opponents (``low``, ``high``, ``games``, ``margin`` of ``low``).

    The ratings are a solution of "games times rating, less the opponents' ratings, is the total margin". Conjugate
    gradients that start at 0 reach the one that adds up to 0 in every linked group, in memory that grows with the pairs.
    """
    ids, ends = np.unique(pairs[["low", "high"]].to_numpy(), return_inverse=True)
    low, high = ends.reshape(-1, 2).T
    met, margin = pairs["games"].to_numpy(float), pairs["margin"].to_numpy(float)
    total = lambda of_low, of_high: np.bincount(low, of_low, len(ids)) + np.bincount(high, of_high, len(ids))
    games, margins = total(met, met), total(margin, -margin)
    rating, rest = np.zeros(len(ids)), margins.copy()
    step, size = rest.copy(), rest @ rest
    enough = 1e-20 * size
    for _ in range(10 * len(ids)):
        if size <= enough:
            break
        apart = met * (step[low] - step[high])
        moved = total(apart, -apart)
        length = size / (step @ moved)
        rating, rest = rating + length * step, rest - length * moved
        last, size = size, rest @ rest
        step = rest + size / last * step
    return pd.DataFrame({"season": pairs["season"].iloc[0], "team_id": ids, "games": games.astype(np.int64),
                         "avg_margin": margins / games, "rating": rating})
