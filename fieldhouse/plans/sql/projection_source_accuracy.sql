-- Per projection source: compared player-weeks, mean absolute error and bias.
WITH projected AS (
  SELECT player_id, season, week, source, avg(projected_points) AS projected_points
  FROM projections WHERE source IS NOT NULL AND projected_points IS NOT NULL
  GROUP BY player_id, season, week, source
), actual AS (
  SELECT player_id, season, week, sum(fantasy_points) AS actual_points
  FROM player_stats WHERE fantasy_points IS NOT NULL GROUP BY player_id, season, week
), pairs AS (
  SELECT p.source, p.projected_points - a.actual_points AS error
  FROM projected p JOIN actual a ON p.player_id = a.player_id AND p.season = a.season AND p.week = a.week
)
SELECT source, count(*) AS pairs, avg(abs(error)) AS mean_abs_error, avg(error) AS bias
FROM pairs GROUP BY source
