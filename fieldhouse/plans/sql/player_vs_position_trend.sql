-- Player 7's weekly points in 2025 beside the weekly per-row average of the player's position.
WITH trend AS (
  SELECT week, sum(fantasy_points) AS player_points
  FROM player_stats WHERE player_id = 7 AND season = 2025 GROUP BY week
), average AS (
  SELECT s.week, avg(s.fantasy_points) AS position_avg
  FROM player_stats s JOIN players p ON s.player_id = p.player_id
  WHERE s.season = 2025 AND p.position = (SELECT position FROM players WHERE player_id = 7)
  GROUP BY s.week
)
SELECT coalesce(t.week, a.week) AS week, t.player_points, a.position_avg
FROM trend t FULL OUTER JOIN average a ON t.week IS NOT DISTINCT FROM a.week
WHERE EXISTS (SELECT 1 FROM trend)
ORDER BY week NULLS LAST
