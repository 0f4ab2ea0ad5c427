-- Rank of each skill player within (position, season, week) by weekly points; ties share a rank.
WITH weekly AS (
  SELECT player_id, season, week, sum(fantasy_points) AS fantasy_points
  FROM player_stats GROUP BY player_id, season, week
)
SELECT w.player_id, w.season, w.week, p.position, w.fantasy_points,
       CAST(rank() OVER (PARTITION BY p.position, w.season, w.week ORDER BY w.fantasy_points DESC) AS INTEGER)
         AS position_rank
FROM weekly w JOIN players p ON w.player_id = p.player_id
WHERE p.position IN ('QB', 'RB', 'WR', 'TE') AND w.fantasy_points IS NOT NULL
