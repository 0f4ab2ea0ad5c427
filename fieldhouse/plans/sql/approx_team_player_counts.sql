-- Per team label: mean stored points per skill-position stat row in 2025; distinct players (the estimate must match exactly at this size).
WITH names AS (
  SELECT abbreviation, arg_min(team_name, team_id) AS team_name
  FROM teams WHERE abbreviation IS NOT NULL GROUP BY abbreviation
)
SELECT coalesce(n.team_name, p.team) AS team, avg(s.fantasy_points) AS avg_fantasy_points,
       count(DISTINCT s.player_id) AS player_count
FROM player_stats s JOIN players p ON s.player_id = p.player_id
LEFT JOIN names n ON p.team = n.abbreviation
WHERE s.season = 2025 AND p.position IN ('QB', 'RB', 'WR', 'TE')
GROUP BY 1 ORDER BY avg_fantasy_points DESC NULLS FIRST
