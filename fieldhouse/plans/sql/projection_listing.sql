-- Projection rows of season 2025 week 6 (the week after 5) with player, team label and source, best points first.
WITH names AS (
  SELECT abbreviation, arg_min(team_name, team_id) AS team_name
  FROM teams WHERE abbreviation IS NOT NULL GROUP BY abbreviation
)
SELECT p.name AS player_name, p.position, coalesce(n.team_name, p.team) AS team, r.source,
       r.projected_points, r.stat_category, r.projected_value
FROM projections r JOIN players p ON r.player_id = p.player_id
LEFT JOIN names n ON p.team = n.abbreviation
WHERE r.season = 2025 AND r.week = 6
ORDER BY r.projected_points DESC NULLS FIRST, player_name NULLS LAST
