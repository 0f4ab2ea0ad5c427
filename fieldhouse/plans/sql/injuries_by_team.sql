-- The ten team labels with the most open reports.
WITH names AS (
  SELECT abbreviation, arg_min(team_name, team_id) AS team_name
  FROM teams WHERE abbreviation IS NOT NULL GROUP BY abbreviation
)
SELECT coalesce(n.team_name, p.team) AS team, count(*) AS count
FROM injuries i JOIN players p ON i.player_id = p.player_id
LEFT JOIN names n ON p.team = n.abbreviation
WHERE i.return_date IS NULL AND coalesce(n.team_name, p.team) IS NOT NULL
GROUP BY 1 ORDER BY count DESC, team LIMIT 10
