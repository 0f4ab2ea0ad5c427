-- Open injury reports with player, team label, statuses and notes, newest first.
WITH names AS (
  SELECT abbreviation, arg_min(team_name, team_id) AS team_name
  FROM teams WHERE abbreviation IS NOT NULL GROUP BY abbreviation
)
SELECT p.name AS player_name, p.position, coalesce(n.team_name, p.team) AS team, i.injury_type, i.body_part,
       i.practice_status, i.game_status, i.report_date, i.notes
FROM injuries i JOIN players p ON i.player_id = p.player_id
LEFT JOIN names n ON p.team = n.abbreviation
WHERE i.return_date IS NULL
ORDER BY i.report_date DESC NULLS FIRST, player_name NULLS LAST
