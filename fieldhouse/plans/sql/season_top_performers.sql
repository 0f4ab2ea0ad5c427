-- Ten best (player name, position, team label) groups over all of season 2025 by summed stored points, with sorted stat labels.
WITH names AS (
  SELECT abbreviation, arg_min(team_name, team_id) AS team_name
  FROM teams WHERE abbreviation IS NOT NULL GROUP BY abbreviation
), rows AS (
  SELECT p.name AS player_name, p.position, coalesce(n.team_name, p.team) AS team, s.fantasy_points,
         s.stat_type || ': ' || regexp_replace(CAST(s.value AS VARCHAR), '\.0$', '') AS label
  FROM player_stats s JOIN players p ON s.player_id = p.player_id
  LEFT JOIN names n ON p.team = n.abbreviation
  WHERE s.season = 2025
)
SELECT player_name, position, team, sum(fantasy_points) AS fantasy_points,
       string_agg(label, ', ' ORDER BY label) AS key_stats
FROM rows GROUP BY player_name, position, team
ORDER BY fantasy_points DESC NULLS FIRST, player_name NULLS LAST, position NULLS LAST, team NULLS LAST
LIMIT 10
