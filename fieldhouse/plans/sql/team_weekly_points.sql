-- Per team label, season and week: summed stored points of its skill players, players with points, players.
WITH names AS (
  SELECT abbreviation, arg_min(team_name, team_id) AS team_name
  FROM teams WHERE abbreviation IS NOT NULL GROUP BY abbreviation
), weekly AS (
  SELECT player_id, season, week, sum(fantasy_points) AS points, count(fantasy_points) AS n
  FROM player_stats GROUP BY player_id, season, week
)
SELECT coalesce(n.team_name, p.team) AS team, w.season, w.week, sum(w.points) AS fantasy_points,
       count(*) FILTER (WHERE w.n > 0) AS scoring_players, count(*) AS players
FROM weekly w JOIN players p ON w.player_id = p.player_id
LEFT JOIN names n ON p.team = n.abbreviation
WHERE p.position IN ('QB', 'RB', 'WR', 'TE')
GROUP BY 1, 2, 3
