-- Week-6 2025 projections pivoted to one mean per source (espn, sleeper, yahoo) and their consensus.
WITH names AS (
  SELECT abbreviation, arg_min(team_name, team_id) AS team_name
  FROM teams WHERE abbreviation IS NOT NULL GROUP BY abbreviation
), listing AS (
  SELECT p.name AS player_name, p.position, coalesce(n.team_name, p.team) AS team, r.source, r.projected_points
  FROM projections r JOIN players p ON r.player_id = p.player_id
  LEFT JOIN names n ON p.team = n.abbreviation
  WHERE r.season = 2025 AND r.week = 6
), pivoted AS (
  SELECT player_name, position, team,
         avg(projected_points) FILTER (WHERE source = 'espn') AS espn,
         avg(projected_points) FILTER (WHERE source = 'sleeper') AS sleeper,
         avg(projected_points) FILTER (WHERE source = 'yahoo') AS yahoo
  FROM listing
  WHERE player_name IS NOT NULL AND position IS NOT NULL AND team IS NOT NULL AND projected_points IS NOT NULL
    AND source IN ('espn', 'sleeper', 'yahoo')
  GROUP BY player_name, position, team
)
SELECT *, (coalesce(espn, 0) + coalesce(sleeper, 0) + coalesce(yahoo, 0))
          / ((espn IS NOT NULL)::INT + (sleeper IS NOT NULL)::INT + (yahoo IS NOT NULL)::INT) AS avg_projection
FROM pivoted
