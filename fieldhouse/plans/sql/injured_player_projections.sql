-- Open-injury players' latest status beside their week-6 2025 consensus projection.
WITH status AS (
  SELECT player_id,
         first(game_status ORDER BY report_date DESC NULLS LAST, injury_id DESC) AS game_status,
         first(report_date ORDER BY report_date DESC NULLS LAST, injury_id DESC) AS report_date
  FROM injuries WHERE return_date IS NULL GROUP BY player_id
), means AS (
  SELECT player_id, source, avg(projected_points) AS mean
  FROM projections
  WHERE season = 2025 AND week = 6 AND source IS NOT NULL AND projected_points IS NOT NULL
  GROUP BY player_id, source
), consensus AS (
  SELECT player_id, avg(mean) AS avg_projection FROM means GROUP BY player_id
)
SELECT s.player_id, p.name, p.position, s.game_status, s.report_date, c.avg_projection
FROM status s JOIN consensus c ON s.player_id = c.player_id JOIN players p ON s.player_id = p.player_id
