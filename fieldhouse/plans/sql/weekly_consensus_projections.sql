-- Per (player, season, week): mean projection of each known source and the mean over all sources present.
WITH means AS (
  SELECT player_id, season, week, source, avg(projected_points) AS mean
  FROM projections WHERE source IS NOT NULL AND projected_points IS NOT NULL
  GROUP BY player_id, season, week, source
)
SELECT player_id, season, week,
       max(mean) FILTER (WHERE source = 'espn') AS espn,
       max(mean) FILTER (WHERE source = 'sleeper') AS sleeper,
       max(mean) FILTER (WHERE source = 'yahoo') AS yahoo,
       avg(mean) AS avg_projection, count(*) AS sources
FROM means GROUP BY player_id, season, week
