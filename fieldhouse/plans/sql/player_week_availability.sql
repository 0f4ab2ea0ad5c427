-- Consensus projection of each player-week beside the last injury status reported before kickoff.
WITH means AS (
  SELECT player_id, season, week, source, avg(projected_points) AS mean
  FROM projections WHERE source IS NOT NULL AND projected_points IS NOT NULL GROUP BY ALL
), consensus AS (
  SELECT player_id, season, week, avg(mean) AS projected_points FROM means GROUP BY ALL
), dated AS (
  SELECT c.*, p.name, p.position, coalesce(
    (SELECT min(g.game_date) FROM games g JOIN teams t ON t.team_id IN (g.home_team_id, g.away_team_id)
     WHERE g.season = c.season AND g.week = c.week AND t.abbreviation = p.team),
    (SELECT min(g.game_date) FROM games g WHERE g.season = c.season AND g.week = c.week)) AS kickoff_date
  FROM consensus c LEFT JOIN players p ON p.player_id = c.player_id
), ranked AS (
  SELECT d.*, i.game_status, i.report_date,
         row_number() OVER (PARTITION BY d.player_id, d.season, d.week
                            ORDER BY i.report_date DESC NULLS LAST, i.injury_id DESC NULLS LAST) AS place
  FROM dated d LEFT JOIN injuries i ON i.player_id = d.player_id AND i.report_date < d.kickoff_date
    AND (i.return_date IS NULL OR i.return_date > d.kickoff_date)
)
SELECT player_id, season, week, name, position, kickoff_date, game_status, report_date, projected_points
FROM ranked WHERE place = 1
