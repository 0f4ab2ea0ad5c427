-- Rows that repeat an earlier row's key once references to merged rows point to the kept ones, with the row kept.
WITH p AS (
  SELECT player_id AS id, min(player_id) OVER (PARTITION BY source, source_id) AS kept
  FROM players WHERE source <> '' AND source_id <> ''
), t AS (
  SELECT team_id AS id, min(team_id) OVER (PARTITION BY abbreviation) AS kept FROM teams WHERE abbreviation <> ''
), pointed_games AS (
  SELECT g.game_id, g.game_date, g.season, g.week, coalesce(h.kept, g.home_team_id) AS home, coalesce(a.kept, g.away_team_id) AS away
  FROM games g LEFT JOIN t h ON h.id = g.home_team_id LEFT JOIN t a ON a.id = g.away_team_id
), g AS (
  SELECT game_id AS id, min(game_id) OVER (PARTITION BY home, away, game_date, season, week) AS kept FROM pointed_games
  WHERE home IS NOT NULL AND away IS NOT NULL AND game_date IS NOT NULL AND season IS NOT NULL AND week IS NOT NULL
), pointed_stats AS (
  SELECT s.stat_id, s.stat_type, coalesce(p.kept, s.player_id) AS player, coalesce(g.kept, s.game_id) AS game
  FROM player_stats s LEFT JOIN p ON p.id = s.player_id LEFT JOIN g ON g.id = s.game_id
), s AS (
  SELECT stat_id AS id, min(stat_id) OVER (PARTITION BY player, game, stat_type) AS kept FROM pointed_stats
  WHERE player IS NOT NULL AND game IS NOT NULL AND stat_type <> ''
), r AS (
  SELECT projection_id AS id,
         min(projection_id) OVER (PARTITION BY coalesce(p.kept, j.player_id), season, week, source, stat_category) AS kept
  FROM projections j LEFT JOIN p ON p.id = j.player_id
  WHERE j.player_id IS NOT NULL AND season IS NOT NULL AND week IS NOT NULL AND source <> '' AND stat_category <> ''
), i AS (
  SELECT injury_id AS id, min(injury_id) OVER (PARTITION BY coalesce(p.kept, n.player_id), report_date) AS kept
  FROM injuries n LEFT JOIN p ON p.id = n.player_id WHERE n.player_id IS NOT NULL AND report_date IS NOT NULL
)
SELECT table_name, id AS dropped_id, kept AS kept_id FROM (
  SELECT 'players' AS table_name, * FROM p UNION ALL SELECT 'teams', * FROM t UNION ALL SELECT 'games', * FROM g
  UNION ALL SELECT 'player_stats', * FROM s UNION ALL SELECT 'projections', * FROM r UNION ALL SELECT 'injuries', * FROM i)
WHERE id <> kept
