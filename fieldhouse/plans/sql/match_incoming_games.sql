-- Distinct natural keys of resolved feed games, flagged when games already holds the game.
WITH keys AS (
  SELECT abbreviation, min(team_id) AS team_id FROM teams WHERE abbreviation IS NOT NULL GROUP BY abbreviation
), resolved AS (
  SELECT DISTINCT h.team_id AS home_team_id, a.team_id AS away_team_id, g.game_date, g.season, g.week
  FROM unified_games g JOIN keys h ON g.home_team_id = h.abbreviation JOIN keys a ON g.away_team_id = a.abbreviation
), known AS (
  SELECT home_team_id, away_team_id, game_date, season, week, min(game_id) AS game_id
  FROM games GROUP BY home_team_id, away_team_id, game_date, season, week
)
SELECT r.home_team_id, r.away_team_id, r.game_date, r.season, r.week, k.game_id IS NOT NULL AS matched, k.game_id
FROM resolved r LEFT JOIN known k
  ON r.home_team_id = k.home_team_id AND r.away_team_id = k.away_team_id AND r.game_date = k.game_date
 AND r.season = k.season AND r.week = k.week
