-- Violations of the declared primary keys, foreign keys, required names and text lengths.
SELECT 'players' AS table_name, 'primary_key' AS check_kind, 'player_id' AS column_name, player_id AS row_key, CAST(NULL AS VARCHAR) AS bad_value FROM players GROUP BY player_id HAVING player_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'teams' AS table_name, 'primary_key' AS check_kind, 'team_id' AS column_name, team_id AS row_key, CAST(NULL AS VARCHAR) AS bad_value FROM teams GROUP BY team_id HAVING team_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'games' AS table_name, 'primary_key' AS check_kind, 'game_id' AS column_name, game_id AS row_key, CAST(NULL AS VARCHAR) AS bad_value FROM games GROUP BY game_id HAVING game_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'player_stats' AS table_name, 'primary_key' AS check_kind, 'stat_id' AS column_name, stat_id AS row_key, CAST(NULL AS VARCHAR) AS bad_value FROM player_stats GROUP BY stat_id HAVING stat_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'projections' AS table_name, 'primary_key' AS check_kind, 'projection_id' AS column_name, projection_id AS row_key, CAST(NULL AS VARCHAR) AS bad_value FROM projections GROUP BY projection_id HAVING projection_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'injuries' AS table_name, 'primary_key' AS check_kind, 'injury_id' AS column_name, injury_id AS row_key, CAST(NULL AS VARCHAR) AS bad_value FROM injuries GROUP BY injury_id HAVING injury_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'games', 'foreign_key', 'home_team_id', game_id, CAST(home_team_id AS VARCHAR) FROM games WHERE home_team_id IS NOT NULL AND home_team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL)
UNION ALL
SELECT 'games', 'foreign_key', 'away_team_id', game_id, CAST(away_team_id AS VARCHAR) FROM games WHERE away_team_id IS NOT NULL AND away_team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL)
UNION ALL
SELECT 'player_stats', 'foreign_key', 'player_id', stat_id, CAST(player_id AS VARCHAR) FROM player_stats WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM players WHERE player_id IS NOT NULL)
UNION ALL
SELECT 'projections', 'foreign_key', 'player_id', projection_id, CAST(player_id AS VARCHAR) FROM projections WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM players WHERE player_id IS NOT NULL)
UNION ALL
SELECT 'injuries', 'foreign_key', 'player_id', injury_id, CAST(player_id AS VARCHAR) FROM injuries WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM players WHERE player_id IS NOT NULL)
UNION ALL
SELECT 'player_stats', 'foreign_key', 'game_id', stat_id, CAST(game_id AS VARCHAR) FROM player_stats WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM games WHERE game_id IS NOT NULL)
UNION ALL
SELECT 'players', 'not_null', 'name', player_id, CAST(NULL AS VARCHAR) FROM players WHERE name IS NULL
UNION ALL
SELECT 'teams', 'not_null', 'team_name', team_id, CAST(NULL AS VARCHAR) FROM teams WHERE team_name IS NULL
UNION ALL
SELECT 'players', 'length', 'name', player_id, name FROM players WHERE length(name) > 100
UNION ALL
SELECT 'players', 'length', 'position', player_id, position FROM players WHERE length(position) > 10
UNION ALL
SELECT 'players', 'length', 'team', player_id, team FROM players WHERE length(team) > 50
UNION ALL
SELECT 'players', 'length', 'college', player_id, college FROM players WHERE length(college) > 100
UNION ALL
SELECT 'teams', 'length', 'team_name', team_id, team_name FROM teams WHERE length(team_name) > 100
UNION ALL
SELECT 'teams', 'length', 'abbreviation', team_id, abbreviation FROM teams WHERE length(abbreviation) > 10
UNION ALL
SELECT 'teams', 'length', 'conference', team_id, conference FROM teams WHERE length(conference) > 10
UNION ALL
SELECT 'teams', 'length', 'division', team_id, division FROM teams WHERE length(division) > 20
UNION ALL
SELECT 'teams', 'length', 'head_coach', team_id, head_coach FROM teams WHERE length(head_coach) > 100
UNION ALL
SELECT 'teams', 'length', 'offensive_coordinator', team_id, offensive_coordinator FROM teams WHERE length(offensive_coordinator) > 100
UNION ALL
SELECT 'teams', 'length', 'defensive_coordinator', team_id, defensive_coordinator FROM teams WHERE length(defensive_coordinator) > 100
UNION ALL
SELECT 'games', 'length', 'stadium', game_id, stadium FROM games WHERE length(stadium) > 100
UNION ALL
SELECT 'games', 'length', 'weather_conditions', game_id, weather_conditions FROM games WHERE length(weather_conditions) > 100
UNION ALL
SELECT 'player_stats', 'length', 'stat_type', stat_id, stat_type FROM player_stats WHERE length(stat_type) > 50
UNION ALL
SELECT 'player_stats', 'length', 'position_played', stat_id, position_played FROM player_stats WHERE length(position_played) > 10
UNION ALL
SELECT 'projections', 'length', 'source', projection_id, source FROM projections WHERE length(source) > 50
UNION ALL
SELECT 'projections', 'length', 'stat_category', projection_id, stat_category FROM projections WHERE length(stat_category) > 50
UNION ALL
SELECT 'injuries', 'length', 'injury_type', injury_id, injury_type FROM injuries WHERE length(injury_type) > 100
UNION ALL
SELECT 'injuries', 'length', 'body_part', injury_id, body_part FROM injuries WHERE length(body_part) > 50
UNION ALL
SELECT 'injuries', 'length', 'practice_status', injury_id, practice_status FROM injuries WHERE length(practice_status) > 50
UNION ALL
SELECT 'injuries', 'length', 'game_status', injury_id, game_status FROM injuries WHERE length(game_status) > 50
