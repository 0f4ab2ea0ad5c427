-- Feed games whose home and away codes both name a team, with the smallest team_id per code.
WITH keys AS (
  SELECT abbreviation, min(team_id) AS team_id FROM teams WHERE abbreviation IS NOT NULL GROUP BY abbreviation
)
SELECT h.team_id AS home_team_id, a.team_id AS away_team_id, g.game_date, g.week, g.season, g.stadium,
       g.weather AS weather_conditions, g.home_score, g.away_score
FROM unified_games g JOIN keys h ON g.home_team_id = h.abbreviation JOIN keys a ON g.away_team_id = a.abbreviation
