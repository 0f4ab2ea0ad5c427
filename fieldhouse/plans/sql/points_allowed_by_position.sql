-- Points that opposing skill players scored against each team, per season and position.
WITH counted AS (
  SELECT * FROM player_stats
  QUALIFY row_number() OVER (PARTITION BY player_id, game_id, stat_type ORDER BY stat_id DESC) = 1
), faced AS (
  SELECT g.season, g.game_id, p.position, s.fantasy_points,
         CASE WHEN p.team = h.abbreviation AND p.team IS DISTINCT FROM a.abbreviation THEN g.away_team_id
              WHEN p.team = a.abbreviation AND p.team IS DISTINCT FROM h.abbreviation THEN g.home_team_id END AS defence
  FROM counted s JOIN players p ON p.player_id = s.player_id JOIN games g ON g.game_id = s.game_id
  LEFT JOIN teams h ON h.team_id = g.home_team_id LEFT JOIN teams a ON a.team_id = g.away_team_id
  WHERE p.position IN ('QB', 'RB', 'WR', 'TE')
), named AS (
  SELECT f.*, coalesce((SELECT min(same.team_id) FROM teams own JOIN teams same ON same.abbreviation = own.abbreviation
                        WHERE own.team_id = f.defence), f.defence) AS team_id
  FROM faced f WHERE f.defence IS NOT NULL
)
SELECT season, team_id, position, count(DISTINCT game_id) AS games, sum(fantasy_points) AS fantasy_points,
       sum(fantasy_points) / count(DISTINCT game_id) AS points_per_game
FROM named GROUP BY season, team_id, position
