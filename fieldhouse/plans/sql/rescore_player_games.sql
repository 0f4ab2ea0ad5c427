-- Per player-game: stored points of the newest row per stat type beside Half-PPR points recomputed from values.
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, game_id, stat_type ORDER BY stat_id DESC) AS rn
    FROM player_stats) WHERE rn = 1
), games AS (
  SELECT player_id, game_id, arg_max_null(season, stat_id) AS season, arg_max_null(week, stat_id) AS week,
         sum(fantasy_points) AS stored_points,
         max(value) FILTER (WHERE stat_type = 'passing_yards') AS passing_yards,
         max(value) FILTER (WHERE stat_type = 'passing_tds') AS passing_tds,
         max(value) FILTER (WHERE stat_type = 'interceptions') AS interceptions,
         max(value) FILTER (WHERE stat_type = 'rushing_yards') AS rushing_yards,
         max(value) FILTER (WHERE stat_type = 'rushing_tds') AS rushing_tds,
         max(value) FILTER (WHERE stat_type = 'receptions') AS receptions,
         max(value) FILTER (WHERE stat_type = 'receiving_yards') AS receiving_yards,
         max(value) FILTER (WHERE stat_type = 'receiving_tds') AS receiving_tds
  FROM kept GROUP BY player_id, game_id
)
SELECT g.player_id, g.game_id, g.season, g.week, p.position, g.stored_points,
  CASE p.position
    WHEN 'QB' THEN coalesce(passing_yards, 0) * 0.04::DOUBLE + coalesce(passing_tds, 0) * 4.0::DOUBLE
                   + coalesce(interceptions, 0) * -2.0::DOUBLE + coalesce(rushing_yards, 0) * 0.1::DOUBLE
    WHEN 'RB' THEN coalesce(rushing_yards, 0) * 0.1::DOUBLE + coalesce(rushing_tds, 0) * 6.0::DOUBLE
                   + coalesce(receptions, 0) * 0.5::DOUBLE + coalesce(receiving_yards, 0) * 0.1::DOUBLE
    WHEN 'WR' THEN coalesce(receptions, 0) * 0.5::DOUBLE + coalesce(receiving_yards, 0) * 0.1::DOUBLE
                   + coalesce(receiving_tds, 0) * 6.0::DOUBLE
    WHEN 'TE' THEN coalesce(receptions, 0) * 0.5::DOUBLE + coalesce(receiving_yards, 0) * 0.1::DOUBLE
                   + coalesce(receiving_tds, 0) * 6.0::DOUBLE
  END AS rescored_points
FROM games g JOIN players p ON g.player_id = p.player_id
