-- Summed stored points, stat rows and distinct games per (player, season, week).
SELECT player_id, season, week, sum(fantasy_points) AS fantasy_points, count(*) AS stat_rows,
       count(DISTINCT game_id) AS games
FROM player_stats GROUP BY player_id, season, week
