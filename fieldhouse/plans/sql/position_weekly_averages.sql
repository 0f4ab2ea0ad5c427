-- Mean stored points per stat row and the row count for every (position, season, week).
SELECT p.position, s.season, s.week, avg(s.fantasy_points) AS avg_fantasy_points, count(*) AS stat_rows
FROM player_stats s JOIN players p ON s.player_id = p.player_id
WHERE p.position IS NOT NULL
GROUP BY p.position, s.season, s.week
