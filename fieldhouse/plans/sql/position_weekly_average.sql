-- Mean stored points per WR stat row, week by week, in season 2025.
SELECT s.week, avg(s.fantasy_points) AS avg_fantasy_points
FROM player_stats s JOIN players p ON s.player_id = p.player_id
WHERE p.position = 'WR' AND s.season = 2025
GROUP BY s.week ORDER BY s.week NULLS LAST
