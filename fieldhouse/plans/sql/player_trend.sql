-- Player 7's summed stored points and sorted stat labels per week of season 2025.
SELECT week, sum(fantasy_points) AS fantasy_points,
       string_agg(stat_type || ': ' || regexp_replace(CAST(value AS VARCHAR), '\.0$', ''), ', '
                  ORDER BY stat_type || ': ' || regexp_replace(CAST(value AS VARCHAR), '\.0$', '')) AS stats
FROM player_stats WHERE player_id = 7 AND season = 2025
GROUP BY week ORDER BY week NULLS LAST
