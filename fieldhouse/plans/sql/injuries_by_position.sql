-- Open reports per non-null player position, most first.
SELECT p.position, count(*) AS count
FROM injuries i JOIN players p ON i.player_id = p.player_id
WHERE i.return_date IS NULL AND p.position IS NOT NULL
GROUP BY p.position ORDER BY count DESC
