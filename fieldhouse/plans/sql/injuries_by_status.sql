-- Open reports of known players per game status, in severity order.
SELECT i.game_status, count(*) AS count
FROM injuries i JOIN players p ON i.player_id = p.player_id
WHERE i.return_date IS NULL AND i.game_status IN ('Out', 'Doubtful', 'Questionable', 'Probable')
GROUP BY i.game_status
ORDER BY list_position(['Out', 'Doubtful', 'Questionable', 'Probable'], i.game_status)
