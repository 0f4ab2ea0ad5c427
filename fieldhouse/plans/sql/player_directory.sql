-- Every player with its picker label, by name then player_id.
SELECT player_id, name, position, team,
       name || ' (' || coalesce(position, 'None') || ' - ' || coalesce(team, 'None') || ')' AS label
FROM players ORDER BY name, player_id
