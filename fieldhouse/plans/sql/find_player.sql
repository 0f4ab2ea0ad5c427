-- The player resolved from the first directory label: smallest player_id with that exact name.
WITH first_label AS (
  SELECT name || ' (' || coalesce(position, 'None') || ' - ' || coalesce(team, 'None') || ')' AS label
  FROM players ORDER BY name, player_id LIMIT 1
)
SELECT player_id, name, position, team FROM players
WHERE name = (SELECT split_part(label, ' (', 1) FROM first_label)
ORDER BY player_id LIMIT 1
