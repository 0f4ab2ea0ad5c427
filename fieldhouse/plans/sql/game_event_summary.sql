-- Per game of the game-events topic: total events, events by type, first and last event time.
WITH messages AS (
  SELECT DISTINCT * FROM feed_messages WHERE topic = 'game-events'
), objects AS (
  SELECT *, TRY_CAST(value AS JSON) AS j FROM messages WHERE json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
), events AS (
  SELECT j->>'$.game_id' AS game_id, j->>'$.event_type' AS event_type, CASE WHEN regexp_full_match(j->>'$.timestamp', '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?') THEN CAST(replace(regexp_replace(j->>'$.timestamp', 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS event_ts FROM objects
), per_type AS (
  SELECT game_id, coalesce(event_type, 'unknown') AS event_type, count(*) AS n FROM events GROUP BY 1, 2
)
SELECT c.game_id, c.events, c.events_by_type, s.first_event_ts, s.last_event_ts
FROM (SELECT game_id, sum(n) AS events, map_from_entries(list((event_type, n) ORDER BY event_type)) AS events_by_type
      FROM per_type GROUP BY game_id) c
JOIN (SELECT game_id, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts FROM events GROUP BY game_id) s
  ON c.game_id IS NOT DISTINCT FROM s.game_id
