-- Every distinct JSON-object game event with its type, game, time and payload.
WITH messages AS (
  SELECT DISTINCT * FROM feed_messages WHERE topic = 'game-events'
), objects AS (
  SELECT *, TRY_CAST(value AS JSON) AS j FROM messages WHERE json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
)
SELECT kafka_partition, kafka_offset, kafka_ts, j->>'$.event_type' AS event_type, j->>'$.game_id' AS game_id,
       CASE WHEN regexp_full_match(j->>'$.timestamp', '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?') THEN CAST(replace(regexp_replace(j->>'$.timestamp', 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS event_ts,
       CASE WHEN json_type(j, '$.data') IS NULL OR json_type(j, '$.data') = 'NULL' THEN NULL
            ELSE CAST(j->'$.data' AS VARCHAR) END AS data
FROM objects
