-- Typed envelope columns of every distinct JSON-object message of the consumed topics.
WITH messages AS (
  SELECT DISTINCT * FROM feed_messages WHERE topic IN ('player-stats', 'player-injuries', 'fantasy-transactions')
), objects AS (
  SELECT *, TRY_CAST(value AS JSON) AS j FROM messages WHERE json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
), decoded AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, j->>'$.source' AS source, j->>'$.type' AS type,
         CASE WHEN regexp_full_match(j->>'$.timestamp', '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?') THEN CAST(replace(regexp_replace(j->>'$.timestamp', 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS message_ts,
         CASE WHEN json_type(j, '$.season') IN ('UBIGINT', 'BIGINT') THEN CAST(j->>'$.season' AS INTEGER) END AS season, CASE WHEN json_type(j, '$.week') IN ('UBIGINT', 'BIGINT') THEN CAST(j->>'$.week' AS INTEGER) END AS week,
         CASE WHEN json_type(j, '$.offset') IN ('UBIGINT', 'BIGINT') THEN CAST(j->>'$.offset' AS INTEGER) END AS page_offset, CASE WHEN json_type(j, '$.limit') IN ('UBIGINT', 'BIGINT') THEN CAST(j->>'$.limit' AS INTEGER) END AS page_limit, CASE WHEN json_type(j, '$.count') IN ('UBIGINT', 'BIGINT') THEN CAST(j->>'$.count' AS INTEGER) END AS page_count,
         j->>'$.player_id' AS player_id, j->>'$.league_id' AS league_id, j->>'$.league_key' AS league_key,
         CASE WHEN json_type(j, '$.data') IS NULL OR json_type(j, '$.data') = 'NULL' THEN NULL ELSE j->'$.data' END AS data
  FROM objects
)
SELECT topic, kafka_partition, kafka_offset, kafka_ts, source, type, message_ts, season, week, page_offset, page_limit, page_count, player_id, league_id, league_key, data FROM decoded
