-- Envelopes rebuilt from decoded messages of known kinds: core members, carried extras, topic by kind.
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
), kinds AS (
  SELECT o.*, d.source, d.type, CASE WHEN ((source = 'espn' AND type = 'players') OR (source = 'nfl' AND type = 'player_stats') OR (source = 'sleeper' AND type = 'players') OR (source = 'pfr' AND type IN ('passing', 'rushing', 'receiving', 'gamelog'))) THEN 'player-stats' WHEN source = 'sleeper' AND type = 'injuries' THEN 'player-injuries' WHEN (source = 'espn' AND type IN ('league_info', 'teams')) OR (source = 'sleeper' AND type = 'league') OR (source = 'yahoo' AND type = 'league_data') THEN 'fantasy-transactions' END AS new_topic FROM objects o JOIN decoded d
    ON o.topic = d.topic AND o.kafka_partition = d.kafka_partition AND o.kafka_offset = d.kafka_offset
)
SELECT kafka_partition, kafka_offset, new_topic AS topic,
  CAST((SELECT json_group_object(k, v) FROM (
      SELECT e.key AS k, e.value AS v FROM json_each(kinds.j) e
      WHERE e.key IN ('source', 'type', 'timestamp', 'data', 'season', 'week', 'offset', 'limit', 'count',
                      'player_id', 'league_id', 'league_key')
      UNION ALL
      SELECT r.k, 'null'::JSON FROM (VALUES ('source'), ('type'), ('timestamp'), ('data')) r(k)
      WHERE json_type(kinds.j, '$.' || r.k) IS NULL)) AS VARCHAR) AS value
FROM kinds WHERE new_topic IS NOT NULL
