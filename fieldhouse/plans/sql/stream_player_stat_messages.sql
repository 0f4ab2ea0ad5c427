-- Every distinct stats-topic message of a known kind with non-empty data, routed and summarised.
WITH messages AS (
  SELECT DISTINCT * FROM feed_messages WHERE topic IN ('player-stats')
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
), routed AS (
  SELECT *, CASE WHEN source = 'espn' AND type = 'players' THEN 'espn_players' WHEN source = 'nfl' AND type = 'player_stats' THEN 'nfl_stats' WHEN source = 'sleeper' AND type = 'players' THEN 'sleeper_players' WHEN source = 'pfr' AND type IN ('passing', 'rushing', 'receiving', 'gamelog') THEN 'pfr_stats' END AS route, CASE json_type(data) WHEN 'ARRAY' THEN json_array_length(data) WHEN 'OBJECT' THEN len(json_keys(data)) ELSE 0 END AS record_count FROM decoded
)
SELECT kafka_partition, kafka_offset, source, type, message_ts, route, CAST(record_count AS INTEGER) AS record_count,
       CASE WHEN route = 'espn_players' AND json_type(data) = 'ARRAY' THEN CAST(data->'$[0]' AS VARCHAR) END
         AS first_player,
       CASE WHEN route = 'nfl_stats' THEN CASE WHEN json_type(data, '$.season') IN ('UBIGINT', 'BIGINT') THEN CAST(data->>'$.season' AS INTEGER) END END AS nfl_season,
       CASE WHEN route = 'nfl_stats' THEN CASE WHEN json_type(data, '$.week') IN ('UBIGINT', 'BIGINT') THEN CAST(data->>'$.week' AS INTEGER) END END AS nfl_week
FROM routed WHERE route IS NOT NULL AND record_count > 0
