-- Per report date: injury entries of known players and the distinct players (exact here).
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
), entries AS (
  SELECT d.topic, d.kafka_partition, d.kafka_offset, d.message_ts, CAST(d.message_ts AS DATE) AS report_date,
         e.key AS source_id,
         CASE WHEN json_type(e.value, '$.injury_type') IS NULL THEN 'Unknown' WHEN json_type(e.value, '$.injury_type') = 'NULL' THEN NULL ELSE e.value->>'$.injury_type' END AS injury_type, CASE WHEN json_type(e.value, '$.body_part') IS NULL THEN 'Unknown' WHEN json_type(e.value, '$.body_part') = 'NULL' THEN NULL ELSE e.value->>'$.body_part' END AS body_part,
         CASE WHEN json_type(e.value, '$.practice_status') IS NULL THEN NULL WHEN json_type(e.value, '$.practice_status') = 'NULL' THEN NULL ELSE e.value->>'$.practice_status' END AS practice_status, CASE WHEN json_type(e.value, '$.status') IS NULL THEN 'Unknown' WHEN json_type(e.value, '$.status') = 'NULL' THEN NULL ELSE e.value->>'$.status' END AS game_status,
         CASE WHEN json_type(e.value, '$.notes') IS NULL THEN NULL WHEN json_type(e.value, '$.notes') = 'NULL' THEN NULL ELSE e.value->>'$.notes' END AS notes
  FROM decoded d, json_each(d.data) e
  WHERE d.source = 'sleeper' AND d.type = 'injuries' AND json_type(d.data) = 'OBJECT'
    AND e.type = 'OBJECT' AND len(json_keys(e.value)) > 0
), sleeper_keys AS (
  SELECT source_id, min(player_id) AS player_id FROM players
  WHERE source = 'sleeper' AND source_id IS NOT NULL GROUP BY source_id
), resolved AS (
  SELECT en.*, k.player_id FROM entries en LEFT JOIN sleeper_keys k ON en.source_id = k.source_id
)
SELECT report_date, count(*) AS reports, count(DISTINCT player_id) AS players
FROM resolved WHERE player_id IS NOT NULL GROUP BY report_date
