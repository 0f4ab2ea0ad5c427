-- Raw-zone object of each payload (year 2026, league '0'): the latest message per bucket and key wins.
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
), keyed AS (
  SELECT *, 'raw-' || source || '-data' AS bucket, CASE
    WHEN source = 'espn' AND type = 'players' AND page_offset IS NOT NULL AND page_limit IS NOT NULL
      THEN 'players/2026/batch_' || page_offset || '_' || page_limit || '.json'
    WHEN source = 'espn' AND type = 'league_info' THEN 'league/0/2026/info.json'
    WHEN source = 'espn' AND type = 'teams' THEN 'league/0/2026/teams.json'
    WHEN source = 'nfl' AND type = 'player_stats' AND season IS NOT NULL AND coalesce(week, 0) = 0
      THEN 'stats/' || season || '/full_season.json'
    WHEN source = 'nfl' AND type = 'player_stats' AND season IS NOT NULL
      THEN 'stats/' || season || '/week_' || week || '.json'
    WHEN source = 'sleeper' AND type = 'players' THEN 'players/all_players.json'
    WHEN source = 'sleeper' AND type = 'injuries' THEN 'injuries/latest.json'
    WHEN source = 'sleeper' AND type = 'league' AND league_id IS NOT NULL THEN 'leagues/' || league_id || '/info.json'
    WHEN source = 'yahoo' AND type = 'league_data' AND league_key IS NOT NULL THEN 'league/' || league_key || '/info.json'
    WHEN source = 'pfr' AND type IN ('passing', 'rushing', 'receiving') AND season IS NOT NULL
      THEN 'stats/' || season || '/' || type || '.json'
    WHEN source = 'pfr' AND type = 'gamelog' AND player_id IS NOT NULL AND season IS NOT NULL
      THEN 'players/' || player_id || '/gamelog_' || season || '.json'
  END AS object_key FROM decoded WHERE data IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bucket, object_key
                               ORDER BY message_ts DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC,
                                        topic DESC) AS rn
  FROM keyed WHERE object_key IS NOT NULL
)
SELECT bucket, object_key, CAST(data AS VARCHAR) AS payload, message_ts FROM ranked WHERE rn = 1
