-- Gaps of two collection intervals or more between the message times of a feed; the last one may still be open.
WITH messages AS (
  SELECT TRY_CAST(value AS JSON) AS j FROM feed_messages
  WHERE topic IN ('player-stats', 'player-injuries', 'fantasy-transactions') AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
), feeds AS (
  SELECT DISTINCT j->>'$.source' AS source, j->>'$.type' AS type,
         CAST(replace(regexp_replace(j->>'$.timestamp', 'Z$', ''), 'T', ' ') AS TIMESTAMP) AT TIME ZONE 'UTC' AS collected
  FROM messages WHERE regexp_full_match(j->>'$.timestamp', '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?')
), timed AS (
  SELECT *, CASE WHEN source = 'sleeper' AND type = 'injuries' THEN 3600000000 ELSE 86400000000 END AS wait,
         lead(collected) OVER (PARTITION BY source, type ORDER BY collected) AS following
  FROM feeds
  WHERE (source, type) IN (('sleeper', 'injuries'), ('espn', 'players'), ('nfl', 'player_stats'), ('sleeper', 'players'),
    ('sleeper', 'league'), ('pfr', 'passing'), ('pfr', 'rushing'), ('pfr', 'receiving'), ('pfr', 'gamelog'))
), gaps AS (
  SELECT *, epoch_us(coalesce(following, (SELECT max(kafka_ts) FROM feed_messages))) - epoch_us(collected) AS gap FROM timed
)
SELECT source, type, collected AS silent_from, following AS silent_until, CAST(gap // wait - 1 AS BIGINT) AS missed
FROM gaps WHERE gap >= 2 * wait
