-- Messages, redeliveries, malformed messages and payload records per topic and UTC day.
WITH per_message AS (
  SELECT topic, kafka_partition, kafka_offset, count(*) AS copies, any_value(value) AS value,
         any_value(kafka_ts) AS kafka_ts
  FROM feed_messages GROUP BY topic, kafka_partition, kafka_offset
), flagged AS (
  SELECT *, coalesce(json_type(TRY_CAST(value AS JSON)) = 'OBJECT', false) AS is_object FROM per_message
), sized AS (
  SELECT topic, kafka_partition, kafka_offset,
         CASE json_type(TRY_CAST(value AS JSON), '$.data') WHEN 'ARRAY' THEN json_array_length(TRY_CAST(value AS JSON), '$.data')
              WHEN 'OBJECT' THEN len(json_keys(TRY_CAST(value AS JSON), '$.data')) ELSE 0 END AS records
  FROM flagged WHERE is_object
)
SELECT f.topic, CAST(timezone('UTC', f.kafka_ts) AS DATE) AS day, count(*) AS messages, CAST(sum(f.copies - 1) AS BIGINT) AS redeliveries,
       CAST(count(*) FILTER (WHERE NOT f.is_object) AS BIGINT) AS malformed,
       CAST(coalesce(sum(s.records), 0) AS BIGINT) AS records
FROM flagged f LEFT JOIN sized s
  ON f.topic = s.topic AND f.kafka_partition = s.kafka_partition AND f.kafka_offset = s.kafka_offset
GROUP BY f.topic, CAST(timezone('UTC', f.kafka_ts) AS DATE)
