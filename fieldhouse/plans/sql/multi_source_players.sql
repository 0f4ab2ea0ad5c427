-- (name, position) groups reported by more than one provider, with the sorted source of every record.
WITH objects AS (
  SELECT bucket, TRY_CAST(body AS JSON) AS j FROM raw_zone_lines
  WHERE json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
), sleeper AS (
  SELECT e.value AS r FROM objects o, json_each(o.j) e WHERE o.bucket = 'raw-sleeper-data' AND e.type = 'OBJECT'
), unified AS (
  SELECT j->>'$.id' AS source_id, j->>'$.fullName' AS name, j->>'$.position' AS position,
         j->>'$.proTeamId' AS team_id, 'espn' AS source FROM objects WHERE bucket = 'raw-espn-data'
  UNION ALL
  SELECT j->>'$.id', j->>'$.name', j->>'$.position', j->>'$.teamId', 'nfl' FROM objects WHERE bucket = 'raw-nfl-data'
  UNION ALL
  SELECT r->>'$.player_id', r->>'$.full_name', r->>'$.position', r->>'$.team', 'sleeper' FROM sleeper
)
SELECT name, position, count(DISTINCT source) AS source_count, list(source ORDER BY source) AS sources
FROM unified GROUP BY name, position HAVING count(DISTINCT source) > 1
