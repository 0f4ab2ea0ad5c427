-- Projections for weeks 10-12 of 2025 from each skill player's distinct stat lines before week 10 (Half PPR).
WITH lines AS (
  SELECT DISTINCT * FROM stat_lines WHERE season = 2025 AND week < 10
), base AS (
  SELECT l.player_id, p.position,
         avg(coalesce(l.passing_yards, 0)) AS passing_yards, avg(coalesce(l.passing_tds, 0)) AS passing_tds,
         avg(coalesce(l.interceptions, 0)) AS interceptions, avg(coalesce(l.rushing_yards, 0)) AS rushing_yards,
         avg(coalesce(l.rushing_tds, 0)) AS rushing_tds, avg(coalesce(l.receptions, 0)) AS receptions,
         avg(coalesce(l.receiving_yards, 0)) AS receiving_yards, avg(coalesce(l.receiving_tds, 0)) AS receiving_tds
  FROM lines l JOIN players p ON l.player_id = p.player_id
  WHERE p.position IN ('QB', 'RB', 'WR', 'TE')
  GROUP BY l.player_id, p.position
), scored AS (
  SELECT *, CASE position
    WHEN 'QB' THEN passing_yards * 0.04::DOUBLE + passing_tds * 4.0::DOUBLE + interceptions * -2.0::DOUBLE
                   + rushing_yards * 0.1::DOUBLE
    WHEN 'RB' THEN rushing_yards * 0.1::DOUBLE + rushing_tds * 6.0::DOUBLE + receptions * 0.5::DOUBLE
                   + receiving_yards * 0.1::DOUBLE
    ELSE receptions * 0.5::DOUBLE + receiving_yards * 0.1::DOUBLE + receiving_tds * 6.0::DOUBLE
  END AS points FROM base
), weeks AS (
  SELECT CAST(w AS INTEGER) AS week FROM range(10, 13) t(w)
), espn AS (
  SELECT player_id, week, 'passing_yards' AS stat_category, points, passing_yards AS projected_value
  FROM scored, weeks WHERE position = 'QB'
  UNION ALL SELECT player_id, week, 'passing_tds', points, passing_tds FROM scored, weeks WHERE position = 'QB'
  UNION ALL SELECT player_id, week, 'rushing_yards', points, rushing_yards FROM scored, weeks WHERE position = 'RB'
  UNION ALL SELECT player_id, week, 'receiving_yards', points, receiving_yards
            FROM scored, weeks WHERE position IN ('WR', 'TE')
)
SELECT player_id, CAST(2025 AS INTEGER) AS season, week, 'espn' AS source, stat_category,
       points AS projected_points, projected_value FROM espn
UNION ALL
SELECT player_id, CAST(2025 AS INTEGER), week, 'yahoo', 'total',
       points * (0.9::DOUBLE + 0.1::DOUBLE * ((player_id + 121) % 3)), CAST(NULL AS DOUBLE) FROM scored, weeks
UNION ALL
SELECT player_id, CAST(2025 AS INTEGER), week, 'sleeper', 'total',
       points * (0.9::DOUBLE + 0.1::DOUBLE * ((player_id + 115) % 3)), CAST(NULL AS DOUBLE) FROM scored, weeks
