-- Injuries as of 2026-09-01 04:00 UTC, open reports closed on the first later day on which the player played.
WITH played AS (
  SELECT DISTINCT s.player_id, g.game_date FROM player_stats s JOIN games g ON g.game_id = s.game_id
), closed AS (
  SELECT i.*, CASE WHEN i.return_date IS NULL THEN
    (SELECT min(p.game_date) FROM played p WHERE p.player_id = i.player_id AND p.game_date > i.report_date) END AS back
  FROM injuries i
)
SELECT injury_id, player_id, report_date, injury_type, body_part, practice_status, game_status, notes,
       coalesce(return_date, back) AS return_date, created_at,
       CASE WHEN back IS NULL THEN updated_at ELSE TIMESTAMPTZ '2026-09-01 04:00:00+00' END AS updated_at
FROM closed
