-- Per injured known player: reports, report days, first and last dates, open reports, latest game status.
SELECT i.player_id, p.name, count(*) AS reports, count(DISTINCT i.report_date) AS report_days,
       min(i.report_date) AS first_report, max(i.report_date) AS last_report,
       count(*) FILTER (WHERE i.return_date IS NULL) AS open_reports,
       first(i.game_status ORDER BY i.report_date DESC NULLS LAST, i.injury_id DESC) AS latest_game_status
FROM injuries i JOIN players p ON i.player_id = p.player_id
GROUP BY i.player_id, p.name
