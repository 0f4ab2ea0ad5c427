-- Half-PPR fantasy points of every stat line; null stats count 0, unscored positions give null.
SELECT player_id, game_id, season, week, position,
  CASE position
    WHEN 'QB' THEN coalesce(passing_yards, 0) * 0.04::DOUBLE + coalesce(passing_tds, 0) * 4.0::DOUBLE
                   + coalesce(interceptions, 0) * -2.0::DOUBLE + coalesce(rushing_yards, 0) * 0.1::DOUBLE
    WHEN 'RB' THEN coalesce(rushing_yards, 0) * 0.1::DOUBLE + coalesce(rushing_tds, 0) * 6.0::DOUBLE
                   + coalesce(receptions, 0) * 0.5::DOUBLE + coalesce(receiving_yards, 0) * 0.1::DOUBLE
    WHEN 'WR' THEN coalesce(receptions, 0) * 0.5::DOUBLE + coalesce(receiving_yards, 0) * 0.1::DOUBLE
                   + coalesce(receiving_tds, 0) * 6.0::DOUBLE
    WHEN 'TE' THEN coalesce(receptions, 0) * 0.5::DOUBLE + coalesce(receiving_yards, 0) * 0.1::DOUBLE
                   + coalesce(receiving_tds, 0) * 6.0::DOUBLE
  END AS fantasy_points
FROM stat_lines
