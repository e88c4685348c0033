-- Every play's UTC hour shifted by two, modulo 24.
SELECT listener_id, played_at, CAST((hour(played_ts AT TIME ZONE 'UTC') + 2) % 24 AS INTEGER) AS hour_of_day
FROM (SELECT DISTINCT listener_id, played_at, track_id, played_ts FROM plays)
