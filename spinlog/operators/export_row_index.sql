-- Each listener's plays numbered from zero by time, ties by text.
SELECT listener_id, played_at, row_number() OVER (PARTITION BY listener_id ORDER BY played_ts, played_at) - 1 AS row_index
FROM (SELECT DISTINCT listener_id, played_at, track_id, played_ts FROM plays)
