-- UTC hour and weekday (Sunday 0) of every play.
SELECT listener_id, played_at, CAST(hour(played_ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
  CAST(dayofweek(played_ts AT TIME ZONE 'UTC') AS INTEGER) AS weekday
FROM (SELECT DISTINCT listener_id, played_at, track_id, played_ts FROM plays)
