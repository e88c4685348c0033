-- Each listener's newest stored play and the smallest text at that instant.
SELECT listener_id, max(played_ts) AS mark, min(played_at) FILTER (WHERE played_ts = mx) AS mark_text
FROM (SELECT *, max(played_ts) OVER (PARTITION BY listener_id) AS mx FROM plays)
GROUP BY listener_id
