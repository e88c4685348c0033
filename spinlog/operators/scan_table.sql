-- listener_id, played_at and track_id of every stored play.
SELECT listener_id, played_at, track_id FROM plays
