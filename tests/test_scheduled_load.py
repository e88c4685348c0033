"""A load of the pages since the last one."""

import os

from spinlog import jobs


def test_the_second_load_appends_only_later_plays(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = jobs.ingest_new_pages(spark, folder).collect()
    assert {r.load for r in rows} == {1, 2}
    keys = [(r.listener_id, r.played_ts) for r in rows]
    assert len(keys) == len(set(keys))
    newest = {}
    for r in rows:
        if r.load == 1:
            newest[r.listener_id] = max(r.played_ts, newest.get(r.listener_id, r.played_ts))
    assert all(r.load == 1 or r.played_ts > newest.get(r.listener_id, r.played_ts.min) for r in rows)
