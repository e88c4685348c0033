"""Reports from stored counts, and loads of raw response files."""

import json
import os

from spinlog import jobs


def _rows(frame):
    return [tuple(r) for r in frame.collect()]


def _save(root, path, body):
    file = root / path / "body.json"
    file.parent.mkdir(parents=True)
    file.write_text(body, encoding="utf-8")


def test_both_refreshes_report_every_hour_they_know(spark, data_dir):
    rows = jobs.daily_refresh(spark, os.path.join(data_dir, "sf0.001")).collect()
    first, second = ({r.hour_of_day: r.entries for r in rows if r.run == run} for run in (1, 2))
    assert first and all(second[hour] >= n for hour, n in first.items())

