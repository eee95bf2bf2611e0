"""Laws for jobs whose exact output is a design choice: profile clusters and watermarked windows."""

from __future__ import annotations

import math

import numpy as np

from roadflow.operators.estimates import FREE_FLOW, all_speeds
from roadflow.plans import archive_jobs
from roadflow.sources.tables import Tables
from roadflow.sources.versioned import VersionedTable


def test_profile_clusters_assign_each_sensor_to_its_nearest_centre(spark, small_dir):
    rows = archive_jobs.sensor_profile_clusters(spark, small_dir, k=3).collect()
    keys = [(r.sensorId, r.lat, r.lon) for r in rows]
    assert len(keys) == len(set(keys)) > 0
    assert all(len(r.profile) == 12 and 0 <= r.cluster < 3 for r in rows)
    centres = {}
    for r in rows:
        centres.setdefault(r.cluster, []).append(r.profile)
    mean = {c: [sum(v) / len(ps) for v in zip(*ps)] for c, ps in centres.items()}

    def dist(p, c):
        return math.dist(p, c)

    for r in rows:
        own = dist(r.profile, mean[r.cluster])
        assert all(own <= dist(r.profile, m) + 1e-6 for m in mean.values()) or len(mean) == 1


def test_estimates_of_hidden_minutes_beat_interpolation_in_time(spark, mid_dir, tmp_path):
    estimates = {(r.sensorId, r.lat, r.lon, r.window_start): r.speed for r in archive_jobs.fill_missing_speeds(
        spark, mid_dir, table_dir=str(tmp_path / "speeds")).collect()}
    table = VersionedTable(spark, str(tmp_path / "speeds")).read().collect()
    sensors = {(r.sensorId, r.lat, r.lon) for r in table}
    assert len(table) == 60 * len(sensors) and all(math.isfinite(r.speed) and r.speed >= 0 for r in table)
    known = {(r.sensorId, r.lat, r.lon, r.window_start): r.avg_speed for r in archive_jobs.minute_speeds(spark, mid_dir).collect()}

    def hidden(key):
        return key[3].minute // 10 == key[0] % 6

    keys = {(r.sensorId, r.lat, r.lon, r.window_start) for r in table}
    assert set(estimates) == {k for k in keys if hidden(k) or k not in known}
    assert all(r.estimated == ((r.sensorId, r.lat, r.lon, r.window_start) not in known) for r in table)
    ours, lines = [], []
    for sensor in sensors:
        of = sorted((k[3].minute, known[k]) for k in keys & set(known) if k[:3] == sensor and not hidden(k))
        for k in keys & set(known):
            if k[:3] == sensor and hidden(k) and of:
                ours.append(abs(estimates[k] - known[k]))
                lines.append(abs(np.interp(k[3].minute, *zip(*of)) - known[k]))
    assert len(ours) > 1000 and np.mean(ours) < 0.8 * np.mean(lines)


def test_every_sensor_has_a_speed_when_none_is_heard(spark, small_dir):
    t = Tables(spark, small_dir)
    rows = all_speeds(t.feed_messages.where("false"), t.highway_config, "2026-03-02 14:00:00", 3).collect()
    assert rows and all(r.estimated and r.speed == FREE_FLOW for r in rows)
