"""The rolling-speed rules on a hand-built feed: batch jobs and the live job agree with the hand result."""

from __future__ import annotations

import pytest

from roadflow.operators import speeds
from tests.feeds_fixture import T0, config, reading_messages

CONFIG = [(1, 10, 1.0, 1.0), (1, 30, 3.0, 3.0), (2, 10, 34.0, -118.0), (2, 20, 34.1, -118.1)]
BATCHES = {
    0: [(10, "OK", 101, 10), (10, "OK", 100, 20), (20, "OK", 100, 60), (30, "OK", 100, 99)],
    1: [(10, "OK", 130, 30), (20, "Failed", 130, 0)],
    # batch 2 has no messages at all
    3: [(10, "ok", 190, 99)],
    4: [(10, "OK", 220, 40)],
    5: [(10, "OK", 250, 50)],
    6: [(10, "OK", 280, 60)],
    7: [(10, "OK", 90, 70), (20, "OK", 310, 30)],
}
S10, S20 = (10, 34.0, -118.0), (20, 34.1, -118.1)


def t(sec):
    return f"1970-01-01 00:{sec // 60:02d}:{sec % 60:02d}"


# (batch, sensor) -> (speed, time), derived by hand from the rules.
EXPECTED = {
    0: {S10: (20, 100), S20: (60, 100)},
    1: {S10: (25, 130), S20: (60, 100)},
    3: {S10: (25, 130), S20: (60, 100)},
    4: {S10: (30, 220), S20: (60, 100)},
    5: {S10: (35, 250), S20: (60, 100)},
    6: {S10: (40, 280), S20: (60, 100)},
    7: {S10: (50, 90), S20: (45, 310)},
}


def expected_rows():
    return sorted((T0 + 10 * b, t(tm), s[0], s[1], s[2], float(v))
                  for b, per in EXPECTED.items() for s, (v, tm) in per.items())


def _rows(df):
    return sorted((r.batch_id, r.date_and_time, r.sensorId, r.lat, r.lon, round(r.speed, 9)) for r in df.collect())


@pytest.fixture(scope="module")
def feed(spark):
    return reading_messages(spark, BATCHES), config(spark, CONFIG)


def test_speed_snapshots_by_hand(feed):
    msgs, cfg = feed
    assert _rows(speeds.speed_snapshots(msgs, cfg)) == expected_rows()


def test_current_speeds_and_as_of(feed):
    msgs, cfg = feed
    cur = sorted(tuple(r) for r in speeds.current_speeds(msgs, cfg).collect())
    assert cur == sorted([(t(90), 10, 34.0, -118.0, 50.0), (t(310), 20, 34.1, -118.1, 45.0)])
    as_of = sorted(tuple(r) for r in speeds.speeds_as_of(msgs, cfg, T0 + 35).collect())
    assert as_of == sorted([(t(130), 10, 34.0, -118.0, 25.0), (t(100), 20, 34.1, -118.1, 60.0)])


def test_rolling_speed_only_changed_sensors(feed):
    msgs, cfg = feed
    got = sorted((r.batch_id, r.sensorId, r.speed) for r in speeds.rolling_speed(msgs, cfg).collect())
    want = sorted((T0 + 10 * b, s[0], float(v)) for b, per in EXPECTED.items() for s, (v, _) in per.items()
                  if (b, s[0]) in {(0, 10), (0, 20), (1, 10), (4, 10), (5, 10), (6, 10), (7, 10), (7, 20)})
    assert got == want
