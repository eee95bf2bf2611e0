"""Laws the jobs must keep, checked against brute force on the small and odd tables."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadflow.functions import geo
from roadflow.functions.timefmt import epoch_text
from roadflow.operators import corridors, models
from roadflow.plans import archive_jobs, speed_jobs
from roadflow.sources.tables import Tables
from tests import avro_oracle
from roadflow.functions import avro

SCALES = ["sf0.001", "odd"]


def _folder(scale):
    from tests.conftest import data_dir

    return data_dir(scale)


def _readings(folder):
    """Distinct decodable dev highway readings, decoded in Python."""
    m = pd.read_parquet(f"{folder}/feed_messages.parquet")
    m = m[m.topic == "metro.dev.highway.realtime"].drop_duplicates(["partition", "offset"])
    dec = [avro_oracle.decode(avro.SENSOR_READING, v) for v in m.value]
    m = m.assign(ok=[d is not None for d in dec])
    for f in ("link_id", "link_status", "date_and_time", "speed"):
        m[f] = [d[f] if d else None for d in dec]
    return m[m.ok]


@pytest.mark.parametrize("scale", SCALES)
def test_landing_counts_add_up_and_rerun_is_stable(spark, scale, tmp_path):
    folder = _folder(scale)
    out = str(tmp_path / "landed")
    first = {r.topic: r for r in archive_jobs.land_feed_archive(spark, folder, out).collect()}
    for r in first.values():
        assert r.messages == r.decoded + r.quarantined + r.skipped
        assert r.skipped in (0, r.messages)
    q = archive_jobs.quarantine_bad_messages(spark, folder, str(tmp_path / "q"))
    assert q.count() == sum(r.quarantined for r in first.values())
    from roadflow.sources.versioned import VersionedTable

    def snapshot():
        from tests.compare import rows

        return {t: rows([tuple(r) for r in VersionedTable(spark, f"{out}/{t}").read().collect()], 9)
                for t in ("highway_realtime", "bus_inventory", "quarantine")}

    first_tables = snapshot()
    archive_jobs.land_feed_archive(spark, folder, out).collect()
    assert snapshot() == first_tables
    assert VersionedTable(spark, f"{out}/highway_realtime").versions() == [1, 2]
    assert VersionedTable(spark, f"{out}/highway_realtime").read().groupBy("topic", "partition", "offset").count() \
        .where("count > 1").isEmpty()
    reasons = Counter(r.reason for r in q.collect())
    assert set(reasons) <= {"null", "empty", "malformed"}


@pytest.mark.parametrize("scale", SCALES)
def test_message_dedup_is_idempotent(spark, scale, tmp_path):
    folder = _folder(scale)
    a = archive_jobs.message_dedup(spark, folder, str(tmp_path / "clean"))
    first = sorted(tuple(r) for r in a.collect())
    b = archive_jobs.message_dedup(spark, folder, str(tmp_path / "clean"))
    assert sorted(tuple(r) for r in b.collect()) == first
    m = pd.read_parquet(f"{folder}/feed_messages.parquet")
    assert len(first) == len(m.drop_duplicates(["topic", "partition", "offset"]))


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_and_distinct_guarantees(spark, scale):
    folder = _folder(scale)
    m = pd.read_parquet(f"{folder}/feed_messages.parquet")
    m = m[m.topic == "metro.dev.highway.realtime"].drop_duplicates(["partition", "offset"])
    n = len(m)
    counts = Counter(k.decode() for k in m.key if k is not None)
    got = {r.key: r.approx_messages for r in archive_jobs.heavy_hitter_keys_approx(spark, folder).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(got[k] - counts[k]) <= 0.001 * n for k in got)
    r = _readings(folder)
    r = r.assign(minute=r.timestamp.dt.floor("min"))
    exact = r.groupby("minute").link_id.nunique()
    approx = {pd.Timestamp(x.minute).tz_localize("UTC") if pd.Timestamp(x.minute).tzinfo is None else pd.Timestamp(x.minute): x.approx_sensors
              for x in archive_jobs.distinct_sensors_approx(spark, folder).collect()}
    for minute, e in exact.items():
        assert abs(approx[pd.Timestamp(minute)] - e) <= 0.05 * e


def test_quantiles_are_within_rank_error(spark, small_dir):
    folder = small_dir
    r = _readings(folder)
    r = r[r.link_status == "OK"]
    cfg = pd.read_parquet(f"{folder}/highway_config.parquet")
    cfg = cfg[cfg.config_id == cfg.config_id.max()].dropna(subset=["lat", "lon"])
    streets = cfg[["link_id", "lat", "lon", "onstreet"]].drop_duplicates()
    j = r.merge(streets, on="link_id")
    j = j[~j.speed.astype(float).map(math.isnan)]
    got = {x.onstreet: x for x in speed_jobs_quantiles(spark, folder)}
    for street, g in j.groupby("onstreet"):
        s = sorted(g.speed.astype(float))
        n = len(s)
        row = got[street]
        assert row.readings == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in s
            assert sum(x <= v for x in s) >= (q - 0.01) * n and sum(x < v for x in s) <= (q + 0.01) * n


def speed_jobs_quantiles(spark, folder):
    return archive_jobs.speed_quantiles_approx(spark, folder).collect()


def test_json_records_round_trip(spark, small_dir, tmp_path):
    cur = {(r.sensorId, r.lat, r.lon): tuple(r) for r in speed_jobs.current_speeds(spark, small_dir).collect()}
    js = speed_jobs.records_to_json(spark, small_dir, str(tmp_path / "json")).collect()
    assert len(js) == len(cur)
    for r in js:
        assert r.json.startswith('{"date_and_time":') and list(__import__("json").loads(r.json)) == [
            "date_and_time", "sensorId", "lat", "lon", "speed"]
    back = {(r.sensorId, r.lat, r.lon): tuple(r) for r in speed_jobs.records_from_json(spark, small_dir).collect()}
    assert back == {k: v for k, v in cur.items() if not math.isnan(v[4])}


def test_speed_records_after_the_end_equal_current(spark, small_dir):
    a = sorted(tuple(r) for r in speed_jobs.speed_records(spark, small_dir, "2030-01-01 00:00:00").collect())
    b = sorted(tuple(r) for r in speed_jobs.current_speeds(spark, small_dir).collect())
    assert [x[:4] for x in a] == [x[:4] for x in b]


def test_route_table_merge_is_idempotent_and_ordered(spark, small_dir, tmp_path):
    table = str(tmp_path / "routes")
    first = sorted(tuple(r) for r in archive_jobs.route_inventory_latest(spark, small_dir, table).collect())
    again = sorted(tuple(r) for r in archive_jobs.route_inventory_latest(spark, small_dir, table).collect())
    assert first == again
    m = pd.read_parquet(f"{small_dir}/feed_messages.parquet")
    m = m[m.topic == "metro.dev.transit.bus.inventory"].sort_values(["partition", "offset"])
    latest = {}
    for v in m.value:
        d = avro_oracle.decode(avro.BUS_INVENTORY, v)
        if d:
            latest[d["route_id"]] = (d["route_id"], d["name"], d["active"])
    assert first == sorted(latest.values())


def test_inventory_upsert_rows(spark, small_dir, tmp_path):
    out = archive_jobs.inventory_upsert(spark, small_dir, str(tmp_path / "cfg"))
    rows = out.collect()
    msg = [r for r in rows if r.source == "message"]
    assert len({(r.config_id, r.link_id) for r in msg}) == len(msg)
    table_keys = {(r.config_id, r.link_id) for r in rows if r.source == "table"}
    assert not table_keys & {(r.config_id, r.link_id) for r in msg}


def test_typed_readings_strict_fails_on_bad_ids(spark, tmp_path):
    # Made-up arterial rows for this test: one id with a decimal point.
    rows = [("12", "2026-03-02 14:00:00", 30.0, 1, 0.1, "OK"), ("1.5", "2026-03-02 14:00:00", 30.0, 1, 0.1, "OK"),
            ("1.5", "2026-03-02 14:00:00", 30.0, 1, 0.1, "Failed"), (" 7", "2026-03-02 14:00:00", None, 1, 0.1, "OK")]
    df = spark.createDataFrame(rows, "link_id string, date_and_time string, speed double, volume int, "
                                     "occupancy double, link_status string").withColumn(
        "date_and_time", F.to_timestamp("date_and_time"))
    from roadflow.operators import arterial

    assert [tuple(r) for r in arterial.typed_readings(df, "lenient").collect()] == [(12, 1772460000, 30.0)]
    with pytest.raises(Exception):
        arterial.typed_readings(df, "strict").collect()


def test_bearing_direction_and_time_examples(spark):
    cases = [((0, 0), (1, 0), 0.0, 0), ((0, 0), (0, 1), 90.0, 2), ((0, 0), (-1, 0), 180.0, 1),
             ((0, 0), (0, -1), 270.0, 3), ((0, 0), (1, 1), 44.9956, 0), ((34, -118), (34, -118), 0.0, 0),
             ((0, 179), (0, -179), 90.0, 2)]
    df = spark.createDataFrame([(float(a[0]), float(a[1]), float(b[0]), float(b[1])) for a, b, _, _ in cases],
                               "lat1 double, lon1 double, lat2 double, lon2 double")
    b = geo.bearing("lat1", "lon1", "lat2", "lon2")
    got = df.select(b.alias("b"), geo.compass_code(b).alias("c")).collect()
    for (_, _, deg, code), r in zip(cases, got):
        assert abs(r.b - deg) < 1e-4 and r.c == code
    edges = spark.createDataFrame([(45.0,), (135.0,), (225.0,), (315.0,), (float("nan"),), (None,)], "b double")
    assert [r.c for r in edges.select(geo.compass_code("b").alias("c")).collect()] == [2, 1, 3, 0, -1, -1]
    t = spark.createDataFrame([(1536260132,), (0,)], "s long").select(
        epoch_text("s").alias("u"), epoch_text("s", "America/Los_Angeles").alias("l")).collect()
    assert (t[0].u, t[0].l, t[1].u) == ("2018-09-06 18:55:32", "2018-09-06 11:55:32", "1970-01-01 00:00:00")


def test_corridor_edge_cases(spark):
    # Made-up arterial inventory: two sensors at one intersection, a null coordinate and an older version.
    cfg = spark.createDataFrame([
        (2, "9", "MAIN ST", "A AV", 34.0, -118.0), (2, "10", "MAIN ST", "A AV", 34.5, -118.5),
        (2, "11", "MAIN ST", "B AV", 34.2, -118.2), (2, "12", "MAIN ST", "C AV", None, -118.1),
        (2, "13", "MAIN ST", "D AV", 34.3, -117.0), (1, "14", "MAIN ST", "E AV", 34.1, -118.1),
    ], "config_id int, link_id string, onstreet string, fromstreet string, lat double, lon double")
    req = spark.createDataFrame([(1, "MAIN ST", "A AV", "B AV"), (2, "MAIN ST", "B AV", "A AV"),
                                 (3, "main st", "A AV", "B AV"), (4, "MAIN ST", "A AV", "E AV"),
                                 (5, "MAIN ST", "A AV", None)],
                                "request_id long, onstreet string, from_street string, to_street string")
    pts = {(r.fromstreet): (r.link_id, r.lat) for r in corridors.first_sensor_at_intersection(cfg).collect()}
    assert pts["A AV"] == ("10", 34.5) and "C AV" not in pts and "E AV" not in pts
    ends = {r.request_id: r for r in corridors.corridor_ends(req, cfg).collect()}
    assert set(ends) == {1, 2}
    either = Counter((r.request_id, r.link_id) for r in corridors.corridor_sensors(req, cfg).collect())
    box = Counter((r.request_id, r.link_id) for r in corridors.corridor_sensors(req, cfg, "box").collect())
    assert not (box - either)
    assert either[(1, "10")] == 1 and either[(1, "11")] == 1 and either[(1, "13")] == 1 and (1, "13") not in box


def test_forecast_beats_baseline(spark, mid_dir, tmp_path):
    t = Tables(spark, mid_dir)
    pred = archive_jobs.speed_forecast(spark, mid_dir, model_dir=str(tmp_path / "model"))
    base = models.forecast_baseline(t.feed_messages, t.highway_config)
    j = base.join(pred, ["sensorId", "lat", "lon"]).agg(
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("b"),
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("m"), F.count("*").alias("n")).first()
    assert j.n == pred.count() > 0 and j.m <= j.b
    from pyspark.ml import PipelineModel

    assert PipelineModel.load(str(tmp_path / "model" / "v00000001" / "regression")) is not None


def test_forecast_examples_equal_their_windows(spark):
    """Every example against its readings, picked one cut at a time."""
    rng = np.random.default_rng(5)
    end, cuts = 7200, list(range(3600, 6601, 60))
    # Made-up sensors: 1 to 5 report at random, 6 fell silent long ago, 7 reports often, 8 only after the end, 9 only before it.
    times = {**{k: rng.integers(0, 7800, 40 * k) for k in range(1, 6)}, 6: [10, 7300], 7: rng.integers(3000, 7800, 5000), 8: [7200], 9: [7199]}
    rows = [(link, int(t) * 1_000_000 + int(rng.integers(0, 3)) * 499_999, 0, k, float(rng.integers(0, 90)))
            for link, ts in times.items() for k, t in enumerate(ts)]
    speeds = spark.createDataFrame(rows, "link_id int, t_us long, partition int, offset long, speed double")
    got = {(r.link_id, r.cut): (r.m10, r.med10, r.last, r.prev10, r.target) for r in models.forecast_examples(speeds, cuts, end).collect()}

    def between(link, start, stop):
        return [r[4] for r in sorted(rows, key=lambda r: r[1:4]) if r[0] == link and start * 1_000_000 <= r[1] < stop * 1_000_000]

    expected = {}
    for link in times:
        for cut in [*cuts, end]:
            past, recent, earlier = (between(link, cut - age, cut - to) for age, to in ((cut, 0), (600, 0), (1200, 600)))
            after = between(link, cut, cut + 600)
            if past and after and (cut == end or recent or earlier):
                m10 = np.mean(recent or past[-1:])
                expected[link, cut] = (m10, sorted(recent or past[-1:])[(len(recent or [0]) - 1) // 2], past[-1],
                                       np.mean(earlier) if earlier else m10, None if cut == end else np.mean(after))
    assert (6, end) in expected and not {(8, end), (9, end)} & set(expected)
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values), key


def test_a_drive_takes_the_speed_of_the_nearest_place_and_waits_where_it_is_zero():
    from roadflow.operators.freeways import advance

    places = [0.0, 10.0, 20.0]  # borders at 5 and 15
    assert advance(0.0, 20.0, 3600.0, places, [60.0, 30.0, 60.0]) == (20.0, 3600.0 - 300 - 1200 - 300)
    assert advance(0.0, 20.0, 600.0, places, [60.0, 30.0, 60.0]) == (7.5, None)
    assert advance(5.0, 20.0, 600.0, places, [60.0, 0.0, 60.0]) == (5.0, None)
    assert advance(3.0, 3.0, 600.0, [3.0], [0.0]) == (3.0, 600.0)
    assert advance(0.0, 20.0, 1200.0, [8.0], [60.0]) == (20.0, 0.0)  # arrival as the window ends
