"""Nearest sensors and street components against brute force on the small tables."""

from __future__ import annotations

import math

import pandas as pd

from roadflow.functions.geo import EARTH_RADIUS_KM
from roadflow.plans import archive_jobs


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_sensors_brute_force(spark, mid_dir):
    cfg = pd.read_parquet(f"{mid_dir}/highway_config.parquet")
    cfg = cfg[cfg.config_id == cfg.config_id.max()].dropna(subset=["link_id", "lat", "lon"])
    pts = sorted(set(zip(cfg.link_id, cfg.lat, cfg.lon)))
    want = set()
    for p in pts:
        cands = sorted((round(_hav(p[1:], q[1:]), 6), q) for q in pts if q[0] != p[0])[:3]
        for rank, (d, q) in enumerate(cands, 1):
            want.add((p, rank, q))
    got = archive_jobs.nearest_sensors(spark, mid_dir).collect()
    got_set = {((r.link_id, r.lat, r.lon), r.rank, (r.neighbor_id, r.neighbor_lat, r.neighbor_lon)) for r in got}
    assert len(got) == len(got_set) == len(want)
    assert got_set == want


def test_street_components_union_find(spark, small_dir):
    cfg = pd.read_parquet(f"{small_dir}/arterial_config.parquet")
    cfg = cfg[cfg.config_id == cfg.config_id.max()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in zip(cfg.onstreet, cfg.fromstreet):
        find(a)
        if b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in list(parent)}
    members = {}
    for n, c in comp.items():
        members.setdefault(c, []).append(n)
    want = {(n, min(members[c]), len(members[c])) for n, c in comp.items()}
    got = {(r.street, r.component, r.size) for r in archive_jobs.street_network_components(spark, small_dir).collect()}
    assert got == want
