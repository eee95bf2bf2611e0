"""Reference SQL (DuckDB dialect) stating what several jobs return.

These statements are an independent second implementation used by the tests:
they read the same tables, registered as views under their names, and decode
payloads with plain SQL over the hex text of each payload (byte ``i`` is the
two hex digits at ``2i + 1``). They are written for clarity, not speed, and
are not used by the jobs themselves.

``{epoch}`` style helpers are expanded when the module is imported, so each
constant is a complete statement.
"""

from __future__ import annotations

from ..functions import avro

HIGHWAY = "metro.dev.highway.realtime"


# --- payload decoding in SQL ----------------------------------------------------------

def _byte(pos: str, k: int = 0) -> str:
    return f"(CASE WHEN {pos} + {k} < n THEN ('0x' || substr(hx, 2 * ({pos} + {k}) + 1, 2))::INTEGER END)"


def _varint_len(pos: str, max_bytes: int) -> str:
    whens = " ".join(f"WHEN {_byte(pos, k)} < 128 THEN {k + 1}" for k in range(max_bytes))
    return f"(CASE {whens} END)"


def _varint_raw(pos: str, length: str, max_bytes: int) -> str:
    terms = []
    for k in range(max_bytes):
        mask = 1 if 7 * k == 63 else 127
        terms.append(f"(CASE WHEN {length} > {k} THEN ({_byte(pos, k)} & {mask})::UBIGINT << {7 * k} ELSE 0::UBIGINT END)")
    return "(" + " | ".join(terms) + ")"


def _double(pos: str) -> str:
    bits = "('0x' || " + " || ".join(f"substr(hx, 2 * ({pos} + {k}) + 1, 2)" for k in range(7, -1, -1)) + ")::UBIGINT"
    sign = f"(CASE WHEN ({bits} >> 63) = 1 THEN -1.0 ELSE 1.0 END)"
    exp = f"(({bits} >> 52) & 2047)"
    mant = f"({bits} & 4503599627370495)"
    return (f"(CASE WHEN {exp} = 2047 THEN (CASE WHEN {mant} = 0 THEN {sign} * 'inf'::DOUBLE ELSE 'nan'::DOUBLE END) "
            f"WHEN {exp} = 0 THEN {sign} * {mant}::DOUBLE * (2.0 ^ -1074) "
            f"ELSE {sign} * ({mant} + 4503599627370496)::DOUBLE * (2.0 ^ ({exp}::DOUBLE - 1075)) END)")


def decode_ctes(source: str, layout: dict, prefix: str = "d") -> tuple[str, str]:
    """CTEs that decode ``value`` of ``source`` (a query with column ``value``).

    Returns (ctes text, name of the last CTE). The last CTE has every source
    column, ``ok`` (decodes) and the layout's fields (null unless ok).
    Positions are zero-based; ``p`` is the position of the next field, null
    once anything failed.
    """
    ctes = [f"{prefix}0 AS (SELECT *, hex(value) AS hx, octet_length(value) AS n, "
            f"CASE WHEN value IS NULL THEN NULL ELSE 0 END AS p FROM ({source}))"]
    step = 0
    fields = []

    def add(select: str):
        nonlocal step
        ctes.append(f"{prefix}{step + 1} AS (SELECT {select} FROM {prefix}{step})")
        step += 1

    for field in layout["fields"]:
        name, ftype = field["name"], field["type"]
        fields.append(name)
        if ftype in ("int", "long"):
            m = 5 if ftype == "int" else 10
            add(f"*, {_varint_len('p', m)} AS {name}__len")
            add(f"*, {_varint_raw('p', name + '__len', m)} AS {name}__raw, p + {name}__len AS {name}__end")
            if ftype == "int":
                val = (f"CAST(xor((({name}__raw & 4294967295) >> 1)::BIGINT, -(({name}__raw & 1)::BIGINT)) AS INTEGER)")
            else:
                val = f"xor(({name}__raw >> 1)::BIGINT, -(({name}__raw & 1)::BIGINT))"
            add(f"* EXCLUDE (p), {val} AS {name}, {name}__end AS p")
        elif ftype == "string":
            add(f"*, {_varint_len('p', 10)} AS {name}__len")
            add(f"*, {_varint_raw('p', name + '__len', 10)} AS {name}__raw, p + {name}__len AS {name}__start")
            size = f"xor(({name}__raw >> 1)::BIGINT, -(({name}__raw & 1)::BIGINT))"
            add(f"*, {size} AS {name}__size")
            ok = f"({name}__size >= 0 AND {name}__start + {name}__size <= n)"
            add(f"* EXCLUDE (p), CASE WHEN {ok} THEN decode(unhex(substr(hx, 2 * {name}__start + 1, 2 * {name}__size::INTEGER))) END AS {name}, "
                f"CASE WHEN {ok} THEN {name}__start + {name}__size END AS p")
        elif ftype == "double":
            add(f"* EXCLUDE (p), CASE WHEN p + 8 <= n THEN {_double('p')} END AS {name}, "
                f"CASE WHEN p + 8 <= n THEN p + 8 END AS p")
        elif ftype == "boolean":
            add(f"* EXCLUDE (p), CASE WHEN {_byte('p')} IN (0, 1) THEN {_byte('p')} = 1 END AS {name}, "
                f"CASE WHEN {_byte('p')} IN (0, 1) THEN p + 1 END AS p")
        elif ftype == ["null", "double"]:
            add(f"*, {_varint_len('p', 10)} AS {name}__len")
            add(f"*, {_varint_raw('p', name + '__len', 10)} AS {name}__raw, p + {name}__len AS {name}__at")
            idx = f"xor(({name}__raw >> 1)::BIGINT, -(({name}__raw & 1)::BIGINT))"
            add(f"*, {idx} AS {name}__idx")
            add(f"* EXCLUDE (p), CASE WHEN {name}__idx = 1 AND {name}__at + 8 <= n THEN {_double(name + '__at')} END AS {name}, "
                f"CASE WHEN {name}__idx = 0 THEN {name}__at WHEN {name}__idx = 1 AND {name}__at + 8 <= n "
                f"THEN {name}__at + 8 END AS p")
        else:
            raise ValueError(f"no SQL decoder for {ftype!r}")
    keep = ", ".join(f"CASE WHEN p IS NOT NULL THEN {f} END AS {f}" for f in fields)
    ctes.append(f"{prefix}_out AS (SELECT * EXCLUDE ({', '.join(fields)}), p IS NOT NULL AS ok, {keep} "
                f"FROM {prefix}{step})")
    return ",\n".join(ctes), f"{prefix}_out"


def _readings_ctes(topic: str = HIGHWAY) -> str:
    src = (f"SELECT DISTINCT partition, \"offset\", \"timestamp\", value FROM feed_messages "
           f"WHERE topic = '{topic}'")
    ctes, last = decode_ctes(src, avro.SENSOR_READING, "r")
    return (ctes + ",\n"
            f"msgs AS (SELECT partition, \"offset\", \"timestamp\", "
            f"CAST(FLOOR(epoch(\"timestamp\")) AS BIGINT) AS batch_id, ok, link_id, link_status, "
            f"date_and_time, speed FROM {last}),\n"
            "readings AS (SELECT * FROM msgs WHERE ok),\n"
            "healthy AS (SELECT * FROM readings WHERE link_status = 'OK'),\n"
            "locs AS (SELECT DISTINCT link_id, lat, lon FROM highway_config WHERE config_id = "
            "(SELECT MAX(config_id) FROM highway_config) AND link_id IS NOT NULL AND lat IS NOT NULL "
            "AND lon IS NOT NULL)")


READINGS = _readings_ctes()
PROD_READINGS = _readings_ctes("metro.prod.highway.realtime")

# Seconds since the epoch as UTC text.
_TEXT = "strftime(TIMESTAMP '1970-01-01 00:00:00' + to_seconds({c}), '%Y-%m-%d %H:%M:%S')"


def _text(c: str) -> str:
    return _TEXT.format(c=c)


DECODE_SENSOR_READINGS_SQL = f"""WITH {READINGS}
SELECT partition, "offset", link_id, link_status, date_and_time, speed FROM msgs"""

HEALTHY_READINGS_SQL = f"""WITH {READINGS}
SELECT partition, "offset", link_id, link_status, date_and_time, speed FROM healthy"""

BATCH_COUNTS_SQL = f"""WITH {READINGS}
SELECT batch_id, COUNT(*) AS messages, COUNT(*) FILTER (WHERE ok) AS decoded,
       COUNT(*) FILTER (WHERE ok AND link_status = 'OK') AS healthy
FROM msgs GROUP BY batch_id"""

LOCATED_READINGS_SQL = f"""WITH {READINGS}
SELECT h.batch_id, h.partition, h."offset", h.link_id, l.lat, l.lon, h.date_and_time, h.speed
FROM healthy h JOIN locs l USING (link_id)"""

READING_STATUS_PROFILE_SQL = f"""WITH {READINGS}
SELECT link_id, link_status, COUNT(*) AS readings FROM readings GROUP BY link_id, link_status"""

_TAKEN = """taken AS (
  SELECT * FROM (
    SELECT h.*, ROW_NUMBER() OVER (PARTITION BY link_id, batch_id ORDER BY partition DESC, "offset" DESC) AS rn
    FROM healthy h WHERE link_id IN (SELECT link_id FROM locs)) WHERE rn = 1),
rolled AS (
  SELECT *, AVG(speed) OVER (PARTITION BY link_id ORDER BY batch_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS avg5,
         LEAD(batch_id) OVER (PARTITION BY link_id ORDER BY batch_id) AS next_batch
  FROM taken)"""

LAST_READING_PER_BATCH_SQL = f"""WITH {READINGS}, {_TAKEN}
SELECT t.batch_id, t.link_id AS sensorId, l.lat, l.lon, t.partition, t."offset", t.date_and_time, t.speed
FROM taken t JOIN locs l USING (link_id)"""

ROLLING_SPEED_SQL = f"""WITH {READINGS}, {_TAKEN}
SELECT r.batch_id, {_text('r.date_and_time')} AS date_and_time, r.link_id AS sensorId, l.lat, l.lon, r.avg5 AS speed
FROM rolled r JOIN locs l USING (link_id)"""

CURRENT_SPEEDS_SQL = f"""WITH {READINGS}, {_TAKEN}
SELECT {_text('r.date_and_time')} AS date_and_time, r.link_id AS sensorId, l.lat, l.lon, r.avg5 AS speed
FROM rolled r JOIN locs l USING (link_id) WHERE r.next_batch IS NULL"""

PROD_CURRENT_SPEEDS_SQL = f"""WITH {PROD_READINGS}, {_TAKEN}
SELECT {_text('r.date_and_time')} AS date_and_time, r.link_id AS sensorId, l.lat, l.lon, r.avg5 AS speed
FROM rolled r JOIN locs l USING (link_id) WHERE r.next_batch IS NULL"""

SPEED_SNAPSHOTS_SQL = f"""WITH {READINGS}, {_TAKEN},
batches AS (SELECT DISTINCT batch_id FROM msgs)
SELECT b.batch_id, {_text('r.date_and_time')} AS date_and_time, r.link_id AS sensorId, l.lat, l.lon, r.avg5 AS speed
FROM rolled r JOIN locs l USING (link_id)
JOIN batches b ON b.batch_id >= r.batch_id AND (r.next_batch IS NULL OR b.batch_id < r.next_batch)"""

SPEED_RECORDS_SQL = f"""WITH {READINGS}, {_TAKEN.replace('FROM healthy h WHERE', "FROM healthy h WHERE batch_id <= 1772461800 AND")}
SELECT {_text('r.date_and_time')} AS date_and_time, r.link_id AS sensorId, l.lat, l.lon, r.avg5 AS speed
FROM rolled r JOIN locs l USING (link_id) WHERE r.next_batch IS NULL"""

TOP_TALKER_SENSORS_SQL = f"""WITH {READINGS}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY readings DESC, link_id) AS INTEGER) AS rank, link_id, readings
FROM (SELECT link_id, COUNT(*) AS readings FROM readings GROUP BY link_id)
QUALIFY rank <= 10"""

SPEED_OUTLIERS_SQL = f"""WITH {READINGS}
SELECT partition, "offset", link_id, speed,
       CASE WHEN isnan(speed) THEN 'nan' WHEN speed < 0 THEN 'negative' ELSE 'too_high' END AS kind
FROM healthy WHERE isnan(speed) OR speed < 0 OR speed > 120"""

UNLOCATED_READINGS_SQL = f"""WITH {READINGS}
SELECT h.link_id, COUNT(*) AS readings, MIN(h."timestamp") AS first_arrival, MAX(h."timestamp") AS last_arrival,
       h.link_id IN (SELECT link_id FROM highway_config WHERE config_id < (SELECT MAX(config_id) FROM highway_config))
         AS in_older_version
FROM healthy h WHERE h.link_id NOT IN (SELECT link_id FROM locs) GROUP BY h.link_id"""

LATE_READINGS_SQL = f"""WITH {READINGS},
flagged AS (
  SELECT partition, "offset", link_id, date_and_time, "timestamp", batch_id - date_and_time AS lag,
         COALESCE(MAX(date_and_time) OVER (PARTITION BY link_id ORDER BY "timestamp", partition, "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > date_and_time, false) AS out_of_order
  FROM readings)
SELECT * FROM flagged WHERE lag > 60 OR out_of_order"""

SENSOR_OUTAGES_SQL = f"""WITH {READINGS},
arr AS (SELECT DISTINCT link_id, "timestamp" FROM healthy),
nxt AS (SELECT link_id, "timestamp" AS gap_start,
               LEAD("timestamp") OVER (PARTITION BY link_id ORDER BY "timestamp") AS gap_end FROM arr)
SELECT link_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM nxt WHERE gap_end IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 300"""

STALE_SENSORS_SQL = f"""WITH {READINGS},
last AS (SELECT link_id, MAX("timestamp") AS last_arrival FROM healthy GROUP BY link_id),
ids AS (SELECT DISTINCT link_id FROM locs),
fin AS (SELECT i.link_id, l.last_arrival,
               (epoch_us((SELECT MAX("timestamp") FROM readings)) - epoch_us(l.last_arrival)) / 1e6 AS silent_seconds
        FROM ids i LEFT JOIN last l USING (link_id))
SELECT * FROM fin WHERE last_arrival IS NULL OR silent_seconds > 300"""

_ONCE = """once AS (
  SELECT * FROM (
    SELECT link_id, date_and_time, speed,
           ROW_NUMBER() OVER (PARTITION BY link_id, date_and_time ORDER BY partition, "offset") AS rn
    FROM healthy WHERE link_id IN (SELECT link_id FROM locs)) WHERE rn = 1 AND NOT isnan(speed) AND speed >= 0)"""

MINUTE_SPEEDS_SQL = f"""WITH {READINGS}, {_ONCE}
SELECT o.link_id AS sensorId, l.lat, l.lon, to_timestamp(o.date_and_time - (o.date_and_time % 60 + 60) % 60) AS window_start,
       COUNT(*) AS readings, AVG(speed) AS avg_speed, MIN(speed) AS min_speed, MAX(speed) AS max_speed
FROM once o JOIN locs l USING (link_id) GROUP BY ALL"""

SLIDING_SPEEDS_SQL = f"""WITH {READINGS}, {_ONCE},
w AS (SELECT o.*, (o.date_and_time - (o.date_and_time % 60 + 60) % 60) - 60 * k AS s
      FROM once o, range(0, 5) t(k))
SELECT w.link_id AS sensorId, l.lat, l.lon, to_timestamp(s) AS window_start, to_timestamp(s + 300) AS window_end,
       COUNT(*) AS readings, AVG(speed) AS avg_speed
FROM w JOIN locs l USING (link_id) GROUP BY ALL"""

SPEED_HISTOGRAM_SQL = f"""WITH {READINGS}
SELECT CASE WHEN isnan(h.speed) OR h.speed < 0 THEN NULL WHEN h.speed >= 100 THEN 100.0
            ELSE 5 * FLOOR(h.speed / 5) END AS bucket, COUNT(*) AS readings
FROM healthy h JOIN locs l USING (link_id) GROUP BY 1"""

FREEWAY_SPEEDS_SQL = f"""WITH {READINGS}, {_TAKEN},
cur AS (SELECT r.link_id, l.lat, l.lon, r.avg5 AS speed FROM rolled r JOIN locs l USING (link_id)
        WHERE r.next_batch IS NULL AND NOT isnan(r.avg5)),
st AS (SELECT DISTINCT link_id, lat, lon, onstreet, direction FROM highway_config
       WHERE config_id = (SELECT MAX(config_id) FROM highway_config) AND lat IS NOT NULL AND lon IS NOT NULL)
SELECT st.onstreet, st.direction, COUNT(*) AS sensors, AVG(cur.speed) AS avg_speed
FROM cur JOIN st USING (link_id, lat, lon) GROUP BY ALL"""

# --- archive -----------------------------------------------------------------------

TOPIC_MESSAGE_RATES_SQL = """WITH m AS (SELECT DISTINCT topic, partition, "offset", "timestamp", value FROM feed_messages)
SELECT topic, to_timestamp(FLOOR(epoch("timestamp") / 60) * 60) AS minute, COUNT(*) AS messages,
       SUM(COALESCE(octet_length(value), 0)) AS bytes, COUNT(*) FILTER (WHERE value IS NULL) AS null_payloads
FROM m GROUP BY ALL"""

OFFSET_GAPS_SQL = """WITH ids AS (SELECT DISTINCT topic, partition, "offset" FROM feed_messages),
n AS (SELECT *, LEAD("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS nxt FROM ids)
SELECT topic, partition, "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1"""

MESSAGE_DEDUP_SQL = """WITH m AS (SELECT DISTINCT * FROM feed_messages)
SELECT topic, partition, "offset", "timestamp",
       CASE WHEN key IS NULL OR value IS NULL THEN false
            ELSE ROW_NUMBER() OVER (PARTITION BY topic, key, value ORDER BY "timestamp", partition, "offset") > 1
       END AS resend
FROM m"""

# --- inventories -------------------------------------------------------------------

CONFIG_VERSION_SQL = """SELECT 'highway' AS inventory, MAX(config_id) AS config_id FROM highway_config
UNION ALL SELECT 'arterial', MAX(config_id) FROM arterial_config"""

LATEST_CONFIG_SQL = """SELECT * FROM highway_config WHERE config_id = (SELECT MAX(config_id) FROM highway_config)"""

SENSOR_LOCATIONS_SQL = """SELECT DISTINCT link_id, lat, lon FROM highway_config
WHERE config_id = (SELECT MAX(config_id) FROM highway_config) AND link_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL"""

CONFIG_CHANGES_SQL = """WITH v AS (SELECT MAX(config_id) AS new_v,
                  (SELECT MAX(config_id) FROM highway_config WHERE config_id < (SELECT MAX(config_id) FROM highway_config)) AS old_v
           FROM highway_config),
rows AS (SELECT link_id, config_id = (SELECT new_v FROM v) AS is_new, lat, lon FROM highway_config
         WHERE config_id IN ((SELECT new_v FROM v), (SELECT old_v FROM v))),
per AS (SELECT link_id, bool_or(NOT is_new) AS in_old, bool_or(is_new) AS in_new,
               list_sort(list_distinct(list(CASE WHEN NOT is_new AND lat IS NOT NULL AND lon IS NOT NULL THEN [lat, lon] END))) AS o,
               list_sort(list_distinct(list(CASE WHEN is_new AND lat IS NOT NULL AND lon IS NOT NULL THEN [lat, lon] END))) AS nw
        FROM rows GROUP BY link_id)
SELECT link_id, CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'retired' WHEN o <> nw THEN 'moved' ELSE 'unchanged' END AS change,
       CAST(len(o) AS INTEGER) AS old_locations, CAST(len(nw) AS INTEGER) AS new_locations FROM per"""

DUPLICATE_SENSOR_LOCATIONS_SQL = """SELECT link_id, CAST(COUNT(DISTINCT CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN (lat, lon) END) AS INTEGER) AS locations,
       CAST(COUNT(*) AS INTEGER) AS rows
FROM highway_config WHERE config_id = (SELECT MAX(config_id) FROM highway_config)
GROUP BY link_id HAVING locations > 1"""

SENSOR_LOCATION_HISTORY_SQL = """SELECT link_id, lat, lon, MIN(config_id) AS first_version, MAX(config_id) AS last_version,
       CAST(COUNT(DISTINCT config_id) AS INTEGER) AS versions,
       MAX(config_id) = (SELECT MAX(config_id) FROM highway_config) AS current
FROM highway_config WHERE link_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY link_id, lat, lon"""

# --- corridors ---------------------------------------------------------------------

_ENDS = """cfg AS (SELECT * FROM arterial_config WHERE config_id = (SELECT MAX(config_id) FROM arterial_config)
               AND lat IS NOT NULL AND lon IS NOT NULL),
pts AS (SELECT * FROM (SELECT onstreet, fromstreet, link_id, lat, lon,
               ROW_NUMBER() OVER (PARTITION BY onstreet, fromstreet ORDER BY link_id, lat, lon) AS rn
        FROM cfg WHERE fromstreet IS NOT NULL) WHERE rn = 1),
ends AS (
  SELECT q.request_id, q.onstreet, a.lat AS lat1, a.lon AS lon1, b.lat AS lat2, b.lon AS lon2,
         (DEGREES(ATAN2(SIN(RADIANS(b.lon - a.lon)) * COS(RADIANS(b.lat)),
                        COS(RADIANS(a.lat)) * SIN(RADIANS(b.lat))
                        - SIN(RADIANS(a.lat)) * COS(RADIANS(b.lat)) * COS(RADIANS(b.lon - a.lon)))) + 360) % 360 AS bearing
  FROM corridor_requests q
  JOIN pts a ON a.onstreet = q.onstreet AND a.fromstreet = q.from_street
  JOIN pts b ON b.onstreet = q.onstreet AND b.fromstreet = q.to_street),
members AS (
  SELECT e.request_id, c.link_id, c.lat, c.lon,
         c.lat BETWEEN LEAST(lat1, lat2) AND GREATEST(lat1, lat2) AS in_lat,
         c.lon BETWEEN LEAST(lon1, lon2) AND GREATEST(lon1, lon2) AS in_lon
  FROM ends e JOIN cfg c ON c.onstreet = e.onstreet)"""

FIRST_SENSOR_AT_INTERSECTION_SQL = f"""WITH {_ENDS}
SELECT onstreet, fromstreet, link_id, lat, lon FROM pts"""

INTERSECTION_POINTS_SQL = f"""WITH {_ENDS}
SELECT q.request_id, 1 AS endpoint, a.lat, a.lon FROM corridor_requests q JOIN pts a ON a.onstreet = q.onstreet AND a.fromstreet = q.from_street
UNION ALL
SELECT q.request_id, 2, b.lat, b.lon FROM corridor_requests q JOIN pts b ON b.onstreet = q.onstreet AND b.fromstreet = q.to_street"""

CORRIDOR_BEARING_SQL = f"""WITH {_ENDS}
SELECT request_id, bearing FROM ends"""

CORRIDOR_DIRECTION_SQL = f"""WITH {_ENDS}
SELECT request_id, bearing, CASE WHEN bearing IS NULL OR isnan(bearing) THEN -1 WHEN bearing < 45 OR bearing >= 315 THEN 0
       WHEN bearing < 135 THEN 2 WHEN bearing < 225 THEN 1 ELSE 3 END AS direction FROM ends"""

CORRIDOR_BOUNDS_SQL = f"""WITH {_ENDS}
SELECT request_id, LEAST(lat1, lat2) AS min_lat, GREATEST(lat1, lat2) AS max_lat,
       LEAST(lon1, lon2) AS min_lon, GREATEST(lon1, lon2) AS max_lon FROM ends"""

CORRIDOR_SENSORS_SQL = f"""WITH {_ENDS}
SELECT request_id, link_id, lat, lon, in_lat, in_lon FROM members WHERE in_lat OR in_lon"""

CORRIDOR_BOX_SENSORS_SQL = f"""WITH {_ENDS}
SELECT request_id, link_id, lat, lon FROM members WHERE in_lat AND in_lon"""

CORRIDOR_SENSOR_LIST_SQL = f"""WITH {_ENDS}
SELECT request_id, string_agg('''' || link_id || '''', ',' ORDER BY link_id) AS sensors, COUNT(*) AS n_sensors
FROM members WHERE in_lat OR in_lon GROUP BY request_id"""

CORRIDOR_SUMMARY_SQL = f"""WITH {_ENDS},
lists AS (SELECT request_id, string_agg('''' || link_id || '''', ',' ORDER BY link_id) AS sensors, COUNT(*) AS n_sensors
          FROM members WHERE in_lat OR in_lon GROUP BY request_id)
SELECT e.request_id, lat1, lon1, lat2, lon2, bearing,
       CASE WHEN bearing IS NULL OR isnan(bearing) THEN -1 WHEN bearing < 45 OR bearing >= 315 THEN 0
            WHEN bearing < 135 THEN 2 WHEN bearing < 225 THEN 1 ELSE 3 END AS direction,
       sensors, COALESCE(n_sensors, 0) AS n_sensors
FROM ends e LEFT JOIN lists USING (request_id)"""

CORRIDOR_SPEEDS_SQL = f"""WITH {_ENDS},
ok AS (SELECT * FROM arterial_readings WHERE link_status = 'OK' AND speed IS NOT NULL AND speed >= 0 AND NOT isnan(speed)),
latest AS (SELECT link_id, AVG(speed) AS speed FROM ok
           WHERE (link_id, date_and_time) IN (SELECT (link_id, MAX(date_and_time)) FROM ok GROUP BY link_id)
           GROUP BY link_id),
m AS (SELECT DISTINCT request_id, link_id FROM members WHERE in_lat OR in_lon),
per AS (SELECT request_id, COUNT(*) AS members, COUNT(l.speed) AS reporting, AVG(l.speed) AS avg_speed
        FROM m LEFT JOIN latest l USING (link_id) GROUP BY request_id)
SELECT e.request_id, COALESCE(members, 0) AS members, COALESCE(reporting, 0) AS reporting, avg_speed
FROM ends e LEFT JOIN per USING (request_id)"""

STREET_NAME_VARIANTS_SQL = """WITH names AS (SELECT onstreet AS name FROM arterial_config UNION ALL SELECT fromstreet FROM arterial_config),
n AS (SELECT name, COUNT(*) AS c FROM names WHERE name IS NOT NULL GROUP BY name)
SELECT upper(trim(regexp_replace(name, '\\s+', ' ', 'g'))) AS normalized, list_sort(list(name)) AS variants, SUM(c) AS rows
FROM n GROUP BY 1 HAVING COUNT(*) >= 2"""

# --- arterial ----------------------------------------------------------------------

TYPED_READINGS_SQL = """SELECT CAST(link_id AS INTEGER) AS link_id, CAST(FLOOR(epoch(date_and_time)) AS BIGINT) AS date_and_time, speed
FROM arterial_readings
WHERE link_status = 'OK' AND speed IS NOT NULL AND regexp_full_match(link_id, '[0-9]+')
  AND length(ltrim(link_id, '0')) <= 10 AND CAST(link_id AS DECIMAL(38, 0)) <= 2147483647"""

ARTERIAL_INTERVAL_SUMMARY_SQL = """WITH ok AS (SELECT DISTINCT * FROM arterial_readings WHERE link_status = 'OK')
SELECT link_id, to_timestamp(FLOOR(epoch(date_and_time) / 300) * 300) AS window_start, COUNT(*) AS rows,
       SUM(volume) AS volume, AVG(occupancy) AS occupancy,
       AVG(CASE WHEN speed >= 0 AND NOT isnan(speed) THEN speed END) AS speed
FROM ok GROUP BY ALL"""

ARTERIAL_ROLLING_SPEED_SQL = """WITH one AS (SELECT link_id, date_and_time, MAX(speed) AS speed FROM arterial_readings
             WHERE link_status = 'OK' AND speed IS NOT NULL GROUP BY link_id, date_and_time)
SELECT link_id, date_and_time,
       CAST(COUNT(*) OVER w AS INTEGER) AS samples, AVG(speed) OVER w AS speed
FROM one WINDOW w AS (PARTITION BY link_id ORDER BY date_and_time ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

# --- other feeds -------------------------------------------------------------------


def _decoded(topic: str, layout: dict, prefix: str, extra: str = "") -> str:
    src = (f"SELECT DISTINCT partition, \"offset\", \"timestamp\", value FROM feed_messages "
           f"WHERE topic = '{topic}'")
    ctes, last = decode_ctes(src, layout, prefix)
    return ctes + f",\n{prefix}_msgs AS (SELECT * FROM {last})"


_BUS = _decoded("metro.dev.transit.bus.realtime", avro.BUS_REALTIME, "b")
_ROUTES = _decoded("metro.dev.transit.bus.inventory", avro.BUS_INVENTORY, "n")
_INVENTORY = _decoded("metro.dev.highway.inventory", avro.SENSOR_INVENTORY, "v")

DECODE_SENSOR_INVENTORY_SQL = f"""WITH {_INVENTORY}
SELECT partition, "offset", config_id, link_id, lat, lon FROM v_msgs"""

DECODE_BUS_REALTIME_SQL = f"""WITH {_BUS}
SELECT partition, "offset", bus_id, route_id, date_and_time, delay FROM b_msgs"""

DECODE_BUS_INVENTORY_SQL = f"""WITH {_ROUTES}
SELECT partition, "offset", route_id, name, active FROM n_msgs"""

BUS_ROUTE_DELAYS_SQL = f"""WITH {_BUS}
SELECT route_id, to_timestamp(date_and_time - ((date_and_time % 600) + 600) % 600) AS window_start,
       COUNT(*) AS reports, COUNT(DISTINCT bus_id) AS buses, AVG(delay) AS avg_delay, MAX(delay) AS max_delay
FROM b_msgs WHERE ok GROUP BY ALL"""

BUS_LATEST_STATUS_SQL = f"""WITH {_BUS}
SELECT bus_id, route_id, date_and_time, delay, "timestamp" FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY bus_id ORDER BY partition DESC, "offset" DESC) AS rn
  FROM b_msgs WHERE ok) WHERE rn = 1"""

ROUTE_INVENTORY_LATEST_SQL = f"""WITH {_ROUTES}
SELECT route_id, name, active FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY route_id ORDER BY partition DESC, "offset" DESC) AS rn
  FROM n_msgs WHERE ok) WHERE rn = 1"""

INVENTORY_UPSERT_SQL = f"""WITH {_INVENTORY},
win AS (SELECT config_id, link_id, lat, lon FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY config_id, link_id ORDER BY partition DESC, "offset" DESC) AS rn
  FROM v_msgs WHERE ok) WHERE rn = 1)
SELECT h.config_id, h.link_id, h.lat, h.lon, 'table' AS source FROM highway_config h
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.config_id = h.config_id AND w.link_id = h.link_id)
UNION ALL SELECT config_id, link_id, lat, lon, 'message' FROM win"""

FEED_SELECT_SQL = """SELECT DISTINCT * FROM feed_messages WHERE topic = 'metro.dev.highway.realtime'"""

READING_TIMES_SQL = f"""WITH {READINGS}
SELECT partition, "offset", date_and_time, {_text('date_and_time')} AS utc,
       strftime(timezone('America/Los_Angeles', to_timestamp(date_and_time)), '%Y-%m-%d %H:%M:%S') AS local
FROM readings"""

# --- same answers by other routes (streams, databases, JSON) -------------------------

STREAM_BATCH_COUNTS_SQL = BATCH_COUNTS_SQL
STREAM_LOCATED_READINGS_SQL = LOCATED_READINGS_SQL
STREAM_ROLLING_SPEED_SQL = ROLLING_SPEED_SQL
STREAM_SPEED_SNAPSHOTS_SQL = SPEED_SNAPSHOTS_SQL
SINK_SPEED_RECORDS_SQL = SPEED_SNAPSHOTS_SQL

STREAM_SOURCE_SQL = """SELECT DISTINCT * FROM feed_messages
WHERE topic IN ('metro.dev.highway.realtime', 'metro.dev.highway.inventory')"""

STREAM_DEDUP_MESSAGES_SQL = """SELECT DISTINCT * FROM feed_messages"""

JDBC_HIGHWAY_CONFIG_SQL = """SELECT * FROM highway_config"""
JDBC_ARTERIAL_CONFIG_SQL = """SELECT * FROM arterial_config"""
JDBC_ARTERIAL_DATA_SQL = """SELECT * FROM arterial_readings"""

RECORDS_FROM_JSON_SQL = f"""SELECT * FROM ({CURRENT_SPEEDS_SQL}) WHERE NOT isnan(speed)"""

LATEST_SPEED_TABLE_SQL = f"""WITH {READINGS}, {_TAKEN}
SELECT r.batch_id, {_text('r.date_and_time')} AS date_and_time, r.link_id AS sensorId, l.lat, l.lon, r.avg5 AS speed
FROM rolled r JOIN locs l USING (link_id) WHERE r.next_batch IS NULL"""

STREAM_BUS_DELAYS_SQL = f"""WITH {_BUS}, {_ROUTES},
names AS (SELECT route_id, name FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY route_id ORDER BY partition DESC, "offset" DESC) AS rn
  FROM n_msgs WHERE ok) WHERE rn = 1)
SELECT b.route_id, n.name, COUNT(*) AS reports, COUNT(DISTINCT b.bus_id) AS buses, AVG(b.delay) AS avg_delay,
       COUNT(*) FILTER (WHERE b.delay IS NULL) AS null_delays
FROM b_msgs b LEFT JOIN names n USING (route_id) WHERE b.ok GROUP BY b.route_id, n.name"""


def _all_known() -> str:
    groups = [
        ("q1", ["metro.dev.highway.realtime", "metro.prod.highway.realtime"], avro.SENSOR_READING),
        ("q2", ["metro.dev.highway.inventory"], avro.SENSOR_INVENTORY),
        ("q3", ["metro.dev.transit.bus.realtime"], avro.BUS_REALTIME),
        ("q4", ["metro.dev.transit.bus.inventory"], avro.BUS_INVENTORY),
    ]
    ctes, parts = [], []
    for prefix, topics, layout in groups:
        names = ", ".join(f"'{t}'" for t in topics)
        src = (f"SELECT DISTINCT topic, partition, \"offset\", \"timestamp\", value FROM feed_messages "
               f"WHERE topic IN ({names})")
        text, last = decode_ctes(src, layout, prefix)
        ctes.append(text)
        parts.append(f"SELECT topic, partition, \"offset\", \"timestamp\", value, ok FROM {last}")
    return ",\n".join(ctes) + ",\nknown AS (" + " UNION ALL ".join(parts) + ")"


_KNOWN = _all_known()

QUARANTINE_BAD_MESSAGES_SQL = f"""WITH {_KNOWN}
SELECT topic, partition, "offset", "timestamp",
       CASE WHEN value IS NULL THEN 'null' WHEN octet_length(value) = 0 THEN 'empty' ELSE 'malformed' END AS reason,
       CAST(octet_length(value) AS INTEGER) AS size
FROM known WHERE NOT ok"""

LAND_FEED_ARCHIVE_SQL = f"""WITH {_KNOWN},
other AS (SELECT DISTINCT topic, partition, "offset" FROM feed_messages WHERE topic NOT IN (SELECT DISTINCT topic FROM known)
          AND topic NOT IN ('metro.dev.highway.realtime', 'metro.prod.highway.realtime', 'metro.dev.highway.inventory',
                            'metro.dev.transit.bus.realtime', 'metro.dev.transit.bus.inventory'))
SELECT topic, COUNT(*) AS messages, COUNT(*) FILTER (WHERE ok) AS decoded, COUNT(*) FILTER (WHERE NOT ok) AS quarantined,
       0::BIGINT AS skipped FROM known GROUP BY topic
UNION ALL
SELECT topic, COUNT(*), 0, 0, COUNT(*) FROM other GROUP BY topic"""


def _health_ctes() -> str:
    src = ("SELECT DISTINCT key, partition, \"offset\", \"timestamp\", value FROM feed_messages "
           "WHERE topic = 'metro.dev.highway.realtime'")
    ctes, last = decode_ctes(src, avro.SENSOR_READING, "h")
    return ctes + f",\nh_msgs AS (SELECT * FROM {last})"


SENSOR_HEALTH_DAILY_SQL = f"""WITH {_health_ctes()},
t AS (SELECT COALESCE(link_id, TRY_CAST(decode(key) AS INTEGER)) AS lid,
             to_timestamp(FLOOR(epoch("timestamp") / 86400) * 86400) AS day_start, ok, link_status FROM h_msgs)
SELECT lid AS link_id, day_start, COUNT(*) AS messages, COUNT(*) FILTER (WHERE ok) AS decoded,
       COUNT(*) FILTER (WHERE ok AND link_status = 'OK') AS healthy,
       COUNT(*) FILTER (WHERE ok AND link_status = 'Failed') AS failed,
       COUNT(*) FILTER (WHERE ok AND link_status = 'Disabled') AS disabled,
       COUNT(*) FILTER (WHERE ok AND link_status = 'Stale') AS stale,
       COUNT(*) FILTER (WHERE ok AND link_status NOT IN ('OK', 'Failed', 'Disabled', 'Stale')) AS other,
       COUNT(*) FILTER (WHERE ok AND link_status = 'OK') / COUNT(*) AS healthy_share
FROM t WHERE lid IS NOT NULL GROUP BY lid, day_start"""


# --- freeways, places in time and congestion ---------------------------------------

_QUEUES = """place AS (SELECT DISTINCT link_id, onstreet, direction, postmile FROM highway_config
  WHERE config_id = (SELECT MAX(config_id) FROM highway_config) AND onstreet IS NOT NULL AND postmile IS NOT NULL),
first_sent AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY link_id, date_and_time ORDER BY partition, "offset") AS rn FROM healthy)
  WHERE rn = 1 AND speed >= 0 AND isfinite(speed) AND date_and_time BETWEEN -62135596800 AND 253402300799),
at_place AS (SELECT onstreet, direction, postmile, date_and_time - (date_and_time % 300 + 300) % 300 AS w, ROUND(AVG(speed), 6) AS speed
  FROM first_sent JOIN place USING (link_id) GROUP BY ALL),
numbered AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY onstreet, direction, w ORDER BY postmile)
                     - ROW_NUMBER() OVER (PARTITION BY onstreet, direction, w, speed < 35 ORDER BY postmile) AS run FROM at_place),
queues AS (SELECT onstreet, direction, w, MIN(postmile) AS start_postmile, MAX(postmile) AS end_postmile, COUNT(*) AS places, MIN(speed) AS min_speed
  FROM numbered WHERE speed < 35 GROUP BY onstreet, direction, w, run)"""

FREEWAY_QUEUES_SQL = f"""WITH {READINGS}, {_QUEUES}
SELECT onstreet, direction, to_timestamp(w) AS window_start, start_postmile, end_postmile, places, min_speed FROM queues"""

FREEWAY_TRAVEL_TIMES_SQL = f"""WITH RECURSIVE {READINGS}, {_QUEUES},
spot AS (SELECT DISTINCT onstreet, direction, postmile, lat, lon, CASE direction WHEN 'North' THEN lat WHEN 'South' THEN -lat WHEN 'East' THEN lon ELSE -lon END AS far
  FROM highway_config WHERE config_id = (SELECT MAX(config_id) FROM highway_config) AND onstreet IS NOT NULL AND postmile IS NOT NULL
  AND direction IN ('North', 'South', 'East', 'West')),
spot_mean AS (SELECT onstreet, direction, postmile, AVG(far) AS far FROM spot WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL),
way AS (SELECT onstreet, direction, CASE WHEN ARG_MAX(far, postmile) < ARG_MIN(far, postmile) THEN -1 ELSE 1 END AS s FROM spot_mean GROUP BY ALL),
line AS (SELECT onstreet, direction, COALESCE(ANY_VALUE(s), 1) AS s, MIN(postmile * COALESCE(s, 1)) AS a, MAX(postmile * COALESCE(s, 1)) AS b
  FROM spot LEFT JOIN way USING (onstreet, direction) GROUP BY onstreet, direction),
piece AS MATERIALIZED (SELECT onstreet, direction, w, speed, a, b, COALESCE((LAG(postmile * s) OVER o + postmile * s) / 2, '-inf'::DOUBLE) AS lo,
    COALESCE((LEAD(postmile * s) OVER o + postmile * s) / 2, 'inf'::DOUBLE) AS hi
  FROM at_place JOIN line USING (onstreet, direction) WINDOW o AS (PARTITION BY onstreet, direction, w ORDER BY postmile * s)),
trip AS (
  SELECT DISTINCT onstreet, direction, w AS departure, w, a AS x, 300::DOUBLE AS rest, b FROM piece
  UNION ALL
  SELECT onstreet, direction, departure, CASE WHEN need <= rest THEN w ELSE w + 300 END, CASE WHEN need <= rest THEN upto ELSE x + speed * rest / 3600 END,
         CASE WHEN need <= rest THEN rest - need ELSE 300 END, b
  FROM (SELECT t.*, speed, LEAST(hi, t.b) AS upto, CASE WHEN speed > 0 THEN (LEAST(hi, t.b) - x) / speed * 3600 ELSE 'inf'::DOUBLE END AS need
        FROM trip t JOIN piece p ON p.onstreet = t.onstreet AND p.direction = t.direction AND p.w = t.w AND x >= lo AND x < hi WHERE x < t.b))
SELECT onstreet, direction, to_timestamp(departure) AS departure, ANY_VALUE(b - a) AS miles, MIN((w + 300 - rest - departure) / 60) FILTER (WHERE x >= trip.b) AS minutes
FROM trip JOIN (SELECT onstreet, direction, a FROM line) USING (onstreet, direction) GROUP BY onstreet, direction, trip.departure"""

CONGESTION_EVENTS_SQL = f"""WITH RECURSIVE {READINGS}, {_QUEUES},
q AS MATERIALIZED (SELECT *, ROW_NUMBER() OVER (ORDER BY onstreet, direction, w, start_postmile) AS id FROM queues),
link AS MATERIALIZED (SELECT a.id AS a, b.id AS b FROM q a JOIN q b ON a.onstreet = b.onstreet AND a.direction IS NOT DISTINCT FROM b.direction
  AND ABS(a.w - b.w) = 300 AND a.start_postmile <= b.end_postmile AND b.start_postmile <= a.end_postmile),
reach AS (SELECT id AS event, id FROM q UNION SELECT r.event, l.b FROM reach r JOIN link l ON l.a = r.id),
own AS (SELECT id, MIN(event) AS event FROM reach GROUP BY id),
per AS (SELECT event, onstreet, direction, w, MIN(start_postmile) AS s, MAX(end_postmile) AS e, COUNT(*) AS queues,
               SUM(end_postmile - start_postmile) AS miles, MIN(min_speed) AS min_speed FROM q JOIN own USING (id) GROUP BY ALL)
SELECT onstreet, direction, to_timestamp(MIN(w)) AS first_window, ARG_MIN(s, w) AS first_postmile, to_timestamp(MAX(w)) AS last_window,
       MIN(s) AS start_postmile, MAX(e) AS end_postmile, CAST(SUM(queues) AS BIGINT) AS queues, MAX(miles) AS max_miles, MIN(min_speed) AS min_speed
FROM per GROUP BY event, onstreet, direction"""

DETECTOR_NEIGHBOUR_CHECK_SQL = f"""WITH {READINGS}, {_ONCE},
minute AS (SELECT link_id, date_and_time - (date_and_time % 60 + 60) % 60 AS w, AVG(speed) AS speed FROM once GROUP BY ALL HAVING isfinite(AVG(speed))),
place AS (SELECT DISTINCT link_id, onstreet, direction, postmile FROM highway_config WHERE config_id = (SELECT MAX(config_id) FROM highway_config)
  AND link_id IS NOT NULL AND onstreet IS NOT NULL AND direction IS NOT NULL AND postmile IS NOT NULL),
other AS (SELECT p.*, o.link_id AS near, o.postmile AS mile, o.postmile > p.postmile AS ahead
  FROM place p JOIN place o ON o.onstreet = p.onstreet AND o.direction = p.direction AND o.link_id <> p.link_id AND o.postmile <> p.postmile),
next AS (SELECT DISTINCT link_id, onstreet, direction, postmile, near FROM (
  SELECT *, RANK() OVER (PARTITION BY link_id, onstreet, direction, postmile, ahead ORDER BY ABS(mile - postmile)) AS r FROM other) WHERE r = 1),
diff AS (SELECT n.link_id, onstreet, direction, postmile, m.w, ANY_VALUE(m.speed) - AVG(o.speed) AS d
  FROM next n JOIN minute m ON m.link_id = n.link_id JOIN minute o ON o.link_id = n.near AND o.w = m.w GROUP BY ALL)
SELECT link_id, onstreet, direction, postmile, COUNT(*) AS minutes, ROUND(AVG(d), 6) AS mean_difference, ROUND(AVG(ABS(d)), 6) AS mean_abs_difference
FROM diff GROUP BY link_id, onstreet, direction, postmile"""

_KM = ("2 * 6371.0088 * ASIN(SQRT(POW(SIN(RADIANS({b}lat{m} - lat1) / 2), 2) "
       "+ COS(RADIANS(lat1)) * COS(RADIANS({b}lat{m})) * POW(SIN(RADIANS({b}lon{m} - lon1) / 2), 2)))")

CORRIDOR_TRAVEL_TIMES_SQL = f"""WITH {_ENDS},
ok AS (SELECT * FROM arterial_readings WHERE link_status = 'OK' AND speed > 0 AND isfinite(speed)),
latest AS (SELECT link_id, AVG(speed) AS speed FROM ok WHERE (link_id, date_and_time) IN (SELECT (link_id, MAX(date_and_time)) FROM ok GROUP BY link_id) GROUP BY link_id),
heard AS (SELECT DISTINCT request_id, link_id, lat, lon, speed FROM members JOIN latest USING (link_id) WHERE in_lat AND in_lon),
stop AS (SELECT request_id, AVG(speed) AS v, {_KM.format(b='h.', m='')} AS km, {_KM.format(b='', m='2')} AS length, h.lat, h.lon
  FROM heard h JOIN ends USING (request_id) GROUP BY request_id, h.lat, h.lon, lat1, lon1, lat2, lon2),
leg AS (SELECT request_id, km, v, length, LAG(km) OVER o AS km0, LAG(v) OVER o AS v0, LEAD(km) OVER o AS km1 FROM stop WINDOW o AS (PARTITION BY request_id ORDER BY km, lat, lon)),
drive AS (SELECT request_id, SUM(COALESCE((km - km0) / ((v + v0) / 2), km / v) + CASE WHEN km1 IS NULL THEN GREATEST(length - km, 0) / v ELSE 0 END) * 60 / 1.609344 AS minutes
  FROM leg GROUP BY request_id)
SELECT request_id, {_KM.format(b='', m='2')} AS length_km, (SELECT COUNT(DISTINCT link_id) FROM heard h WHERE h.request_id = e.request_id) AS sensors, minutes AS travel_minutes
FROM ends e LEFT JOIN drive USING (request_id)"""

LOCATED_READINGS_AS_OF_SQL = f"""WITH {READINGS}, {_INVENTORY},
newest AS (SELECT MAX(config_id) AS c FROM highway_config),
told AS (SELECT v_msgs.* FROM v_msgs, newest WHERE ok AND config_id >= c),
best AS (SELECT h.partition, h."offset", h.link_id, t.config_id, t.lat, t.lon, h.date_and_time, h.speed, ROW_NUMBER() OVER (
    PARTITION BY h.partition, h."offset" ORDER BY t.config_id DESC, t."timestamp" DESC, t.partition DESC, t."offset" DESC) AS rn
  FROM healthy h JOIN told t ON t.link_id = h.link_id AND epoch_us(t."timestamp") / 1e6 <= h.date_and_time)
SELECT * EXCLUDE (rn) FROM best WHERE rn = 1
UNION ALL
SELECT h.partition, h."offset", h.link_id, c, l.lat, l.lon, h.date_and_time, h.speed FROM healthy h JOIN locs l USING (link_id), newest
WHERE (h.partition, h."offset") NOT IN (SELECT (partition, "offset") FROM best)"""

STREAM_CONGESTION_ALERTS_SQL = f"""WITH speeds AS ({ROLLING_SPEED_SQL}),
marked AS (SELECT *, CASE WHEN isnan(speed) THEN NULL WHEN ROUND(speed, 6) < 35 THEN 1 WHEN ROUND(speed, 6) >= 45 THEN 0 END AS mark FROM speeds),
standing AS (SELECT *, COALESCE(LAST_VALUE(mark IGNORE NULLS) OVER (PARTITION BY sensorId, lat, lon ORDER BY batch_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS now FROM marked),
changes AS (SELECT *, LAG(now, 1, 0) OVER (PARTITION BY sensorId, lat, lon ORDER BY batch_id) AS before FROM standing)
SELECT batch_id, date_and_time, sensorId, lat, lon, CASE now WHEN 1 THEN 'congested' ELSE 'clear' END AS event, speed FROM changes WHERE now <> before"""
