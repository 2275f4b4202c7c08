"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each constant reads the tables as views under their own names (``capture_log``,
``stops``, ``routes``, ``trips``, ``stop_times``, ``rt_snapshots``, ``engine_outputs``)
and computes one job's full result with plain SQL, independently of the Spark code.
Timestamps are UTC.
"""

from __future__ import annotations

NS = "http://transit.example.org/kb/"

# Typed events of the capture log: split on single spaces, 4 fields with epoch seconds
# (microseconds kept, extra digits truncated) or 3 fields untimed; empty fields reject.
CAPTURE_EVENTS = r"""
capture_split AS (
  SELECT line_id, line, string_split(line, ' ') AS f FROM capture_log
),
capture_typed AS (
  SELECT line_id, line, f,
    CASE WHEN len(f) = 4 AND regexp_full_match(f[1], '[0-9]+(\.[0-9]+)?')
         THEN make_timestamp(CAST(split_part(f[1], '.', 1) AS BIGINT) * 1000000
              + CAST(rpad(substr(split_part(f[1], '.', 2), 1, 6), 6, '0') AS BIGINT)) END AS ts
  FROM capture_split
),
capture_events AS (
  SELECT line_id AS seq, ts,
    CASE WHEN len(f) = 4 THEN f[2] ELSE f[1] END AS s,
    CASE WHEN len(f) = 4 THEN f[3] ELSE f[2] END AS p,
    CASE WHEN len(f) = 4 THEN f[4] ELSE f[3] END AS o
  FROM capture_typed
  WHERE (len(f) = 3 OR (len(f) = 4 AND ts IS NOT NULL)) AND NOT list_contains(f, '')
),
events AS (
  SELECT seq, ts, s, p, o,
    CASE WHEN o LIKE 'http://%' OR o LIKE 'https://%' THEN 'iri'
         WHEN regexp_full_match(o, '-?[0-9]{1,18}') THEN 'integer' ELSE 'string' END AS o_kind,
    CASE WHEN regexp_full_match(o, '-?[0-9]{1,18}') THEN CAST(o AS BIGINT) END AS o_num
  FROM capture_events
)"""


def _window_triples(seconds: int, name: str = "wt") -> str:
    width = seconds * 1_000_000
    return f"""
{name} AS (
  SELECT DISTINCT make_timestamp((epoch_us(ts) // {width}) * {width}) AS window_start, s, p, o, o_kind, o_num
  FROM events WHERE ts IS NOT NULL AND o_kind = 'integer'
),
{name}_delays AS (SELECT window_start, s, o_num AS delay FROM {name} WHERE p = '{NS}hasDelay'),
{name}_arrivals AS (SELECT window_start, s, o_num AS arrival FROM {name} WHERE p = '{NS}hasArrived')"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


# Stop times typed and resolved: one row per (trip_id, integer sequence), newest value per property.
STOP_TIME_INDEX = rf"""
st_typed AS (
  SELECT trip_id, stop_id, line_no,
    CASE WHEN regexp_full_match(regexp_replace(stop_sequence, '^\s+|\s+$', '', 'g'), '-?[0-9]+')
         THEN TRY_CAST(regexp_replace(stop_sequence, '^\s+|\s+$', '', 'g') AS BIGINT) END AS seq,
    CASE WHEN regexp_full_match(regexp_replace(arrival_time, '^\s+|\s+$', '', 'g'), '[0-9]+:[0-9][0-9]:[0-9][0-9]')
         THEN CAST(split_part(regexp_replace(arrival_time, '^\s+|\s+$', '', 'g'), ':', 1) AS BIGINT) * 3600
            + CAST(split_part(regexp_replace(arrival_time, '^\s+|\s+$', '', 'g'), ':', 2) AS BIGINT) * 60
            + CAST(split_part(regexp_replace(arrival_time, '^\s+|\s+$', '', 'g'), ':', 3) AS BIGINT) END AS arr,
    CASE WHEN regexp_full_match(regexp_replace(departure_time, '^\s+|\s+$', '', 'g'), '[0-9]+:[0-9][0-9]:[0-9][0-9]')
         THEN CAST(split_part(regexp_replace(departure_time, '^\s+|\s+$', '', 'g'), ':', 1) AS BIGINT) * 3600
            + CAST(split_part(regexp_replace(departure_time, '^\s+|\s+$', '', 'g'), ':', 2) AS BIGINT) * 60
            + CAST(split_part(regexp_replace(departure_time, '^\s+|\s+$', '', 'g'), ':', 3) AS BIGINT) END AS dep,
    arrival_time, departure_time
  FROM stop_times
),
st_valid AS (SELECT * FROM st_typed WHERE seq IS NOT NULL AND trip_id IS NOT NULL),
st_index AS (
  SELECT '{NS}stoptime/' || trip_id || '_' || CAST(seq AS VARCHAR) AS stoptime,
         trip_id, '{NS}trip/' || trip_id AS trip, seq,
         arg_max(stop_id, line_no) AS stop_id,
         '{NS}stop/' || arg_max(stop_id, line_no) AS stop,
         arg_max(arr, line_no) AS arrival_secs,
         arg_max(dep, line_no) AS departure_secs
  FROM st_valid GROUP BY trip_id, seq
),
named_stops AS (SELECT '{NS}stop/' || stop_id AS stop, stop_name FROM stops WHERE stop_name IS NOT NULL),
profile AS (
  SELECT i.stoptime, i.trip, i.seq, i.stop, n.stop_name, i.arrival_secs
  FROM st_index i JOIN named_stops n ON i.stop = n.stop
)"""

# ---------------------------------------------------------------- capture log

CAPTURE_LOG_INGEST = _with(CAPTURE_EVENTS) + "SELECT seq, ts, s, p, o, o_kind, o_num FROM events"

CAPTURE_LINE_REJECTS = _with(CAPTURE_EVENTS) + """
SELECT line_id, line,
  CASE WHEN len(f) NOT IN (3, 4) THEN 'field_count'
       WHEN len(f) = 4 AND ts IS NULL THEN 'bad_time'
       ELSE 'empty_field' END AS reason
FROM capture_typed
WHERE line_id NOT IN (SELECT seq FROM events)"""

CAPTURE_DEDUP = _with(CAPTURE_EVENTS) + """
SELECT seq, ts, s, p, o FROM (
  SELECT *, row_number() OVER (PARTITION BY s, p, o ORDER BY ts ASC NULLS LAST, seq) AS rn FROM events
) WHERE rn = 1"""

CAPTURE_ORDER = _with(CAPTURE_EVENTS) + """
SELECT row_number() OVER (ORDER BY ts, s COLLATE "C", p COLLATE "C", o COLLATE "C", seq) AS position, seq
FROM events WHERE ts IS NOT NULL"""

CAPTURE_LIMIT = _with(CAPTURE_EVENTS) + f"""
, nth AS (
  SELECT seq FROM events WHERE p = '{NS}hasArrived' ORDER BY seq LIMIT 1 OFFSET 999
)
SELECT seq, ts, s, p, o FROM events
WHERE NOT EXISTS (SELECT 1 FROM nth) OR seq <= (SELECT seq FROM nth)"""

_EPOCH_TEXT = """CASE WHEN epoch_us(ts) % 1000000 = 0 THEN CAST(epoch_us(ts) // 1000000 AS VARCHAR)
       ELSE CAST(epoch_us(ts) // 1000000 AS VARCHAR) || '.' || lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0') END"""

CAPTURE_LOG_REWRITE = _with(CAPTURE_EVENTS) + f"""
SELECT row_number() OVER (ORDER BY ts, s COLLATE "C", p COLLATE "C", o COLLATE "C", seq) AS position,
       {_EPOCH_TEXT} || ' ' || s || ' ' || p || ' ' || o AS line
FROM events WHERE ts IS NOT NULL"""

_EVENT_FACT = """regexp_replace(regexp_replace(p, '^.*/', ''), '^.*:', '') || '(' ||
    replace(array_to_string(list_slice(string_split(s, '/'), -2, -1), '/'), '/', '') || ', ' || o || ').'"""

CAPTURE_WINDOW_SPLIT = _with(CAPTURE_EVENTS) + f"""
SELECT seq, (row_number() OVER (ORDER BY seq) - 1) // 1000 AS window_no, {_EVENT_FACT} AS fact
FROM events WHERE ts IS NOT NULL"""

TIME_WINDOW_FACT_EXPORT = _with(CAPTURE_EVENTS) + f"""
, tw AS (SELECT *, make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS window_start FROM events WHERE ts IS NOT NULL)
SELECT seq, window_start, dense_rank() OVER (ORDER BY window_start) - 1 AS window_no, {_EVENT_FACT} AS fact FROM tw"""

RATE_WINDOW_IDS = _with(CAPTURE_EVENTS) + """
SELECT seq, row_number() OVER (ORDER BY seq) // 3 AS window_id FROM events WHERE ts IS NOT NULL"""

RETIMED_EVENTS = _with(CAPTURE_EVENTS) + """
SELECT seq, make_timestamp(epoch_us(TIMESTAMP '2026-02-01 00:00:00') + row_number() OVER (ORDER BY seq) * 500000) AS ts
FROM events"""

LOG_REPLAY_PUBLISH = _with(CAPTURE_EVENTS) + """
SELECT seq, make_timestamp(epoch_us(TIMESTAMP '2026-02-01 00:00:00') + epoch_us(ts)
                           - (SELECT min(epoch_us(ts)) FROM events WHERE ts IS NOT NULL)) AS publish_at,
       to_json([s, p, o]) AS value
FROM events WHERE ts IS NOT NULL"""

# Windows opened by walking distinct times in order: the first time at least 60 s after the
# current window's opening time opens the next one.
ANCHORED_WINDOW_IDS = _with(CAPTURE_EVENTS) + """
, times AS (SELECT ts, row_number() OVER (ORDER BY ts) AS k FROM (SELECT DISTINCT ts FROM events WHERE ts IS NOT NULL)),
walk AS (
  SELECT k, ts, ts AS opened, 0 AS window_id FROM times WHERE k = 1
  UNION ALL
  SELECT t.k, t.ts,
         CASE WHEN epoch_us(t.ts) - epoch_us(w.opened) >= 60000000 THEN t.ts ELSE w.opened END,
         CASE WHEN epoch_us(t.ts) - epoch_us(w.opened) >= 60000000 THEN w.window_id + 1 ELSE w.window_id END
  FROM walk w JOIN times t ON t.k = w.k + 1
)
SELECT e.seq, CAST(w.window_id AS BIGINT) AS window_id FROM events e JOIN walk w ON e.ts = w.ts"""

# ---------------------------------------------------------------- windowed queries, 1 s windows

ARRIVALS_IN_WINDOW = _with(CAPTURE_EVENTS, _window_triples(1)) + \
    "SELECT window_start, s AS stoptime, arrival FROM wt_arrivals"

LARGE_DELAYS = _with(CAPTURE_EVENTS, _window_triples(1)) + \
    "SELECT window_start, s AS stoptime, delay FROM wt_delays WHERE delay > 30"

DELAYS_AND_ARRIVALS = _with(CAPTURE_EVENTS, _window_triples(1)) + """
SELECT window_start, s AS stoptime, delay AS value FROM wt_delays
UNION ALL SELECT window_start, s, arrival FROM wt_arrivals"""

DELAYS_AND_ARRIVALS_DISTINCT = _with(CAPTURE_EVENTS, _window_triples(1)) + """
SELECT window_start, s AS stoptime, delay AS value FROM wt_delays
UNION SELECT window_start, s, arrival FROM wt_arrivals"""

DELAYS_WITH_ARRIVAL = _with(CAPTURE_EVENTS, _window_triples(1)) + """
SELECT d.window_start, d.s AS stoptime, d.delay, a.arrival
FROM wt_delays d LEFT JOIN wt_arrivals a ON d.window_start = a.window_start AND d.s = a.s"""

DELAY_MINUTES = _with(CAPTURE_EVENTS, _window_triples(1)) + """
SELECT window_start, s AS stoptime,
       CASE WHEN delay >= 0 THEN delay // 60 ELSE -((-delay) // 60) END AS delay_min FROM wt_delays"""

DELAY_REPORT_COUNT = _with(CAPTURE_EVENTS, _window_triples(1)) + \
    "SELECT window_start, count(*) AS n FROM wt_delays GROUP BY window_start"

DELAYED_STOPTIME_COUNT = _with(CAPTURE_EVENTS, _window_triples(1)) + \
    "SELECT window_start, count(DISTINCT s) AS n FROM wt_delays GROUP BY window_start"

MAX_DELAY = _with(CAPTURE_EVENTS, _window_triples(1)) + \
    "SELECT window_start, max(delay) AS max_delay FROM wt_delays GROUP BY window_start"

DELAYS_IN_ORDER = _with(CAPTURE_EVENTS, _window_triples(1)) + """
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY delay, s COLLATE "C") AS position,
       s AS stoptime, delay FROM wt_delays"""

DELAY_RANK_SLOTS = _with(CAPTURE_EVENTS, _window_triples(1)) + """
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY delay DESC, s COLLATE "C") AS slot,
       s AS stoptime, delay FROM wt_delays"""

DELAYS_WITHOUT_ARRIVAL = _with(CAPTURE_EVENTS, _window_triples(1)) + """
SELECT window_start, s AS stoptime, delay FROM wt_delays d
WHERE NOT EXISTS (SELECT 1 FROM wt_arrivals a WHERE a.window_start = d.window_start AND a.s = d.s)"""

DELAYS_HAVING_ARRIVAL = _with(CAPTURE_EVENTS, _window_triples(1)) + """
SELECT window_start, s AS stoptime, delay FROM wt_delays d
WHERE EXISTS (SELECT 1 FROM wt_arrivals a WHERE a.window_start = d.window_start AND a.s = d.s)"""

DELAYS_WITH_STOP = _with(CAPTURE_EVENTS, _window_triples(1), STOP_TIME_INDEX) + """
SELECT d.window_start, d.s AS stoptime, i.stop, d.delay FROM wt_delays d JOIN st_index i ON d.s = i.stoptime"""

DELAYS_WITH_OPTIONAL_STOP = _with(CAPTURE_EVENTS, _window_triples(1), STOP_TIME_INDEX) + """
SELECT d.window_start, d.s AS stoptime, i.stop, d.delay FROM wt_delays d LEFT JOIN st_index i ON d.s = i.stoptime"""

DELAYED_TRIPS_AT_STOPS = _with(CAPTURE_EVENTS, _window_triples(1), STOP_TIME_INDEX) + """
SELECT DISTINCT d.window_start, pr.trip FROM wt_delays d JOIN profile pr ON d.s = pr.stoptime"""

# ---------------------------------------------------------------- 5 s and hourly windows

TRIPS_MAKING_UP_TIME = _with(CAPTURE_EVENTS, _window_triples(5), STOP_TIME_INDEX) + """
, d AS (SELECT w.window_start, w.s, w.delay, pr.trip, pr.seq, pr.stop_name FROM wt_delays w JOIN profile pr ON w.s = pr.stoptime)
SELECT a.window_start, a.stop_name, a.delay, b.stop_name AS next_stop_name, b.delay AS next_delay, a.seq, b.seq AS next_seq
FROM d a JOIN d b ON a.window_start = b.window_start AND a.trip = b.trip AND b.seq = a.seq + 1 AND b.delay < a.delay"""

LATE_ARRIVALS = _with(CAPTURE_EVENTS, _window_triples(5), STOP_TIME_INDEX) + """
SELECT w.window_start, pr.stop_name, w.arrival, pr.arrival_secs AS planned
FROM wt_arrivals w JOIN profile pr ON w.s = pr.stoptime
WHERE pr.arrival_secs IS NOT NULL AND w.arrival > pr.arrival_secs + 1000"""

LATE_ARRIVALS_SERVICE_DAY = _with(CAPTURE_EVENTS, _window_triples(5), STOP_TIME_INDEX) + """
, m AS (
  SELECT w.window_start, pr.stop_name, w.arrival AS a, pr.arrival_secs AS planned,
         CAST(timezone('America/Chicago', to_timestamp(w.arrival)) AS DATE) AS d
  FROM wt_arrivals w JOIN profile pr ON w.s = pr.stoptime WHERE pr.arrival_secs IS NOT NULL
),
c AS (
  SELECT *, epoch(timezone('America/Chicago', CAST(d - 1 AS TIMESTAMP)))::BIGINT AS m0,
            epoch(timezone('America/Chicago', CAST(d AS TIMESTAMP)))::BIGINT AS m1,
            epoch(timezone('America/Chicago', CAST(d + 1 AS TIMESTAMP)))::BIGINT AS m2
  FROM m
),
pick AS (
  SELECT *, CASE WHEN abs(a - m0 - planned) <= abs(a - m1 - planned) AND abs(a - m0 - planned) <= abs(a - m2 - planned) THEN m0
                 WHEN abs(a - m1 - planned) <= abs(a - m2 - planned) THEN m1 ELSE m2 END AS mid
  FROM c
)
SELECT window_start, stop_name, a - mid AS arrival_secs, planned FROM pick WHERE a - mid > planned + 1000"""

TRANSFER_OPPORTUNITIES = _with(CAPTURE_EVENTS, _window_triples(5), STOP_TIME_INDEX) + """
, x AS (SELECT w.window_start, w.s, w.arrival, pr.stop, pr.stop_name FROM wt_arrivals w JOIN profile pr ON w.s = pr.stoptime)
SELECT a.window_start, a.stop_name, a.arrival AS arrival1, b.arrival AS arrival2
FROM x a JOIN x b ON a.window_start = b.window_start AND a.stop = b.stop AND a.s <> b.s
WHERE b.arrival - a.arrival > 0 AND b.arrival - a.arrival < 500"""

ROUTE_WINDOW_DELAY_SUMMARY = _with(CAPTURE_EVENTS, _window_triples(3600), STOP_TIME_INDEX) + f"""
SELECT w.window_start, '{NS}route/' || t.route_id AS route, count(*) AS n_reports, count(DISTINCT w.s) AS n_stoptimes,
       max(w.delay) AS max_delay
FROM wt_delays w JOIN st_index i ON w.s = i.stoptime JOIN trips t ON t.trip_id = i.trip_id
WHERE t.route_id IS NOT NULL
GROUP BY 1, 2"""

STOP_WINDOW_ARRIVAL_COUNTS = _with(CAPTURE_EVENTS, _window_triples(3600), STOP_TIME_INDEX) + """
SELECT c.window_start, c.stop, n.stop_name, c.n FROM (
  SELECT w.window_start, i.stop, count(*) AS n FROM wt_arrivals w JOIN st_index i ON w.s = i.stoptime GROUP BY 1, 2
) c LEFT JOIN named_stops n ON c.stop = n.stop"""

WINDOW_COUNTS_WITH_EMPTY = _with(CAPTURE_EVENTS, _window_triples(60)) + """
, bounds AS (SELECT min(epoch_us(ts)) // 60000000 AS lo, max(epoch_us(ts)) // 60000000 AS hi FROM events WHERE ts IS NOT NULL),
grid AS (SELECT make_timestamp(k * 60000000) AS window_start FROM bounds, range(lo, hi + 1) r(k)),
counts AS (SELECT window_start, count(*) AS n FROM wt_delays GROUP BY 1)
SELECT g.window_start, coalesce(c.n, 0) AS n FROM grid g LEFT JOIN counts c USING (window_start)"""

SLIDING_MAX_DELAY = _with(CAPTURE_EVENTS) + f"""
, d AS (SELECT epoch_us(ts) // 1000000 AS sec, o_num FROM events
        WHERE ts IS NOT NULL AND p = '{NS}hasDelay' AND o_kind = 'integer')
SELECT make_timestamp((sec - k) * 1000000) AS window_start, max(o_num) AS max_delay
FROM d, range(0, 5) r(k) GROUP BY 1"""

# ---------------------------------------------------------------- timetable

STOP_LOOKUP = _with(STOP_TIME_INDEX) + "SELECT stoptime, stop FROM st_index"

PROPERTY_RESOLUTION = _with(STOP_TIME_INDEX) + """
SELECT trip_id, seq AS stop_sequence, r.stop_id, r.arrival_time, r.departure_time, r.line_no FROM (
  SELECT trip_id, seq, arg_max({'stop_id': stop_id, 'arrival_time': arrival_time,
                                'departure_time': departure_time, 'line_no': line_no}, line_no) AS r
  FROM st_valid GROUP BY trip_id, seq)"""

TIMETABLE_LOAD_VALIDATE = _with(STOP_TIME_INDEX) + """
SELECT line_no, trip_id, stop_id, seq AS stop_sequence, arr AS arrival_secs, dep AS departure_secs FROM st_valid"""

_INT_CODE = r"""CASE WHEN regexp_full_match(regexp_replace({c}, '^\s+|\s+$', '', 'g'), '-?[0-9]{{1,18}}')
         THEN CAST(CAST(regexp_replace({c}, '^\s+|\s+$', '', 'g') AS BIGINT) AS VARCHAR) END"""

GRAPH_TRIPLES = rf"""
graph_raw AS (
  SELECT '{NS}stop/' || stop_id AS s, '{NS}hasName' AS p, stop_name AS o, 'string' AS o_kind FROM stops
  UNION ALL SELECT '{NS}route/' || route_id, '{NS}hasName', route_short_name, 'string' FROM routes
  UNION ALL SELECT '{NS}route/' || route_id, '{NS}hasType', {_INT_CODE.format(c='route_type')}, 'integer' FROM routes
  UNION ALL SELECT '{NS}trip/' || trip_id, '{NS}isonRoute', '{NS}route/' || route_id, 'iri' FROM trips
  UNION ALL SELECT '{NS}trip/' || trip_id, '{NS}hasDirection', direction_id, 'string' FROM trips
  UNION ALL SELECT '{NS}trip/' || trip_id, '{NS}isAccessible', {_INT_CODE.format(c='wheelchair_accessible')}, 'integer' FROM trips
  UNION ALL SELECT trip, '{NS}hasStt', stoptime, 'iri' FROM st_index
  UNION ALL SELECT stoptime, '{NS}atStop', stop, 'iri' FROM st_index
  UNION ALL SELECT stoptime, '{NS}hasArrtime', CAST(arrival_secs AS VARCHAR), 'integer' FROM st_index
  UNION ALL SELECT stoptime, '{NS}hasDeptime', CAST(departure_secs AS VARCHAR), 'integer' FROM st_index
  UNION ALL SELECT stoptime, '{NS}isSeq', CAST(seq AS VARCHAR), 'integer' FROM st_index
),
graph AS (
  SELECT DISTINCT s, p, o, o_kind, CASE WHEN o_kind = 'integer' THEN CAST(o AS BIGINT) END AS o_num
  FROM graph_raw WHERE s IS NOT NULL AND o IS NOT NULL
)"""

TIMETABLE_GRAPH_BUILD = _with(STOP_TIME_INDEX, GRAPH_TRIPLES) + "SELECT s, p, o, o_kind, o_num FROM graph"

_ENTITY_CONST = """(split_part(substr({c}, {n}), '/', 1) || replace(substr(substr({c}, {n}),
     length(split_part(substr({c}, {n}), '/', 1)) + 2), '-', ''))"""

TIMETABLE_FACT_EXPORT = _with(STOP_TIME_INDEX, GRAPH_TRIPLES) + f"""
SELECT DISTINCT substr(p, {len(NS) + 1}) || '(' || {_ENTITY_CONST.format(c='s', n=len(NS) + 1)} || ', ' ||
  CASE WHEN o_kind = 'iri' THEN {_ENTITY_CONST.format(c='o', n=len(NS) + 1)}
       WHEN p = '{NS}hasName' THEN '"' || replace(replace(o, '\\', '\\\\'), '"', '\\"') || '"'
       ELSE o END || ').' AS fact
FROM graph"""

TIMETABLE_NTRIPLES_EXPORT = _with(STOP_TIME_INDEX, GRAPH_TRIPLES) + r"""
SELECT '<' || s || '> <' || p || '> ' ||
  CASE WHEN o_kind = 'iri' THEN '<' || o || '>'
       WHEN o_kind = 'integer' THEN '"' || o || '"^^<http://www.w3.org/2001/XMLSchema#integer>'
       ELSE '"' || replace(replace(replace(replace(o, '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r') || '"' END
  || ' .' AS line
FROM graph"""

TIMETABLE_TRIP_LIMIT = _with(
    "kept AS (SELECT trip_id FROM trips ORDER BY trip_id COLLATE \"C\" LIMIT 100)",
    STOP_TIME_INDEX.replace("FROM stop_times", "FROM stop_times WHERE trip_id IN (SELECT trip_id FROM kept)"),
    GRAPH_TRIPLES.replace("FROM trips", "FROM trips WHERE trip_id IN (SELECT trip_id FROM kept)"),
) + "SELECT s, p, o, o_kind, o_num FROM graph"

# ---------------------------------------------------------------- realtime snapshots

SNAPSHOT_EVENTS = f"""
ents AS (SELECT snapshot_id, fetched_at, header, unnest(entity) AS e FROM rt_snapshots),
upd AS (
  SELECT snapshot_id, fetched_at, header, e.trip_update.trip.trip_id AS trip_id,
         unnest(e.trip_update.stop_time_update) AS u
  FROM ents WHERE e.trip_update.trip.trip_id IS NOT NULL
),
delay_events AS (
  SELECT snapshot_id,
         make_timestamp(coalesce(header."timestamp" * 1000000, epoch_us(fetched_at))) AS ts,
         '{NS}stoptime/' || trip_id || '_' || CAST(u.stop_sequence AS VARCHAR) AS s,
         '{NS}hasDelay' AS p, CAST(u.arrival.delay AS VARCHAR) AS o, CAST(u.arrival.delay AS BIGINT) AS o_num
  FROM upd WHERE u.stop_sequence IS NOT NULL AND u.arrival.delay IS NOT NULL
),
arrival_events AS (
  SELECT snapshot_id, make_timestamp(e.vehicle."timestamp" * 1000000) AS ts,
         '{NS}stoptime/' || e.vehicle.trip.trip_id || '_' || CAST(e.vehicle.current_stop_sequence AS VARCHAR) AS s,
         '{NS}hasArrived' AS p, CAST(e.vehicle."timestamp" AS VARCHAR) AS o, e.vehicle."timestamp" AS o_num
  FROM ents
  WHERE e.vehicle.current_status = 1 AND e.vehicle.trip.trip_id IS NOT NULL
    AND e.vehicle.current_stop_sequence IS NOT NULL AND e.vehicle."timestamp" IS NOT NULL
)"""

SNAPSHOT_DELAY_EVENTS = _with(SNAPSHOT_EVENTS) + "SELECT * FROM delay_events"

SNAPSHOT_ARRIVAL_EVENTS = _with(SNAPSHOT_EVENTS) + "SELECT * FROM arrival_events"

SNAPSHOT_CAPTURE = _with(SNAPSHOT_EVENTS) + """
, firsts AS (
  SELECT s, p, o, min(ts) AS ts FROM (SELECT * FROM delay_events UNION ALL SELECT * FROM arrival_events) GROUP BY s, p, o
)
SELECT row_number() OVER (ORDER BY ts, s COLLATE "C", p COLLATE "C", o COLLATE "C") AS position,
  CASE WHEN epoch_us(ts) % 1000000 = 0 THEN CAST(epoch_us(ts) // 1000000 AS VARCHAR)
       ELSE CAST(epoch_us(ts) // 1000000 AS VARCHAR) || '.' || lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0') END
  || ' ' || s || ' ' || p || ' ' || o AS line
FROM firsts"""

SNAPSHOT_DELAYS_WITH_STOP = _with(SNAPSHOT_EVENTS, STOP_TIME_INDEX) + """
, w AS (SELECT DISTINCT make_timestamp((epoch_us(ts) // 1000000) * 1000000) AS window_start, s, o, o_num FROM delay_events)
SELECT w.window_start, w.s AS stoptime, i.stop, w.o_num AS delay FROM w JOIN st_index i ON w.s = i.stoptime"""

# ---------------------------------------------------------------- engine results

NORMALISED_RESULTS = r"""
eo AS (
  SELECT path, line_no, line, split_part(path, '/', 1) AS run, split_part(path, '/', 2) AS engine,
         regexp_extract(path, '^[^/]*/[^/]*/.*?[qQ]uery([0-9]{2})', 1) AS query,
         split_part(path, '/', 3) AS folder, split_part(path, '/', 4) AS file
  FROM engine_outputs
),
asp_body AS (
  SELECT *, lead(line) OVER (PARTITION BY path ORDER BY line_no) AS nxt,
         sum(CASE WHEN line = 'ANSWER' THEN 1 ELSE 0 END) OVER (PARTITION BY path ORDER BY line_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS window_id
  FROM eo WHERE engine = 'asp' AND line IS NOT NULL AND NOT starts_with(line, '%')
),
asp_facts AS (
  SELECT run, engine, query, window_id, unnest(string_split(coalesce(nxt, ''), ' ')) AS fact
  FROM asp_body WHERE line = 'ANSWER'
),
asp_rows AS (
  SELECT run, engine, query, CAST(window_id AS BIGINT) AS window_id,
         string_split(regexp_extract(fact, '^[A-Za-z_][A-Za-z0-9_]*\(([A-Za-z0-9_,\-]+)\)\.$', 1), ',') AS terms
  FROM asp_facts WHERE regexp_full_match(fact, '[A-Za-z_][A-Za-z0-9_]*\(([A-Za-z0-9_,\-]+)\)\.')
),
bind_rows AS (
  SELECT run, engine, query, CAST(NULL AS BIGINT) AS window_id,
         list_transform(list_filter(CASE WHEN contains(line, chr(9)) THEN string_split(line, chr(9))
                                         ELSE string_split(line, ' ') END, lambda x: x <> ''),
           lambda x: CASE WHEN regexp_full_match(x, '".*"\^\^<?http://www\.w3\.org/2001/XMLSchema#[A-Za-z]+>?')
                     THEN regexp_extract(x, '^"(.*)"\^\^', 1)
                     ELSE replace(array_to_string(list_slice(string_split(x, '/'), -2, -1), '/'), '/', '') END) AS terms
  FROM eo WHERE engine IN ('cqels', 'csparql') AND contains(line, 'http')
),
spark_folders AS (
  SELECT run, query, folder, dense_rank() OVER (PARTITION BY run, query
           ORDER BY CAST(regexp_extract(folder, '-([0-9]+)$', 1) AS BIGINT)) - 1 AS window_id
  FROM (SELECT DISTINCT run, query, folder FROM eo WHERE engine = 'spark')
),
spark_done AS (SELECT DISTINCT run, query, folder FROM eo WHERE engine = 'spark' AND file = '_SUCCESS'),
spark_rows AS (
  SELECT e.run, e.engine, e.query, CAST(f.window_id AS BIGINT) AS window_id,
         list_transform(string_split(regexp_extract(e.line, '^List\((.*)\)$', 1), ', '),
           lambda x: CASE WHEN regexp_full_match(x, '".*"\^\^<?http://www\.w3\.org/2001/XMLSchema#[A-Za-z]+>?')
                     THEN regexp_extract(x, '^"(.*)"\^\^', 1)
                     ELSE replace(array_to_string(list_slice(string_split(x, '/'), -2, -1), '/'), '/', '') END) AS terms
  FROM eo e JOIN spark_done d USING (run, query, folder) JOIN spark_folders f USING (run, query, folder)
  WHERE e.engine = 'spark' AND e.file <> '_SUCCESS' AND regexp_full_match(e.line, 'List\((.*)\)')
),
normalised AS (
  SELECT * FROM asp_rows UNION ALL SELECT * FROM bind_rows UNION ALL SELECT * FROM spark_rows
),
answered AS (
  SELECT DISTINCT run, query, engine FROM eo WHERE engine <> 'spark'
  UNION SELECT DISTINCT run, query, engine FROM eo WHERE engine = 'spark' AND file = '_SUCCESS'
),
pairs AS (
  SELECT a.run, a.query, a.engine AS engine_a, b.engine AS engine_b
  FROM answered a JOIN answered b ON a.run = b.run AND a.query = b.query AND a.engine < b.engine
),
counts AS (SELECT run, query, engine, terms, count(*) AS n FROM normalised GROUP BY ALL),
side AS (
  SELECT p.run, p.query, p.engine_a, p.engine_b, c.terms, c.n AS n_a, 0 AS n_b
  FROM pairs p JOIN counts c ON c.run = p.run AND c.query = p.query AND c.engine = p.engine_a
  UNION ALL
  SELECT p.run, p.query, p.engine_a, p.engine_b, c.terms, 0, c.n
  FROM pairs p JOIN counts c ON c.run = p.run AND c.query = p.query AND c.engine = p.engine_b
),
pair_terms AS (SELECT run, query, engine_a, engine_b, terms, sum(n_a) AS n_a, sum(n_b) AS n_b FROM side GROUP BY ALL)"""

RESULT_NORMALISE = _with(NORMALISED_RESULTS) + "SELECT run, engine, query, window_id, terms FROM normalised"

RESULT_COMPARE = _with(NORMALISED_RESULTS) + """
SELECT run, query, engine_a, engine_b, terms, CAST(n_a AS BIGINT) AS n_a, CAST(n_b AS BIGINT) AS n_b
FROM pair_terms WHERE n_a <> n_b"""

CROSS_ENGINE_AGREEMENT = _with(NORMALISED_RESULTS) + """
, per_run AS (
  SELECT run, query, engine_a, engine_b, sum(least(n_a, n_b)) AS same,
         sum(n_a - least(n_a, n_b)) AS only_a, sum(n_b - least(n_a, n_b)) AS only_b
  FROM pair_terms GROUP BY ALL
)
SELECT p.query, p.engine_a, p.engine_b, count(*) AS n_runs,
       CAST(coalesce(sum(same), 0) AS BIGINT) AS n_same, CAST(coalesce(sum(only_a), 0) AS BIGINT) AS n_only_a,
       CAST(coalesce(sum(only_b), 0) AS BIGINT) AS n_only_b
FROM pairs p LEFT JOIN per_run r USING (run, query, engine_a, engine_b)
GROUP BY p.query, p.engine_a, p.engine_b"""

DELAY_REPORT_BAG_COUNT = _with(CAPTURE_EVENTS) + f"""
SELECT make_timestamp((epoch_us(ts) // 1000000) * 1000000) AS window_start, count(*) AS n
FROM events WHERE ts IS NOT NULL AND p = '{NS}hasDelay' AND o_kind = 'integer' GROUP BY 1"""

TIMETABLE_REJECTS = _with(STOP_TIME_INDEX) + """
SELECT 'stop_times' AS "table", line_no,
       CASE WHEN trip_id IS NULL THEN 'missing_trip_id' ELSE 'bad_stop_sequence' END AS reason
FROM st_typed WHERE trip_id IS NULL OR seq IS NULL
UNION ALL SELECT 'stops', NULL, 'missing_key' FROM stops WHERE stop_id IS NULL
UNION ALL SELECT 'routes', NULL, 'missing_key' FROM routes WHERE route_id IS NULL
UNION ALL SELECT 'trips', NULL, 'missing_key' FROM trips WHERE trip_id IS NULL OR route_id IS NULL"""


# ---------------------------------------------------------------- triple messages (final results of the streams)

# Valid messages are JSON arrays of exactly three JSON strings; the receive time is the event time.
_JSON_STRING = r'"(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*"'
_WS = r"[ \t\n\r]*"
TRIPLE_MESSAGE_PATTERN = (_WS + r"\[" + _WS + _JSON_STRING + _WS + "," + _WS + _JSON_STRING + _WS + "," + _WS
                          + _JSON_STRING + _WS + r"\]" + _WS)

MESSAGE_EVENTS = f"""
message_events AS (
  SELECT "partition", "offset", make_timestamp(epoch_us(received_at)) AS ts,
         json_extract_string(value, '$[0]') AS s, json_extract_string(value, '$[1]') AS p,
         json_extract_string(value, '$[2]') AS o
  FROM triple_messages WHERE regexp_full_match(value, '{TRIPLE_MESSAGE_PATTERN.replace("'", "''")}')
),
events AS (
  SELECT "partition", "offset", ts, s, p, o,
    CASE WHEN o LIKE 'http://%' OR o LIKE 'https://%' THEN 'iri'
         WHEN regexp_full_match(o, '-?[0-9]{{1,18}}') THEN 'integer' ELSE 'string' END AS o_kind,
    CASE WHEN regexp_full_match(o, '-?[0-9]{{1,18}}') THEN CAST(o AS BIGINT) END AS o_num
  FROM message_events
)"""


def _over_messages(sql: str) -> str:
    """The same query with message events (time = receive time) in place of capture events."""
    return sql.replace(CAPTURE_EVENTS, MESSAGE_EVENTS, 1)


MESSAGE_STREAM_INGEST = _with(MESSAGE_EVENTS) + 'SELECT "partition", "offset", ts, s, p, o, o_kind, o_num FROM events'

SNAPSHOT_CAPTURE_STREAM = _with(SNAPSHOT_EVENTS) + "SELECT * FROM delay_events UNION ALL SELECT * FROM arrival_events"

STREAM_DELAYS_WITH_STOP = _over_messages(DELAYS_WITH_STOP)
STREAM_DELAYS_WITH_ARRIVAL = _over_messages(DELAYS_WITH_ARRIVAL)
STREAM_DELAY_REPORT_COUNT = _over_messages(DELAY_REPORT_COUNT)
STREAM_DELAYED_STOPTIME_COUNT = _over_messages(DELAYED_STOPTIME_COUNT)
STREAM_DELAYS_IN_ORDER = _over_messages(DELAYS_IN_ORDER)
STREAM_TRIPS_MAKING_UP_TIME = _over_messages(TRIPS_MAKING_UP_TIME)
STREAM_LATE_ARRIVALS = _over_messages(LATE_ARRIVALS)
STREAM_TRANSFER_OPPORTUNITIES = _over_messages(TRANSFER_OPPORTUNITIES)
STREAM_DELAY_RANK_SLOTS = _over_messages(DELAY_RANK_SLOTS)
STREAM_DELAYS_WITHOUT_ARRIVAL = _over_messages(DELAYS_WITHOUT_ARRIVAL)
STREAM_MAX_DELAY = _over_messages(MAX_DELAY)
STREAM_ROUTE_DELAY_SUMMARY = _over_messages(ROUTE_WINDOW_DELAY_SUMMARY)

# Events with the service day whose planned time is nearest: a visit is the first arrival of a stop time and day.
VISITS = f"""
at_time AS (
  SELECT e.s, e.seq, e.ts, e.o_num, e.p = '{NS}hasArrived' AS arrived, i.arrival_secs AS planned,
         CASE WHEN e.p = '{NS}hasArrived' THEN CASE WHEN e.o_num BETWEEN 0 AND 253370764800 THEN e.o_num * 1000000 END
              ELSE epoch_us(e.ts) END AS micros
  FROM events e JOIN st_index i ON e.s = i.stoptime
  WHERE e.o_kind = 'integer' AND e.p IN ('{NS}hasArrived', '{NS}hasDelay') AND i.arrival_secs IS NOT NULL
),
candidates AS (
  SELECT *, unnest([-1, 0, 1]) AS k, CAST(timezone('America/Chicago', to_timestamp(micros / 1000000)) AS DATE) AS d
  FROM at_time WHERE micros <= 253370764800000000
),
midnights AS (
  SELECT *, d + CAST(k AS INTEGER) AS service_date,
         epoch(timezone('America/Chicago', CAST(d + CAST(k AS INTEGER) AS TIMESTAMP)))::BIGINT AS midnight FROM candidates
),
with_day AS (
  SELECT * FROM midnights
  QUALIFY row_number() OVER (PARTITION BY s, seq, arrived ORDER BY abs(micros - (midnight + planned) * 1000000), k) = 1
),
visits AS (
  SELECT s, service_date, min(o_num) AS arrival, min(o_num - midnight - planned) AS lateness
  FROM with_day WHERE arrived GROUP BY s, service_date
)"""

ROUTE_PUNCTUALITY = _with(CAPTURE_EVENTS, STOP_TIME_INDEX, VISITS) + f"""
SELECT '{NS}route/' || t.route_id AS route, v.service_date, count(*) AS n_visits,
       count(*) FILTER (abs(v.lateness) <= 1000) AS n_on_time, avg(v.lateness) AS avg_lateness
FROM visits v JOIN st_index i ON v.s = i.stoptime JOIN trips t ON t.trip_id = i.trip_id
WHERE t.route_id IS NOT NULL GROUP BY 1, 2"""

DELAY_FORECAST_ERROR = _with(CAPTURE_EVENTS, STOP_TIME_INDEX, VISITS) + """
SELECT v.s AS stoptime, v.service_date, v.lateness, r.ts AS reported_at, r.o_num AS forecast, r.o_num - v.lateness AS error
FROM visits v LEFT JOIN (SELECT * FROM with_day WHERE NOT arrived) r
  ON v.s = r.s AND v.service_date = r.service_date AND r.micros <= v.arrival * 1000000
QUALIFY row_number() OVER (PARTITION BY v.s, v.service_date ORDER BY r.micros DESC NULLS LAST, r.seq DESC) = 1"""

# Stop times of the trips that ran, as late as at the nearest visited stop time.
RUNS = """
ran AS (SELECT DISTINCT i.trip_id, v.service_date FROM visits v JOIN st_index i ON v.s = i.stoptime),
served AS (
  SELECT r.service_date, i.*, v.lateness FROM ran r JOIN st_index i ON r.trip_id = i.trip_id
  LEFT JOIN visits v ON v.s = i.stoptime AND v.service_date = r.service_date
),
nearest AS (
  SELECT a.*, (SELECT arg_max(b.lateness, b.seq) FROM served b WHERE b.trip_id = a.trip_id AND b.service_date = a.service_date
                 AND b.seq <= a.seq AND b.lateness IS NOT NULL) AS before,
              (SELECT arg_min(b.lateness, b.seq) FROM served b WHERE b.trip_id = a.trip_id AND b.service_date = a.service_date
                 AND b.seq > a.seq AND b.lateness IS NOT NULL) AS after
  FROM served a
)"""

TIMETABLE_AS_RUN = _with(CAPTURE_EVENTS, STOP_TIME_INDEX, VISITS, RUNS) + """
SELECT service_date, trip, stoptime, stop, seq, arrival_secs + coalesce(before, after) AS arrival,
       departure_secs + coalesce(before, after) AS departure, lateness IS NOT NULL AS observed FROM nearest"""

MISSED_CONNECTIONS = _with(CAPTURE_EVENTS, STOP_TIME_INDEX, VISITS, RUNS) + """
, ends AS (SELECT trip_id, min(seq) AS first, max(seq) AS last FROM st_index GROUP BY trip_id),
calls AS (SELECT n.*, e.first, e.last, coalesce(n.before, n.after) AS late FROM nearest n JOIN ends e ON n.trip_id = e.trip_id)
SELECT x.stop, count(*) AS n_planned, count(*) FILTER (x.arrival_secs + x.late > y.departure_secs + y.late) AS n_missed
FROM calls x JOIN calls y ON x.stop = y.stop AND x.service_date = y.service_date AND x.trip_id <> y.trip_id
WHERE y.departure_secs - x.arrival_secs BETWEEN 1 AND 499 AND x.seq > x.first AND y.seq < y.last GROUP BY x.stop"""

BENCHMARK_SCALE_UP = _with(CAPTURE_EVENTS) + f"""
SELECT c AS copy, seq, ts, CASE WHEN starts_with(s, '{NS}stoptime/') THEN replace(s[:{len(NS) + 9}], 'stoptime/', 'stoptime/' || c || '-')
         || s[{len(NS) + 10}:] ELSE c || '-' || s END AS s, p, o
FROM events, range(3) r(c)"""

DELAY_HISTORY = _with(CAPTURE_EVENTS) + f"""
, reports AS (
  SELECT s, ts, o_num FROM events WHERE ts IS NOT NULL AND p = '{NS}hasDelay' AND o_kind = 'integer'
  QUALIFY row_number() OVER (PARTITION BY s, ts ORDER BY seq DESC) = 1
),
marked AS (SELECT *, CASE WHEN o_num = lag(o_num) OVER (PARTITION BY s ORDER BY ts) THEN 0 ELSE 1 END AS new FROM reports),
periods AS (SELECT *, sum(new) OVER (PARTITION BY s ORDER BY ts) AS period FROM marked),
merged AS (SELECT s, period, min(ts) AS valid_from, min(o_num) AS delay, count(*) AS n_reports FROM periods GROUP BY s, period)
SELECT s AS stoptime, valid_from, lead(valid_from) OVER (PARTITION BY s ORDER BY period) AS valid_to, delay, n_reports FROM merged"""

FEED_TIMETABLE_CHECK = _with(STOP_TIME_INDEX) + """
, entities AS (SELECT snapshot_id, unnest(entity) AS e, generate_subscripts(entity, 1) - 1 AS entity_no FROM rt_snapshots),
refs AS (
  SELECT snapshot_id, entity_no, update_no, trip_id, u.stop_sequence AS stop_sequence, u.stop_id AS stop_id FROM (
    SELECT snapshot_id, entity_no, e.trip_update.trip.trip_id AS trip_id, unnest(e.trip_update.stop_time_update) AS u,
           generate_subscripts(e.trip_update.stop_time_update, 1) - 1 AS update_no FROM entities)
  UNION ALL
  SELECT snapshot_id, entity_no, NULL, e.vehicle.trip.trip_id, e.vehicle.current_stop_sequence, e.vehicle.stop_id
  FROM entities WHERE e.vehicle IS NOT NULL
),
resolved AS (SELECT trip_id, seq, arg_max_null(stop_id, line_no) AS stop_id FROM st_valid GROUP BY trip_id, seq)
SELECT * FROM (
  SELECT r.*, CASE WHEN r.trip_id IS NULL THEN 'no_trip'
                   WHEN r.trip_id NOT IN (SELECT trip_id FROM resolved) THEN 'unknown_trip'
                   WHEN r.stop_sequence IS NULL THEN 'no_sequence'
                   WHEN t.trip_id IS NULL THEN 'unknown_stop_time'
                   WHEN r.stop_id IS NOT NULL AND r.stop_id IS DISTINCT FROM t.stop_id THEN 'wrong_stop' END AS problem
  FROM refs r LEFT JOIN resolved t ON r.trip_id = t.trip_id AND r.stop_sequence = t.seq
) WHERE problem IS NOT NULL"""

# The newest and the first value that the rows of a stop time give for each property.
TIMETABLE_EDITION_DIFF = _with(STOP_TIME_INDEX) + f"""
, resolved AS (
  SELECT stoptime, p, new, old FROM (
    SELECT '{NS}stoptime/' || trip_id || '_' || CAST(seq AS VARCHAR) AS stoptime,
           arg_max(stop_id, line_no) AS stop1, arg_min(stop_id, line_no) AS stop0,
           arg_max(arr, line_no) AS arr1, arg_min(arr, line_no) AS arr0,
           arg_max(dep, line_no) AS dep1, arg_min(dep, line_no) AS dep0
    FROM st_valid GROUP BY trip_id, seq
  ), LATERAL (VALUES ('atStop', '{NS}stop/' || stop1, '{NS}stop/' || stop0),
                     ('hasArrtime', CAST(arr1 AS VARCHAR), CAST(arr0 AS VARCHAR)),
                     ('hasDeptime', CAST(dep1 AS VARCHAR), CAST(dep0 AS VARCHAR))) AS t(p, new, old)
  WHERE new <> old
)
SELECT '{NS}' AS graph, stoptime AS s, '{NS}' || p AS p, new AS o FROM resolved
UNION ALL SELECT '{NS}original', stoptime, '{NS}' || p, old FROM resolved"""

_SHORT = "replace(array_to_string(list_slice(string_split({0}, '/'), -2, -1), '/'), '/', '')"


def _numbered(number: int, sql: str, *columns: str) -> str:
    terms = ", ".join(_SHORT.format(c) if c in ("stoptime", "stop", "trip") else f"CAST({c} AS VARCHAR)" for c in columns)
    return f"SELECT '{number:02d}' AS query, window_start, [{terms}] AS terms FROM ({sql})"


QUERY_SUITE_RUN = " UNION ALL ".join([
    _numbered(1, ARRIVALS_IN_WINDOW, "stoptime", "arrival"),
    _numbered(2, LARGE_DELAYS, "stoptime", "delay"),
    _numbered(3, DELAYS_AND_ARRIVALS, "stoptime", "value"),
    _numbered(4, DELAYS_WITH_ARRIVAL, "stoptime", "delay", "arrival"),
    _numbered(5, DELAY_MINUTES, "stoptime", "delay_min"),
    _numbered(6, DELAY_MINUTES, "stoptime", "delay_min"),
    _numbered(7, DELAY_REPORT_COUNT, "n"),
    _numbered(8, DELAYED_STOPTIME_COUNT, "n"),
    _numbered(9, MAX_DELAY, "max_delay"),
    _numbered(10, DELAYS_IN_ORDER, "stoptime", "delay"),
    _numbered(11, DELAYS_WITH_STOP, "stoptime", "stop", "delay"),
    _numbered(12, DELAYS_WITH_OPTIONAL_STOP, "stoptime", "stop", "delay"),
    _numbered(13, TRIPS_MAKING_UP_TIME, "stop_name", "delay", "next_stop_name", "next_delay", "seq", "next_seq"),
    _numbered(14, LATE_ARRIVALS, "stop_name", "arrival", "planned"),
    _numbered(15, TRANSFER_OPPORTUNITIES, "stop_name", "arrival1", "arrival2"),
    _numbered(16, DELAYED_TRIPS_AT_STOPS, "trip"),
])

STREAM_CURRENT_DELAYS = _with(MESSAGE_EVENTS, STOP_TIME_INDEX) + f"""
SELECT r.s AS stoptime, i.stop, r.o_num AS delay, r.ts AS updated_at
FROM (SELECT * FROM events WHERE p = '{NS}hasDelay' AND o_kind = 'integer'
      QUALIFY row_number() OVER (PARTITION BY s ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1) r
LEFT JOIN st_index i ON r.s = i.stoptime"""

STREAM_EVENT_DEDUP = _with(MESSAGE_EVENTS) + """
SELECT "partition", "offset", ts, s, p, o, o_kind, o_num FROM events
QUALIFY row_number() OVER (PARTITION BY s, p, o ORDER BY ts, "partition", "offset") = 1"""

USER_STREAM_QUERY = _with(MESSAGE_EVENTS, STOP_TIME_INDEX) + f"""
SELECT r.window_start, r.s AS stoptime, n.stop_name, r.o AS occupancy
FROM (SELECT DISTINCT date_trunc('second', ts) AS window_start, s, o FROM events WHERE p = '{NS}hasOccupancy') r
LEFT JOIN st_index i ON r.s = i.stoptime LEFT JOIN named_stops n ON i.stop = n.stop"""

# Query name -> reference SQL, for the jobs whose full result the SQL states.
BY_QUERY = {
    "capture_log_ingest": CAPTURE_LOG_INGEST,
    "capture_line_rejects": CAPTURE_LINE_REJECTS,
    "capture_dedup": CAPTURE_DEDUP,
    "capture_order": CAPTURE_ORDER,
    "capture_limit": CAPTURE_LIMIT,
    "capture_log_rewrite": CAPTURE_LOG_REWRITE,
    "capture_window_split": CAPTURE_WINDOW_SPLIT,
    "time_window_fact_export": TIME_WINDOW_FACT_EXPORT,
    "rate_window_ids": RATE_WINDOW_IDS,
    "retimed_events": RETIMED_EVENTS,
    "log_replay_publish": LOG_REPLAY_PUBLISH,
    "anchored_window_ids": ANCHORED_WINDOW_IDS,
    "arrivals_in_window": ARRIVALS_IN_WINDOW,
    "large_delays": LARGE_DELAYS,
    "delays_and_arrivals": DELAYS_AND_ARRIVALS,
    "delays_and_arrivals_distinct": DELAYS_AND_ARRIVALS_DISTINCT,
    "delays_with_arrival": DELAYS_WITH_ARRIVAL,
    "delay_minutes": DELAY_MINUTES,
    "delay_report_count": DELAY_REPORT_COUNT,
    "delayed_stoptime_count": DELAYED_STOPTIME_COUNT,
    "max_delay": MAX_DELAY,
    "delays_in_order": DELAYS_IN_ORDER,
    "delay_rank_slots": DELAY_RANK_SLOTS,
    "delays_without_arrival": DELAYS_WITHOUT_ARRIVAL,
    "delays_having_arrival": DELAYS_HAVING_ARRIVAL,
    "delays_with_stop": DELAYS_WITH_STOP,
    "delays_with_optional_stop": DELAYS_WITH_OPTIONAL_STOP,
    "delayed_trips_at_stops": DELAYED_TRIPS_AT_STOPS,
    "trips_making_up_time": TRIPS_MAKING_UP_TIME,
    "late_arrivals": LATE_ARRIVALS,
    "late_arrivals_service_day": LATE_ARRIVALS_SERVICE_DAY,
    "transfer_opportunities": TRANSFER_OPPORTUNITIES,
    "route_window_delay_summary": ROUTE_WINDOW_DELAY_SUMMARY,
    "stop_window_arrival_counts": STOP_WINDOW_ARRIVAL_COUNTS,
    "window_counts_with_empty": WINDOW_COUNTS_WITH_EMPTY,
    "sliding_max_delay": SLIDING_MAX_DELAY,
    "stop_lookup": STOP_LOOKUP,
    "property_resolution": PROPERTY_RESOLUTION,
    "timetable_load_validate": TIMETABLE_LOAD_VALIDATE,
    "timetable_graph_build": TIMETABLE_GRAPH_BUILD,
    "timetable_trip_limit": TIMETABLE_TRIP_LIMIT,
    "timetable_fact_export": TIMETABLE_FACT_EXPORT,
    "timetable_ntriples_export": TIMETABLE_NTRIPLES_EXPORT,
    "snapshot_delay_events": SNAPSHOT_DELAY_EVENTS,
    "snapshot_arrival_events": SNAPSHOT_ARRIVAL_EVENTS,
    "snapshot_capture": SNAPSHOT_CAPTURE,
    "snapshot_delays_with_stop": SNAPSHOT_DELAYS_WITH_STOP,
    "result_normalise": RESULT_NORMALISE,
    "result_compare": RESULT_COMPARE,
    "cross_engine_agreement": CROSS_ENGINE_AGREEMENT,
    "message_stream_ingest": MESSAGE_STREAM_INGEST,
    "snapshot_capture_stream": SNAPSHOT_CAPTURE_STREAM,
    "stream_delays_with_stop": STREAM_DELAYS_WITH_STOP,
    "stream_delays_with_arrival": STREAM_DELAYS_WITH_ARRIVAL,
    "stream_delay_report_count": STREAM_DELAY_REPORT_COUNT,
    "stream_delayed_stoptime_count": STREAM_DELAYED_STOPTIME_COUNT,
    "stream_delays_in_order": STREAM_DELAYS_IN_ORDER,
    "stream_trips_making_up_time": STREAM_TRIPS_MAKING_UP_TIME,
    "stream_late_arrivals": STREAM_LATE_ARRIVALS,
    "stream_transfer_opportunities": STREAM_TRANSFER_OPPORTUNITIES,
    "stream_delay_rank_slots": STREAM_DELAY_RANK_SLOTS,
    "stream_delays_without_arrival": STREAM_DELAYS_WITHOUT_ARRIVAL,
    "stream_max_delay": STREAM_MAX_DELAY,
    "stream_route_delay_summary": STREAM_ROUTE_DELAY_SUMMARY,
    "delay_report_bag_count": DELAY_REPORT_BAG_COUNT,
    "route_punctuality": ROUTE_PUNCTUALITY,
    "delay_forecast_error": DELAY_FORECAST_ERROR,
    "timetable_as_run": TIMETABLE_AS_RUN,
    "missed_connections": MISSED_CONNECTIONS,
    "benchmark_scale_up": BENCHMARK_SCALE_UP,
    "delay_history": DELAY_HISTORY,
    "feed_timetable_check": FEED_TIMETABLE_CHECK,
    "timetable_edition_diff": TIMETABLE_EDITION_DIFF,
    "query_suite_run": QUERY_SUITE_RUN,
    "stream_current_delays": STREAM_CURRENT_DELAYS,
    "stream_event_dedup": STREAM_EVENT_DEDUP,
    "user_stream_query": USER_STREAM_QUERY,
}

# Queries whose jobs run as streams (bounded replays); the rest are batch jobs.
STREAMING = {"message_stream_ingest", "snapshot_capture_stream", "stream_delays_with_stop",
             "stream_delays_with_arrival", "stream_delay_report_count", "stream_delayed_stoptime_count",
             "stream_delays_in_order", "stream_trips_making_up_time", "stream_late_arrivals",
             "stream_transfer_opportunities", "stream_delay_rank_slots", "stream_delays_without_arrival",
             "stream_max_delay", "stream_route_delay_summary", "stream_current_delays", "stream_event_dedup",
             "user_stream_query"}
