"""DuckDB fragments shared by the plain SQL statements of several jobs.

Upper-case names are common table expressions. The functions build scalar expressions.
"""

from sensorloom.schemas import SENSORS


def floor_to(value: str, width: int) -> str:
    """Return SQL that rounds `value` down to a multiple of `width`."""
    return f"(({value}) - (({value}) % {width} + {width}) % {width})"


def day(epoch_ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a UTC date."""
    return f"CAST(epoch_ms({epoch_ms}) AS DATE)"


def ms_to_cs(gap_ms: str) -> str:
    """Return SQL that converts milliseconds to centiseconds, rounding half up."""
    return f"CAST(floor(({gap_ms} + 5) / 10) AS BIGINT)"


def format_hundredths(number: str) -> str:
    """Return SQL that renders hundredths in the published format, such as '006.50'."""
    digits = f"printf('%03d.%02d', abs({number}) // 100, abs({number}) % 100)"
    return f"if(({number}) < 0, '-', '') || {digits}"


def counters(
    source: str = "records", order: str = "arrival_ms, sensor, seq", start: str = ""
) -> str:
    """Build the `counters` CTE: `source` with gap_ms, burst_no, record_count and elapsed_cs."""
    time_col = order.split(",")[0]
    start = (
        start
        or "(SELECT '' user_id, 0 record_count, 0 elapsed_cs, 0 prev_ms WHERE false)"
    )
    return f"""
gaps AS (
    SELECT r.*, s.record_count AS saved_count, s.elapsed_cs AS saved_cs,
        {time_col} - coalesce(lag({time_col}) OVER (PARTITION BY user_id ORDER BY {order}), s.prev_ms)
            AS gap_ms
    FROM {source} r LEFT JOIN {start} s USING (user_id)
), numbered AS (
    SELECT *, 1 + count(*) FILTER (gap_ms >= 5000) OVER (PARTITION BY user_id ORDER BY {order})
        AS burst_no
    FROM gaps
), counters AS (
    SELECT *,
        if(burst_no = 1, coalesce(saved_count, 0), -1) + row_number() OVER burst AS record_count,
        CAST(if(burst_no = 1, coalesce(saved_cs, 0), 0)
            + sum(if(gap_ms < 5000, {ms_to_cs("gap_ms")}, 0)) OVER burst AS BIGINT) AS elapsed_cs
    FROM numbered WINDOW burst AS (PARTITION BY user_id, burst_no ORDER BY {order})
)"""


_FEEDS = " UNION ALL ".join(
    f"SELECT '{sensor}' AS sensor, * FROM {sensor}" for sensor in SENSORS
)

READINGS = f"""
readings AS (
    SELECT sensor, seq, user_id, time_ms,
        coalesce(session_id, if(time_ms IS NULL, NULL, '')) AS session_id, vals, arrival_ms
    FROM ({_FEEDS})
), sightings AS (
    SELECT * FROM readings WHERE user_id IS NOT NULL
), records AS (
    SELECT * FROM sightings WHERE time_ms IS NOT NULL
)"""

COUNTERS = f"{READINGS}, {counters()}"

BURSTS = f"""{COUNTERS}, bursts AS (
    SELECT user_id, burst_no, min(arrival_ms) AS start_ms, max(arrival_ms) AS end_ms,
        count(*) AS n_records, count(DISTINCT session_id) AS n_sessions,
        max(elapsed_cs) AS elapsed_cs,
        last(session_id ORDER BY arrival_ms, sensor, seq) AS session_id
    FROM counters GROUP BY user_id, burst_no
)"""

FIRST_ROWS = f"""{READINGS}, first_rows AS (
    SELECT * FROM sightings
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY arrival_ms, sensor, seq) = 1
)"""

VECTORS = f"""{READINGS}, vectors AS (
    SELECT *, vals[1]::DOUBLE AS x, vals[2]::DOUBLE AS y, vals[3]::DOUBLE AS z,
        sqrt(x * x + y * y + z * z) AS magnitude
    FROM records
    WHERE len(vals) = 3 AND isfinite(vals[1]) AND isfinite(vals[2]) AND isfinite(vals[3])
)"""

SAMPLES = f"""{VECTORS}, samples AS (
    SELECT * FROM vectors
    QUALIFY seq = min(seq) OVER (PARTITION BY sensor, user_id, session_id, time_ms)
)"""

SAVED_STATES = """
entries AS (
    SELECT entry_id, user_id, saved, saved.*,
        CASE WHEN regexp_full_match(saved.time_sum_sec, '[0-9]{3,9}[.][0-9]{2}')
            THEN replace(saved.time_sum_sec, '.', '')::BIGINT END AS elapsed_cs,
        coalesce(saved.record_count >= 0 AND saved.prev_ms >= 0 AND elapsed_cs IS NOT NULL
            AND saved.clock IS NOT NULL AND saved.session_id IS NOT NULL, false) AS usable
    FROM state_changelog
), last_entries AS (
    SELECT * FROM entries QUALIFY entry_id = max(entry_id) OVER (PARTITION BY user_id)
), starts AS (
    SELECT * FROM last_entries WHERE usable
)"""

SAVED_USERS = """
known AS (
    SELECT unnest(list_distinct(roster.ids)) AS user_id FROM roster_changelog
    WHERE entry_id = (SELECT max(entry_id) FROM roster_changelog)
)"""

PUBLISHED_RATE = f"""CASE
    WHEN elapsed_cs > 0
        THEN {format_hundredths("(20000::HUGEINT * record_count + elapsed_cs) // (2 * elapsed_cs)")}
    WHEN elapsed_cs < 0
        THEN {format_hundredths("(20000::HUGEINT * record_count - elapsed_cs - 1) // (2 * elapsed_cs)")}
    WHEN record_count > 0 THEN '21474836.00'
    WHEN record_count = 0 THEN '000.00' END"""

PUBLISHED_FIELDS = f"""record_count, strftime(epoch_ms(time_ms), '%I:%M:%S:%g') AS clock,
    {format_hundredths("elapsed_cs")} AS time_sum_sec, {PUBLISHED_RATE} AS count_per_second, session_id"""
