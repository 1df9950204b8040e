"""DuckDB SQL equivalents of :mod:`ledgerwind.plans.storms`, run against views named after the input tables."""

from ledgerwind.storms.observations import MEASUREMENTS, NUMBER_COLUMNS, NUMBER_TYPES

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_NUMERIC_STRING_COLUMNS = NUMBER_COLUMNS[NUMBER_COLUMNS.index("maximumwind_p") :]


def _parse_double_sql(expr: str) -> str:
    double_expr = rf"TRY_CAST(regexp_extract({expr}, '^[\s\v]*({_DECIMAL_PATTERN})[\s\v]*$', 1) AS DOUBLE)"
    return f"if(isfinite({double_expr}), {double_expr}, NULL)"


def _parse_number_sql(expr: str, column: str) -> str:
    return (
        f"TRY_CAST(trunc({_parse_double_sql(expr)}) AS INT)"
        if NUMBER_TYPES[column] == "int"
        else _parse_double_sql(expr)
    )


def _parse_timestamp_sql(expr: str) -> str:
    format_check = rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')"
    return (
        f"if({format_check} AND {expr} >= '0001', TRY_CAST({expr} AS TIMESTAMP), NULL)"
    )


def _split_csv_line_sql(line_expr: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line_expr} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: if(regexp_full_match(cell, '"(?:[^"]|"")*"'), cell[2:-2], cell))"""


def _get_cell_sql(column: str) -> str:
    return f"nullif(cells[list_position(names, '{column}')], '')"


def _unpivot_sql(table: str, columns: tuple[str, ...], id_column: str) -> str:
    return f"SELECT {id_column}, unnest({list(columns)}) AS name, unnest([{', '.join(columns)}]::DOUBLE[]) AS x FROM {table}"


WITH_STORMS = rf"""
WITH converted AS (
    SELECT * REPLACE (
        nullif(storm_id, '') AS storm_id,
        nullif(status, '') AS status,
        if(isfinite(latitude), latitude, NULL) AS latitude,
        if(isfinite(longitude), longitude, NULL) AS longitude,
        {", ".join(f"{_parse_number_sql(name, name)} AS {name}" for name in _NUMERIC_STRING_COLUMNS)})
    FROM storm_observations
), prepared AS (
    SELECT * FROM converted WHERE COLUMNS(*) IS NOT NULL
), split AS (
    SELECT *, (('0x' || md5(row_no::VARCHAR)[:8])::BIGINT % 100)::INT AS bucket_no,
        if(bucket_no < 70, 'train', 'test') AS subset
    FROM prepared
), status_codes AS (
    SELECT status, (row_number() OVER (ORDER BY count(*) DESC, status) - 1)::INT AS status_code,
        count(*) AS observations
    FROM prepared
    GROUP BY status
), file_lines AS (
    SELECT file_id, delivered_at, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM storm_files
), headed_lines AS (
    SELECT file_id, delivered_at, lines[1] AS header, unnest(lines) AS line,
        generate_subscripts(lines, 1)::INT AS line_no
    FROM file_lines
), line_cells AS (
    SELECT file_id, delivered_at, line_no, {_split_csv_line_sql("line")} AS cells,
        list_transform({_split_csv_line_sql("header")},
            lambda name, place: coalesce(nullif(lower(trim(name, ' ')), ''), '_c' || (place - 1))) AS names
    FROM headed_lines
    WHERE line_no > 1 AND trim(line, ' ') <> ''
), delivered AS (
    SELECT file_id, delivered_at, line_no, {_get_cell_sql("storm_id")} AS storm_id,
        {_parse_timestamp_sql(_get_cell_sql("observed_at"))} AS observed_at, {_get_cell_sql("status")} AS status,
        {", ".join(f"{_parse_number_sql(_get_cell_sql(name), name)} AS {name}" for name in NUMBER_COLUMNS)}
    FROM line_cells
)"""

CONVERTED_OBSERVATIONS = f"{WITH_STORMS} SELECT * FROM converted"

PREPARED_OBSERVATIONS = f"{WITH_STORMS} SELECT * FROM prepared"

STATUS_CODES = f"{WITH_STORMS} SELECT * FROM status_codes"

CODED_OBSERVATIONS = f"{WITH_STORMS} SELECT row_no, status, status_code FROM prepared JOIN status_codes USING (status)"

KEYED_SPLIT = f"{WITH_STORMS} SELECT row_no, bucket_no, subset FROM split"

FEATURE_VECTORS = f"""{WITH_STORMS}
SELECT task, row_no, if(task = 'status', status_code, rapid_int) AS label,
    [latitude, initialmax, longitude, maximumwind, diff, maximumwind_p, if(task = 'status', rapid_int, status_code),
        i, n, persistence, product, initialmax, speed, speed_z, speed_m, jday, latitude_p, longitude_p
    ]::DOUBLE[] AS features
FROM (SELECT *, unnest(['status', 'intensification']) AS task FROM prepared JOIN status_codes USING (status))
WHERE task = 'status' OR rapid_int IN (0, 1)
"""

CLEANING_REPORT = f"""{WITH_STORMS}, raw_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM storm_observations)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
), converted_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM converted)
    UNPIVOT INCLUDE NULLS (kept FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
), verdicts AS (
    SELECT column_name, raw, kept,
        raw IS NULL OR raw = '' OR (raw = 'NA' AND column_name IN {_NUMERIC_STRING_COLUMNS}) AS is_missing,
        count(*) FILTER (kept IS NULL) OVER (PARTITION BY row_no) AS faults
    FROM raw_cells JOIN converted_cells USING (row_no, column_name)
)
SELECT column_name,
    count(*) FILTER (is_missing) AS missing,
    count(*) FILTER (kept IS NULL AND NOT is_missing) AS invalid,
    count(*) FILTER (column_name IN {_NUMERIC_STRING_COLUMNS} AND {_parse_double_sql("raw")} <> TRY_CAST(kept AS DOUBLE)) AS truncated,
    count(*) FILTER (kept IS NULL AND faults = 1) AS sole_cause
FROM verdicts
GROUP BY column_name
"""

TRACK_MISMATCHES = f"""{WITH_STORMS}, fixes AS (
    SELECT * FROM converted
    WHERE storm_id IS NOT NULL AND observed_at IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY storm_id, observed_at)
), steps AS (
    SELECT *, lag(fixes) OVER (PARTITION BY storm_id ORDER BY observed_at) AS earlier FROM fixes
), comparisons AS (
    SELECT row_no, storm_id, observed_at,
        unnest(['maximumwind_p', 'latitude_p', 'longitude_p', 'diff', 'persistence']) AS column_name,
        unnest([maximumwind_p, latitude_p, longitude_p, diff, persistence]) AS stated,
        unnest([earlier.maximumwind, trunc(earlier.latitude), trunc(earlier.longitude),
            maximumwind - earlier.maximumwind, earlier.diff])::BIGINT AS expected
    FROM steps
    WHERE earlier.observed_at = observed_at - INTERVAL 6 HOURS
)
SELECT * FROM comparisons WHERE stated <> expected
"""

FEATURE_CORRELATIONS = f"""{WITH_STORMS}, cells AS ({_unpivot_sql("prepared", NUMBER_COLUMNS, "row_no")})
SELECT a.name AS column_a, b.name AS column_b, count(*) AS observations,
    if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
FROM cells AS a JOIN cells AS b ON a.row_no = b.row_no AND a.name < b.name
GROUP BY 1, 2
"""

DELIVERED_LINES = f"{WITH_STORMS} SELECT * EXCLUDE (delivered_at) FROM delivered"

INFERRED_TYPE_COUNTS = f"""{WITH_STORMS}, cells AS (
    SELECT file_id, column_name, nullif(trim(cells[list_position(names, column_name)], ' '), '') AS cell,
        regexp_full_match(cell, '[+-]?[0-9]+') AS is_whole
    FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM line_cells)
), file_types AS (
    SELECT file_id, column_name,
        CASE count(cell)
            WHEN 0 THEN 'string'
            WHEN count(TRY_CAST(cell AS INT)) FILTER (is_whole) THEN 'int'
            WHEN count(TRY_CAST(cell AS BIGINT)) FILTER (is_whole) THEN 'bigint'
            WHEN count(*) FILTER (regexp_full_match(cell, '{_DECIMAL_PATTERN}|NaN|Inf|-Inf')) THEN 'double'
            WHEN count({_parse_timestamp_sql("cell")}) THEN 'timestamp'
            ELSE 'string'
        END AS inferred_type
    FROM cells
    GROUP BY 1, 2
)
SELECT column_name, inferred_type, count(*) AS files FROM file_types GROUP BY 1, 2
"""

CURRENT_FIXES = f"""{WITH_STORMS}
SELECT * EXCLUDE (file_id, line_no, delivered_at), file_id, line_no, delivered_at
FROM delivered
WHERE storm_id IS NOT NULL AND observed_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY storm_id, observed_at ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1
"""

STATUS_CODE_DRIFT = f"""{WITH_STORMS}, file_codes AS (
    SELECT file_id, status, count(*) AS lines,
        (row_number() OVER (PARTITION BY file_id ORDER BY count(*) DESC, status) - 1)::INT AS file_code
    FROM delivered
    WHERE status IS NOT NULL AND list_count([{", ".join(MEASUREMENTS)}]) = {len(MEASUREMENTS)}
    GROUP BY 1, 2
)
SELECT file_id, status, lines, file_code, status_code AS training_code,
    CASE WHEN status_code IS NULL THEN 'unseen' WHEN status_code = file_code THEN 'same' ELSE 'shifted' END AS verdict
FROM file_codes LEFT JOIN status_codes USING (status)
"""

FEATURE_DRIFT = f"""{WITH_STORMS}, trained AS (
    SELECT name, avg(x) AS train_mean, stddev_samp(x) AS train_stddev, min(x) AS low, max(x) AS high
    FROM ({_unpivot_sql("split", MEASUREMENTS, "subset")})
    WHERE subset = 'train'
    GROUP BY name
)
SELECT name AS feature, train_mean, train_stddev, count(x) AS delivered, count(line_no) - count(x) AS missing,
    avg(x) AS delivered_mean, count(*) FILTER (x < low OR x > high) AS out_of_range,
    (avg(x) - train_mean) / nullif(train_stddev, 0) AS shift
FROM (SELECT unnest({list(MEASUREMENTS)}) AS name)
LEFT JOIN trained USING (name)
LEFT JOIN ({_unpivot_sql("delivered", MEASUREMENTS, "line_no")}) USING (name)
GROUP BY 1, 2, 3
"""
