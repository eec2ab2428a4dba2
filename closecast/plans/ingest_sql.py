"""DuckDB reference queries for the `ingest` jobs."""

from closecast.plans.shared_sql import STORED_BARS_CTE

_DECIMAL_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
_NULL_TOKENS = "('', 'NA', 'N/A', 'NaN', 'null')"
_NUMERIC_COLUMNS = ("open", "high", "low", "close", "volume")


def _trim_sql(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9))"


def _parse_number_sql(column: str) -> str:
    cast_expr = f"TRY_CAST({column}_text AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({column}_text, {_DECIMAL_PATTERN}) AND isfinite({cast_expr}) THEN {cast_expr} END"


def _field_sql(column: str) -> str:
    return f"fields[list_position(headers, '{column}')]"


DELIVERIES = rf"""
texts AS (
    SELECT file_id, body,
        regexp_split_to_array(regexp_replace(coalesce(body, ''), '^\x{{FEFF}}', ''), '\r?\n') AS texts
    FROM price_files),
lines AS (
    SELECT file_id, line_no, raw_line,
        [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (SELECT file_id, generate_subscripts(texts, 1) AS line_no, unnest(texts) AS raw_line FROM texts)
    WHERE raw_line <> ''),
files AS (
    SELECT texts.file_id, coalesce(body, '') = '' AS is_empty, [{_trim_sql("f")} FOR f IN fields] AS headers,
        coalesce(list_position(headers, 'name'), list_position(headers, 'Name')) AS name_at,
        name_at IS NOT NULL AND list_has_all(headers, {["date", *_NUMERIC_COLUMNS]}) AS accepted
    FROM texts LEFT JOIN lines ON texts.file_id = lines.file_id AND line_no = 1),
cells AS (
    SELECT *, coalesce(len(fields) = len(headers), false) AS fits, nullif(fields[name_at], '') AS name,
        {_field_sql("date")} AS date_field,
        {", ".join(f"{_trim_sql(_field_sql(column))} AS {column}_text" for column in ("date", *_NUMERIC_COLUMNS))}
    FROM lines JOIN files USING (file_id) WHERE line_no > 1),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(date_text, '\d{{4}}-\d\d-\d\d') AND date_text >= '0001'
            THEN TRY_CAST(date_text AS DATE) END AS date,
        {", ".join(f"{_parse_number_sql(column)} AS {column}" for column in _NUMERIC_COLUMNS[:-1])},
        {_parse_number_sql("volume")} AS volume_number,
        CASE WHEN volume_number = floor(volume_number) THEN TRY_CAST(volume_text AS BIGINT) END AS volume
    FROM cells),
loaded AS (SELECT * FROM typed WHERE accepted AND fits)"""

TYPED_PANEL = f"WITH {DELIVERIES} SELECT file_id, name, date, open, high, low, close, volume FROM loaded"

FILE_STATUSES = f"""
WITH {DELIVERIES}
SELECT file_id,
    CASE WHEN files.is_empty THEN 'empty' WHEN NOT files.accepted THEN 'missing_column'
        WHEN bool_or(NOT fits) THEN 'field_count' WHEN bool_or(date_text <> '' AND date IS NULL) THEN 'bad_date'
        ELSE 'accepted' END AS status,
    count(line_no) AS data_lines, CASE WHEN status = 'accepted' THEN data_lines ELSE 0 END AS loaded_rows
FROM files LEFT JOIN typed USING (file_id) GROUP BY file_id, files.is_empty, files.accepted"""

RAW_PANEL = f"""
WITH {DELIVERIES}
SELECT file_id, nullif(date_field, '') AS date, open, high, low, close, volume_number AS volume, name
FROM loaded"""

INVALID_LINES = f"""
WITH {DELIVERIES}
SELECT file_id, line_no,
    CASE WHEN NOT fits THEN 'field_count' WHEN name IS NULL THEN 'no_name' WHEN date IS NULL THEN 'bad_date'
        WHEN {" OR ".join(f"({column} IS NULL AND {column}_text NOT IN {_NULL_TOKENS})" for column in _NUMERIC_COLUMNS)}
        THEN 'bad_number' END AS reason,
    raw_line
FROM typed WHERE accepted AND reason IS NOT NULL
UNION ALL SELECT file_id, 1, 'bad_header', NULL FROM files WHERE NOT accepted"""

COLUMN_TYPES = rf"""
WITH {DELIVERIES},
named AS (SELECT file_id, generate_subscripts(headers, 1) AS place, unnest(headers) AS header FROM files),
examined AS (
    SELECT file_id, place, {_trim_sql("field")} AS text, text NOT IN {_NULL_TOKENS} AS filled
    FROM (SELECT file_id, generate_subscripts(fields, 1) AS place, unnest(fields) AS field FROM cells WHERE fits))
SELECT file_id, place::INT AS column_no, header,
    CASE WHEN count(*) FILTER (filled) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(text, '[+-]?\d+') AND TRY_CAST(text AS BIGINT) IS NOT NULL)
            FILTER (filled) THEN 'long'
        WHEN bool_and(regexp_full_match(text, {_DECIMAL_PATTERN}) OR text IN ('inf', '-inf')) FILTER (filled) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(*) FILTER (filled) AS filled_cells, count(*) FILTER (NOT filled) AS missing_cells
FROM named LEFT JOIN examined USING (file_id, place) GROUP BY file_id, place, header"""

DATE_FORMAT_VARIANTS = f"""
WITH {DELIVERIES}
SELECT date_text, count(*) AS line_count, date AS parsed_date, date::TIMESTAMP AS midnight,
    date_text <> '' AND date IS NULL AS fails_strict
FROM loaded GROUP BY date_text, date"""

RECONCILED_DAYS = f"""
WITH {DELIVERIES}, {STORED_BARS_CTE},
delivered AS (
    SELECT * FROM loaded WHERE name IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name, date ORDER BY file_id DESC, line_no DESC) = 1),
days AS (
    SELECT name, CASE WHEN row_id IS NULL THEN 'delivered' WHEN file_id IS NULL THEN 'stored'
        WHEN {" AND ".join(f"d.{column} IS NOT DISTINCT FROM s.{column}" for column in _NUMERIC_COLUMNS)} THEN 'equal'
        ELSE 'different' END AS outcome
    FROM delivered d FULL JOIN stored s USING (name, date))
SELECT name, count(*) FILTER (outcome = 'equal') AS equal_days,
    count(*) FILTER (outcome = 'different') AS different_days,
    count(*) FILTER (outcome = 'delivered') AS delivered_only_days,
    count(*) FILTER (outcome = 'stored') AS stored_only_days
FROM days WHERE name IN (SELECT name FROM delivered) GROUP BY name"""
