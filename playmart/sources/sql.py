"""Shared DuckDB common table expressions for the jobs' reference queries.

Each package defines its jobs' expected output in a `sql` module, written for clarity rather than scale.
The jobs never run that SQL; the tests compare job output against it.
"""

# Staged events with valid timestamps parsed into `millis`, `moment` and `second` (truncated to whole seconds).
TIMESTAMPED_EVENTS_TEMPLATE = """
    SELECT *, make_timestamp(millis * 1000) AS moment, make_timestamp(millis // 1000 * 1000000) AS second
    FROM (
        SELECT *, CASE WHEN regexp_full_match(ts, '-?[0-9]{{1,13}}') THEN ts::BIGINT END AS millis
        FROM {events}
    )
"""
LOGGED_EVENTS_CTE = (
    f"logged AS ({TIMESTAMPED_EVENTS_TEMPLATE.format(events='stg_events')})"
)

_VALID_VALUE_PATTERNS = {
    "INTEGER": "-?[0-9]+",
    "BIGINT": "-?[0-9]+",
    "DECIMAL(18,0)": r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
}


def build_parsed_lines_sql(table: str, mapping: dict[str, tuple[str, str]]) -> str:
    """Build SQL that parses an archived feed into mapped columns, `column_name` (first invalid one) and `verdict`.

    DuckDB parses fractional numbers as doubles, so JSON edge cases are tested in Python instead.
    """
    column_exprs, invalid_cases = [], []
    for name, (path, sql_type) in mapping.items():
        raw_value = f"json_extract_string(doc, '{path}')"
        if sql_type in _VALID_VALUE_PATTERNS:
            cast_expr = f"try_cast(trunc(try_cast({raw_value} AS DECIMAL(38,18))) AS {sql_type})"
            column_exprs.append(
                f"CASE WHEN regexp_full_match({raw_value}, '{_VALID_VALUE_PATTERNS[sql_type]}') THEN {cast_expr} END AS {name}"
            )
            invalid_cases.append(
                f"WHEN {raw_value} <> '' AND {name} IS NULL THEN '{name}'"
            )
        else:
            column_exprs.append(f"{raw_value} AS {name}")
            if sql_type == "CHAR(1)":
                invalid_cases.append(f"WHEN length({name}) > 1 THEN '{name}'")
    return rf"""
        SELECT *,
               CASE {" ".join(invalid_cases)} END AS column_name,
               CASE WHEN regexp_full_match(line, '[ \t\r\n]*') THEN 'blank'
                    WHEN doc IS NULL OR column_name IS NOT NULL THEN 'rejected'
                    ELSE 'accepted' END AS verdict
        FROM (
            SELECT *, {", ".join(column_exprs)}
            FROM (SELECT *, CASE WHEN json_type(try_cast(line AS JSON)) = 'OBJECT' THEN line END AS doc FROM {table})
        )
    """


# The JSON path and SQL type of each staging column.
LOG_MAPPING = {
    "artist_name": ("$.artist", "VARCHAR"),
    "ev_auth": ("$.auth", "VARCHAR"),
    "first_name": ("$.firstName", "VARCHAR"),
    "gender": ("$.gender", "CHAR(1)"),
    "iteminsession": ("$.itemInSession", "INTEGER"),
    "last_name": ("$.lastName", "VARCHAR"),
    "ev_length": ("$.length", "DECIMAL(18,0)"),
    "level": ("$.level", "VARCHAR"),
    "location": ("$.location", "VARCHAR"),
    "method": ("$.method", "VARCHAR"),
    "page": ("$.page", "VARCHAR"),
    "registration": ("$.registration", "DECIMAL(18,0)"),
    "sessionid": ("$.sessionId", "BIGINT"),
    "song_title": ("$.song", "VARCHAR"),
    "status": ("$.status", "INTEGER"),
    "ts": ("$.ts", "VARCHAR"),
    "useragent": ("$.userAgent", "VARCHAR"),
    "userid": ("$.userId", "BIGINT"),
}
SONG_MAPPING = {
    "song_id": ("$.song_id", "VARCHAR"),
    "num_songs": ("$.num_songs", "INTEGER"),
    "title": ("$.title", "VARCHAR"),
    "artist_name": ("$.artist_name", "VARCHAR"),
    "artist_latitude": ("$.artist_latitude", "DECIMAL(18,0)"),
    "year": ("$.year", "INTEGER"),
    "duration": ("$.duration", "DECIMAL(18,0)"),
    "artist_id": ("$.artist_id", "VARCHAR"),
    "artist_longitude": ("$.artist_longitude", "DECIMAL(18,0)"),
    "artist_location": ("$.artist_location", "VARCHAR"),
}

# The parsed lines of both archived feeds, and the staging rows derived from the accepted lines.
PARSED_FEEDS_CTES = f"""
    parsed_log AS ({build_parsed_lines_sql("log_lines", LOG_MAPPING)}),
    parsed_songs AS ({build_parsed_lines_sql("song_lines", SONG_MAPPING)}),
    fed_events AS (SELECT {", ".join(LOG_MAPPING)}, load_no FROM parsed_log WHERE verdict = 'accepted'),
    fed_songs AS (SELECT {", ".join(SONG_MAPPING)}, load_no FROM parsed_songs WHERE verdict = 'accepted'),
    feed_lines AS (
        SELECT 'log' AS feed, file_path, line_no, load_no, line, doc, column_name, verdict,
               userid IS NOT NULL AS has_id
        FROM parsed_log
        UNION ALL
        SELECT 'songs', file_path, line_no, load_no, line, doc, column_name, verdict, song_id IS NOT NULL
        FROM parsed_songs
    )
"""
