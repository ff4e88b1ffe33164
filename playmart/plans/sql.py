"""DuckDB SQL equivalents of the batch job outputs, over the warehouse tables. New surrogate keys are omitted."""

from playmart.sources.sql import (
    PARSED_FEEDS_CTES,
    LOG_MAPPING,
    LOGGED_EVENTS_CTE,
    TIMESTAMPED_EVENTS_TEMPLATE,
    build_parsed_lines_sql,
)

_SONG_ROW = "song_id, title, artist_id, year, duration"
_ARTIST_ROW = """artist_id, artist_name, artist_location AS location, artist_latitude AS latitude,
                 artist_longitude AS longitude"""
_USER_ROW = "userid AS user_id, first_name, last_name, gender, level"

TIME_ROW = """second AS start_time, hour(second)::INT AS hour, day(second)::INT AS day,
              week(second)::INT AS week, month(second)::INT AS month, year(second)::INT AS year,
              dayofweek(second)::INT AS weekday"""
FACT_ROW = """e.second AS start_time, e.userid AS user_id, e.level, s.song_id, s.artist_id,
              e.sessionid::VARCHAR AS session_id, e.location, e.useragent AS user_agent"""
COMPLETE = "e.second IS NOT NULL AND e.userid IS NOT NULL AND e.sessionid IS NOT NULL"
NOT_A_FACT_YET = """NOT EXISTS (
    SELECT 1 FROM fact_songplays f WHERE f.user_id = e.userid AND f.song_id = s.song_id AND f.start_time = e.second
)"""


def event_song_join_sql(songs: str = "dim_songs", artists: str = "dim_artists") -> str:
    """Build a clause joining logged events `e` to songs `s` on title, then to artists `a` on `artist_id`."""
    return f"logged e JOIN {songs} s ON s.title = e.song_title JOIN {artists} a ON a.artist_id = s.artist_id"


def build_merged_star_sql(
    events: str = "stg_events", records: str = "stg_songs"
) -> str:
    """Build the `after_<table>` and `added_facts` CTEs for one merge into the existing star schema."""
    return f"""
        logged AS ({TIMESTAMPED_EVENTS_TEMPLATE.format(events=events)}),
        after_dim_songs AS (
            SELECT *, false AS is_new FROM dim_songs
            UNION ALL
            SELECT DISTINCT {_SONG_ROW}, true FROM {records} ANTI JOIN dim_songs USING (song_id)
            WHERE song_id IS NOT NULL
        ),
        after_dim_artists AS (
            SELECT *, false AS is_new FROM dim_artists
            UNION ALL
            SELECT DISTINCT {_ARTIST_ROW}, true FROM {records} ANTI JOIN dim_artists USING (artist_id)
            WHERE artist_id IS NOT NULL
        ),
        after_dim_users AS (
            SELECT *, false AS from_staging FROM dim_users ANTI JOIN logged ON userid = user_id
            UNION ALL
            SELECT DISTINCT {_USER_ROW}, true FROM logged WHERE userid IS NOT NULL
        ),
        after_dim_time AS (
            SELECT *, false AS is_new FROM dim_time
            UNION ALL
            SELECT DISTINCT {TIME_ROW}, true FROM logged ANTI JOIN dim_time t ON t.start_time = second
            WHERE second IS NOT NULL
        ),
        added_facts AS (
            SELECT {FACT_ROW} FROM {event_song_join_sql("after_dim_songs", "after_dim_artists")}
            WHERE {COMPLETE} AND {NOT_A_FACT_YET}
        ),
        after_fact_songplays AS (SELECT * EXCLUDE (songplay_id) FROM fact_songplays UNION ALL FROM added_facts)
    """


def build_replayed_star_sql(
    events: str = "stg_events", records: str = "stg_songs"
) -> str:
    """Build the `after_<table>` CTEs for a full rebuild with one merge per `load_no`, recorded as `added_in`."""
    return f"""
        logged AS ({TIMESTAMPED_EVENTS_TEMPLATE.format(events=events)}),
        after_dim_songs AS (
            SELECT DISTINCT {_SONG_ROW}, load_no AS added_in FROM {records} WHERE song_id IS NOT NULL
            QUALIFY load_no = min(load_no) OVER (PARTITION BY song_id)
        ),
        after_dim_artists AS (
            SELECT DISTINCT {_ARTIST_ROW}, load_no AS added_in FROM {records} WHERE artist_id IS NOT NULL
            QUALIFY load_no = min(load_no) OVER (PARTITION BY artist_id)
        ),
        after_dim_users AS (
            SELECT {_USER_ROW}, min(load_no) AS added_in FROM logged WHERE userid IS NOT NULL GROUP BY ALL
        ),
        after_dim_time AS (SELECT second, min(load_no) AS added_in FROM logged WHERE second IS NOT NULL GROUP BY ALL),
        after_fact_songplays AS (
            FROM (
                SELECT {FACT_ROW}, greatest(e.load_no, s.added_in, a.added_in) AS added_in
                FROM {event_song_join_sql("after_dim_songs", "after_dim_artists")} WHERE {COMPLETE}
            )
            QUALIFY added_in = min(added_in) OVER (PARTITION BY user_id, song_id, start_time)
        )
    """


def union_per_table(query_template: str, *tables: str) -> str:
    """Render `query_template` for each table, substituting `{table}`, and combine the queries with UNION ALL."""
    return " UNION ALL ".join(query_template.format(table=table) for table in tables)


STAR = ("dim_songs", "dim_artists", "dim_users", "dim_time", "fact_songplays")
ALL_TABLES = ("stg_events", "stg_songs", *STAR)

TABLE_ROW_COUNTS = union_per_table(
    "SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}", *ALL_TABLES
)

RESET_WAREHOUSE = union_per_table(
    """
    SELECT '{table}' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after,
           (SELECT string_agg(name, ',' ORDER BY cid) FROM pragma_table_info('{table}')) AS column_names
    FROM {table}
    """,
    *ALL_TABLES,
)

LOAD_SONGS = f"WITH {build_merged_star_sql()} FROM after_dim_songs"
LOAD_ARTISTS = f"WITH {build_merged_star_sql()} FROM after_dim_artists"
LOAD_USERS = f"WITH {build_merged_star_sql()} FROM after_dim_users"
LOAD_TIME = f"WITH {build_merged_star_sql()} FROM after_dim_time"
MERGE_STAGING_INTO_STAR = f"WITH {build_merged_star_sql()} FROM added_facts"

LOAD_SONGPLAYS = f"""
    WITH {LOGGED_EVENTS_CTE}
    SELECT * EXCLUDE (songplay_id), false AS is_new FROM fact_songplays
    UNION ALL
    SELECT {FACT_ROW}, true FROM {event_song_join_sql()} WHERE {COMPLETE} AND {NOT_A_FACT_YET}
"""

ROWS_SET_ASIDE = f"""
    WITH {build_merged_star_sql()},
    kept_out AS (
        SELECT 'dim_songs' AS table_name, 'song_id' AS missing_column
        FROM (SELECT DISTINCT {_SONG_ROW} FROM stg_songs WHERE song_id IS NULL)
        UNION ALL
        SELECT 'dim_artists', 'artist_id' FROM (SELECT DISTINCT {_ARTIST_ROW} FROM stg_songs WHERE artist_id IS NULL)
        UNION ALL
        SELECT DISTINCT 'dim_time', 'start_time' FROM logged WHERE second IS NULL
        UNION ALL
        SELECT 'fact_songplays',
               CASE WHEN second IS NULL THEN 'start_time' WHEN userid IS NULL THEN 'user_id' ELSE 'session_id' END
        FROM {event_song_join_sql("after_dim_songs", "after_dim_artists")} WHERE NOT ({COMPLETE}) AND {NOT_A_FACT_YET}
    )
    SELECT *, count(*) AS row_count FROM kept_out GROUP BY ALL
"""

UPDATE_USER_LEVELS = """
    SELECT user_id, first_name, last_name, gender, if(userid IS NULL, u.level, staged.level) AS level,
           u.level AS old_level, userid IS NOT NULL AS matched
    FROM dim_users u
    LEFT JOIN (SELECT userid, max(level) AS level FROM stg_events GROUP BY userid) staged ON userid = user_id
"""

UPSERT_USERS_KEEP_NAMES = f"""
    SELECT * EXCLUDE (old_level, matched), false AS is_new FROM ({UPDATE_USER_LEVELS})
    UNION ALL
    SELECT DISTINCT {_USER_ROW}, true FROM stg_events ANTI JOIN dim_users u ON u.user_id = userid
    WHERE userid IS NOT NULL
"""

INCREMENTAL_LOADS = f"WITH {build_replayed_star_sql()} FROM after_fact_songplays"

BEFORE_AND_AFTER = """
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before, count(*) AS rows_after
    FROM after_{table}
"""

RESUME_AFTER_STOP = f"""
    WITH {build_merged_star_sql()}
    SELECT table_name, rows_before,
           if(table_name IN ('dim_time', 'fact_songplays'), rows_before, rows_after) AS rows_at_stop, rows_after
    FROM ({union_per_table(BEFORE_AND_AFTER, *STAR)})
"""

_STATUS = """
    CASE WHEN bool_or(fails) OVER (
             PARTITION BY load_no ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
         ) THEN 'not_run'
         WHEN fails THEN 'failed'
         ELSE 'committed' END
"""

MERGE_ALL_OR_NOTHING = f"""
    WITH {LOGGED_EVENTS_CTE},
    loads AS (SELECT load_no FROM stg_events UNION SELECT load_no FROM stg_songs),
    songs AS (
        SELECT song_id, title, artist_id, NULL AS load_no FROM dim_songs
        UNION SELECT song_id, title, artist_id, load_no FROM stg_songs ANTI JOIN dim_songs USING (song_id)
    ),
    artists AS (
        SELECT artist_id, NULL AS load_no FROM dim_artists
        UNION SELECT artist_id, load_no FROM stg_songs ANTI JOIN dim_artists USING (artist_id)
    ),
    faults AS (
        SELECT load_no, 1 AS step FROM stg_songs WHERE song_id IS NULL
        UNION SELECT load_no, 2 FROM stg_songs WHERE artist_id IS NULL
        UNION SELECT load_no, 4 FROM logged WHERE second IS NULL
        UNION SELECT e.load_no, 5 FROM {event_song_join_sql("songs", "artists")}
        WHERE coalesce(s.load_no, e.load_no) = e.load_no AND coalesce(a.load_no, e.load_no) = e.load_no
          AND NOT ({COMPLETE}) AND {NOT_A_FACT_YET}
    ),
    steps AS (SELECT load_no, unnest(range(1, 6)) AS step FROM loads)
    SELECT load_no, {list(STAR)}[step] AS table_name, {_STATUS} AS status
    FROM steps LEFT JOIN (SELECT *, true AS fails FROM faults) USING (load_no, step)
"""

STAGE_ALL_OR_NOTHING = f"""
    WITH {PARSED_FEEDS_CTES},
    steps AS (
        SELECT load_no, unnest(['log', 'songs']) AS feed, unnest([1, 2]) AS step
        FROM (SELECT DISTINCT load_no FROM feed_lines)
    ),
    tallies AS (
        SELECT load_no, feed, step, bool_or(verdict = 'rejected') AS fails,
               count(*) FILTER (verdict = 'accepted') AS accepted
        FROM steps LEFT JOIN feed_lines USING (load_no, feed) GROUP BY ALL
    )
    SELECT load_no, feed, {_STATUS} AS status, if(status = 'committed', accepted, 0) AS rows_staged FROM tallies
"""

FEED_REJECTS = f"""
    WITH {PARSED_FEEDS_CTES}
    SELECT feed, file_path, line_no, load_no, if(doc IS NULL, 'not_an_object', 'bad_value') AS reason,
           column_name, line
    FROM feed_lines WHERE verdict = 'rejected'
"""

COMPACT_STAGED_EVENTS = """
    SELECT * EXCLUDE (load_no), min(load_no) AS load_no, count(*) AS copies FROM stg_events GROUP BY ALL
"""

DEDUPE_SONGPLAYS = """
    SELECT *, count(*) OVER same_play - 1 AS rows_removed
    FROM fact_songplays
    WINDOW same_play AS (PARTITION BY start_time, user_id, session_id)
    QUALIFY songplay_id = min(songplay_id) OVER same_play
"""

REBUILD_FACT_DAYS = f"""
    WITH {LOGGED_EVENTS_CTE},
    facts AS (
        SELECT start_time::DATE AS play_date, user_id, true AS was_there,
               play_date NOT BETWEEN '2024-10-15' AND '2024-11-14' AS is_there
        FROM fact_songplays
        UNION ALL
        SELECT second::DATE, userid, false, true
        FROM {event_song_join_sql()} WHERE {COMPLETE} AND second::DATE BETWEEN '2024-10-15' AND '2024-11-14'
    )
    SELECT play_date, count(*) FILTER (was_there) AS rows_before, count(*) FILTER (is_there) AS rows_after,
           count(DISTINCT user_id) FILTER (is_there) AS listeners_after
    FROM facts GROUP BY play_date
"""

_KEY_SPREAD = """
    SELECT '{table}' AS table_name, '{key}' AS layout_key, coalesce(sum(size), 0)::BIGINT AS row_count,
           count({key}) AS key_values, coalesce(max(size) FILTER ({key} IS NOT NULL), 0) AS largest_key_rows
    FROM (SELECT {key}, count(*) AS size FROM {table} GROUP BY {key})
"""

REWRITE_TABLE_LAYOUT = f"""
    {_KEY_SPREAD.format(table="dim_songs", key="artist_id")}
    UNION ALL {_KEY_SPREAD.format(table="dim_artists", key="artist_id")}
    UNION ALL {_KEY_SPREAD.format(table="dim_time", key="start_time")}
    UNION ALL {_KEY_SPREAD.format(table="fact_songplays", key="songplay_id")}
    UNION ALL SELECT 'dim_users', NULL, count(*), NULL, NULL FROM dim_users
"""

EXPORT_WIDE_PLAYS = """
    SELECT songplay_id, start_time, date_trunc('month', start_time)::DATE AS play_month, user_id, level, song_id,
           artist_id, title, release_year, duration, artist_name, artist_location, gender, hour, week, weekday
    FROM fact_songplays
    LEFT JOIN (
        SELECT song_id, min(title) AS title, min(year) AS release_year, min(duration) AS duration
        FROM dim_songs GROUP BY song_id
    ) USING (song_id)
    LEFT JOIN (
        SELECT artist_id, min(artist_name) AS artist_name, min(location) AS artist_location
        FROM dim_artists GROUP BY artist_id
    ) USING (artist_id)
    LEFT JOIN (SELECT user_id, min(gender) AS gender FROM dim_users GROUP BY user_id) USING (user_id)
    LEFT JOIN dim_time USING (start_time)
"""

USER_LEVEL_HISTORY = f"""
    WITH {LOGGED_EVENTS_CTE},
    moments AS (
        SELECT userid AS user_id, moment, max(level) AS level FROM logged
        WHERE userid IS NOT NULL AND moment IS NOT NULL AND level IN ('free', 'paid') GROUP BY ALL
    ),
    changes AS (FROM moments QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY moment))
    SELECT user_id, (row_number() OVER in_order)::INT AS period_no, level, moment AS valid_from,
           lead(moment) OVER in_order AS valid_to, valid_to IS NULL AS is_current
    FROM changes WINDOW in_order AS (PARTITION BY user_id ORDER BY moment)
"""

APPLY_SONG_CORRECTIONS = f"""
    WITH latest AS (
        SELECT DISTINCT {_SONG_ROW}, load_no FROM stg_songs SEMI JOIN dim_songs USING (song_id)
        QUALIFY load_no = max(load_no) OVER (PARTITION BY song_id)
    ),
    changed AS (
        (SELECT {_SONG_ROW} FROM latest EXCEPT FROM dim_songs)
        UNION (FROM dim_songs SEMI JOIN latest USING (song_id) EXCEPT SELECT {_SONG_ROW} FROM latest)
    )
    SELECT *, NULL::INT AS corrected_in FROM dim_songs ANTI JOIN changed USING (song_id)
    UNION ALL FROM latest SEMI JOIN changed USING (song_id)
"""

BACKFILL_MISSING_MEMBERS = f"""
    WITH after_dim_users AS (
        SELECT user_id FROM dim_users
        UNION ALL SELECT DISTINCT user_id FROM fact_songplays ANTI JOIN dim_users USING (user_id)
    ),
    after_dim_time AS (SELECT start_time FROM dim_time UNION SELECT start_time FROM fact_songplays)
    {union_per_table(BEFORE_AND_AFTER, "dim_users", "dim_time")}
"""

DAILY_SONG_PLAYS = f"""
    SELECT start_time::DATE AS play_date, song_id, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
           count(DISTINCT user_id) AS listeners
    FROM ({LOAD_SONGPLAYS}) GROUP BY ALL
"""

COLOCATED_CATALOG = f"""
    WITH {build_merged_star_sql()}
    SELECT song_id, title, year, duration, artist_id, artist_name, location, latitude, longitude
    FROM after_dim_songs JOIN after_dim_artists USING (artist_id)
"""

_SUPPORTED = """
    SELECT *, EXISTS (FROM {staging} e WHERE load_no = 1 AND {supports}) AS by_own,
           EXISTS (FROM {staging} e WHERE load_no != 1 AND {supports}) AS by_other
    FROM {table} t
"""
_SUPPORTED_FACTS = _SUPPORTED.format(
    table="fact_songplays",
    staging="logged",
    supports="song_title IS NOT NULL AND second = start_time AND userid = user_id AND sessionid::VARCHAR = session_id",
)
_RETRACTED = """
    SELECT '{table}' AS table_name, count(*) AS rows_before,
           count(*) FILTER (NOT by_own OR by_other OR in_use) AS rows_after,
           count(*) FILTER (by_own AND by_other) AS kept_shared, count(*) FILTER (in_use) AS kept_in_use
    FROM ({rows})
"""
_UNSTAGED = (
    "SELECT load_no = 1 AS by_own, false AS by_other, false AS in_use FROM {table}"
)


def _build_retracted_dimension_sql(
    table: str, key: str, staging: str, select_list: str
) -> str:
    staged_sql = f"(SELECT load_no, r::JSON AS staged FROM {staging}, LATERAL (SELECT {select_list}) r)"
    flagged_sql = _SUPPORTED.format(
        table=table, staging=staged_sql, supports="staged = t::JSON"
    )
    in_use_condition = f"bool_and(by_own AND NOT by_other) OVER (PARTITION BY {key}) AND {key} IN (SELECT {key} FROM remaining)"
    return _RETRACTED.format(
        table=table, rows=f"SELECT *, {in_use_condition} AS in_use FROM ({flagged_sql})"
    )


RETRACT_DELIVERY = f"""
    WITH {LOGGED_EVENTS_CTE}, facts AS ({_SUPPORTED_FACTS}), remaining AS (FROM facts WHERE NOT by_own OR by_other)
    {_RETRACTED.format(table="fact_songplays", rows="SELECT *, false AS in_use FROM facts")}
    UNION ALL {_build_retracted_dimension_sql("dim_songs", "song_id", "stg_songs", _SONG_ROW)}
    UNION ALL {_build_retracted_dimension_sql("dim_artists", "artist_id", "stg_songs", _ARTIST_ROW)}
    UNION ALL {_build_retracted_dimension_sql("dim_users", "user_id", "logged", _USER_ROW)}
    UNION ALL {_build_retracted_dimension_sql("dim_time", "start_time", "logged", TIME_ROW)}
    UNION ALL {union_per_table(_RETRACTED.format(table="{table}", rows=_UNSTAGED), "stg_events", "stg_songs")}
"""

_ARCHIVED = """
    SELECT '{table}' AS table_name, load_no, count(*) FILTER (settled) AS rows_archived,
           count(*) FILTER (NOT settled) AS rows_kept
    FROM judged_{table} GROUP BY load_no
"""

_JUDGED_STAGING = f"""
    {build_merged_star_sql()},
    judged_stg_songs AS (
        SELECT load_no, (song_id IS NULL OR song_id IN (SELECT song_id FROM dim_songs))
                        AND (artist_id IS NULL OR artist_id IN (SELECT artist_id FROM dim_artists)) AS settled
        FROM stg_songs
    ),
    whole_plays AS (
        SELECT e.userid, e.second, e.song_title FROM logged e JOIN after_dim_songs s ON s.title = e.song_title
        WHERE {COMPLETE} GROUP BY ALL HAVING NOT bool_or({NOT_A_FACT_YET})
    ),
    judged_stg_events AS (
        SELECT e.*,
               (e.userid IS NULL OR json_array(e.userid, first_name, last_name, gender, level)
                                    IN (SELECT json_array(*COLUMNS(*)) FROM dim_users))
               AND (e.second IS NULL OR e.second IN (SELECT start_time FROM dim_time))
               AND (e.song_title IS NULL OR NOT ({COMPLETE}) OR w.userid IS NOT NULL) AS settled
        FROM logged e LEFT JOIN whole_plays w USING (userid, second, song_title)
    )
"""

ARCHIVE_SETTLED_STAGING = (
    f"WITH {_JUDGED_STAGING} {union_per_table(_ARCHIVED, 'stg_events', 'stg_songs')}"
)

MATCH_ARCHIVED_PLAYS = f"""
    WITH {PARSED_FEEDS_CTES},
    archived AS (WITH {_JUDGED_STAGING} SELECT {", ".join(LOG_MAPPING)} FROM judged_stg_events WHERE settled),
    records AS (FROM stg_songs UNION ALL BY NAME FROM fed_songs),
    {build_merged_star_sql("archived", "records")}
    FROM added_facts
"""

ERASE_USERS = f"""
    WITH owned AS (
        SELECT 'log_lines' AS table_name, owner FROM ({build_parsed_lines_sql("log_lines", {"owner": ("$.userId", "BIGINT")})})
        UNION ALL SELECT 'stg_events', userid FROM stg_events
        UNION ALL SELECT 'dim_users', user_id FROM dim_users
        UNION ALL SELECT 'fact_songplays', user_id FROM fact_songplays
    ),
    judged AS (SELECT *, EXISTS (FROM stg_events WHERE page = 'CloseAccount' AND userid = owner) AS goes FROM owned)
    SELECT table_name, count(goes) AS rows_before, count(DISTINCT owner) FILTER (goes) AS users_erased,
           count(*) FILTER (NOT goes) AS rows_after, count(DISTINCT owner) FILTER (NOT goes) AS users_after
    FROM (SELECT unnest(['log_lines', 'stg_events', 'dim_users', 'fact_songplays']) AS table_name)
    LEFT JOIN judged USING (table_name) GROUP BY table_name
"""
