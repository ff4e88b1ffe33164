"""DuckDB SQL equivalents of the data quality audits, run against the warehouse tables."""

from playmart.plans.sql import event_song_join_sql
from playmart.schemas import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_USERS,
    EVENT_VALUE_COLUMNS,
    STG_EVENTS,
    TEXT,
)
from playmart.sources.sql import (
    PARSED_FEEDS_CTES,
    LOG_MAPPING,
    LOGGED_EVENTS_CTE,
    SONG_MAPPING,
    build_parsed_lines_sql,
)

_DEVICE_MAPPING = {
    "sessionid": ("$.sessionId", "BIGINT"),
    "page": ("$.page", "VARCHAR"),
    "device_os": ("$.ctx.device.os", "VARCHAR"),
    "device_build": ("$.ctx.device.build", "INTEGER"),
    "first_test": ("$.ctx.tests[0]", "VARCHAR"),
}

LOAD_BY_NESTED_PATHS = f"""
    SELECT file_path, line_no, {", ".join(_DEVICE_MAPPING)}
    FROM ({build_parsed_lines_sql("log_lines", _DEVICE_MAPPING)}) WHERE verdict = 'accepted'
"""

_LOG_KEYS = [path.removeprefix("$.") for path, _ in LOG_MAPPING.values()]

FEED_KEY_DRIFT = f"""
    WITH {PARSED_FEEDS_CTES},
    entries AS (
        SELECT feed, load_no, objects, unnest(map_entries(doc::JSON::MAP(VARCHAR, VARCHAR))) AS entry
        FROM (SELECT *, count(*) OVER (PARTITION BY feed, load_no) AS objects FROM feed_lines WHERE doc IS NOT NULL)
    )
    SELECT feed, load_no, entry.key AS json_key, count(*) AS lines_with_key,
           count(*) FILTER (entry.value IS NULL) AS lines_null, count(*) / any_value(objects) AS share,
           list_contains(if(feed = 'log', {_LOG_KEYS}, {list(SONG_MAPPING)}), json_key) AS is_mapped
    FROM entries GROUP BY feed, load_no, json_key
"""

CHECK_REQUIRED_COLUMNS = f"""
    WITH {LOGGED_EVENTS_CTE}, facts AS (SELECT second, userid, sessionid FROM {event_song_join_sql()})
    SELECT 'dim_songs' AS table_name, 'song_id' AS column_name, count(*) AS candidates,
           count(*) - count(song_id) AS null_rows
    FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM stg_songs)
    UNION ALL
    SELECT 'dim_artists', 'artist_id', count(*), count(*) - count(artist_id)
    FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM stg_songs)
    UNION ALL
    SELECT 'dim_users', 'user_id', count(*), 0
    FROM (SELECT DISTINCT userid, first_name, last_name, gender, level FROM logged WHERE userid IS NOT NULL)
    UNION ALL
    SELECT 'dim_time', 'start_time', count(*), count(*) - count(second) FROM (SELECT DISTINCT second FROM logged)
    UNION ALL SELECT 'fact_songplays', 'start_time', count(*), count(*) - count(second) FROM facts
    UNION ALL SELECT 'fact_songplays', 'user_id', count(*), count(*) - count(userid) FROM facts
    UNION ALL SELECT 'fact_songplays', 'session_id', count(*), count(*) - count(sessionid) FROM facts
"""

CHECK_DIMENSION_KEYS = " UNION ALL ".join(f"""
    SELECT '{spec.name}' AS table_name, {spec.key[0]}::VARCHAR AS key_value, count(*) AS row_count,
           concat_ws(',', {", ".join(f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in spec.columns)})
               AS differing_columns
    FROM {spec.name} GROUP BY {spec.key[0]} HAVING count(*) > 1
    """ for spec in (DIM_SONGS, DIM_ARTISTS, DIM_USERS))

CHECK_SONGPLAY_UNIQUENESS = """
    SELECT start_time, user_id, session_id, count(*) AS row_count, count(DISTINCT song_id) AS songs,
           count(DISTINCT artist_id) AS artists, min(songplay_id) AS first_songplay_id
    FROM fact_songplays GROUP BY ALL HAVING count(*) > 1
"""

CHECK_FACT_REFERENCES = """
    SELECT songplay_id,
           song_id NOT IN (SELECT song_id FROM dim_songs) AS song_missing,
           artist_id NOT IN (SELECT artist_id FROM dim_artists) AS artist_missing,
           user_id NOT IN (SELECT user_id FROM dim_users) AS user_missing,
           start_time NOT IN (SELECT start_time FROM dim_time) AS time_missing
    FROM fact_songplays WHERE song_missing OR artist_missing OR user_missing OR time_missing
"""

_TEXT_FIGURES = (
    "count(*) FILTER ({0} = '') AS empty_rows, max(length({0}))::INT AS max_length"
)

PROFILE_STAGED_EVENTS = " UNION ALL ".join(f"""
    SELECT load_no, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_rows,
           count(DISTINCT {name}) AS distinct_values,
           {_TEXT_FIGURES.format(name) if STG_EVENTS.schema[name].dataType == TEXT else "NULL, NULL"}
    FROM stg_events GROUP BY load_no
    """ for name in EVENT_VALUE_COLUMNS)

LATE_ARRIVALS = f"""
    WITH {LOGGED_EVENTS_CTE},
    marks AS (
        SELECT load_no, (SELECT max(millis) FROM logged e WHERE e.load_no < loads.load_no) AS mark
        FROM (SELECT DISTINCT load_no FROM logged) loads
    )
    SELECT load_no, moment::DATE AS event_date, count(*) AS late_rows, count(song_title) AS late_plays,
           max(mark) - min(millis) AS max_delay_ms
    FROM logged JOIN marks USING (load_no) WHERE millis < mark GROUP BY ALL
"""

RECONCILE_EVENTS_TO_FACTS = f"""
    WITH {LOGGED_EVENTS_CTE},
    fates AS (
        SELECT load_no, CASE
            WHEN song_title IS NULL THEN 'no_title'
            WHEN userid IS NULL OR sessionid IS NULL OR second IS NULL THEN 'incomplete'
            WHEN NOT EXISTS (FROM dim_songs WHERE title = song_title) THEN 'unknown_title'
            WHEN NOT EXISTS (FROM dim_songs JOIN dim_artists USING (artist_id) WHERE title = song_title)
                THEN 'unknown_artist'
            WHEN EXISTS (
                FROM fact_songplays JOIN dim_songs USING (song_id)
                WHERE title = song_title AND user_id = userid AND start_time = second
            ) THEN 'loaded'
            ELSE 'pending' END AS fate
        FROM logged
    )
    SELECT load_no, fate, count(*) AS event_count FROM fates GROUP BY ALL
"""

UNMATCHED_TITLES = """
    SELECT song_title, count(*) AS plays, count(DISTINCT userid) AS listeners, min(load_no) AS first_played_load,
           (SELECT min(load_no) FROM stg_songs WHERE title = song_title AND song_id IS NOT NULL) AS first_catalog_load
    FROM stg_events ANTI JOIN dim_songs ON title = song_title
    WHERE song_title IS NOT NULL GROUP BY song_title
"""

TITLE_FANOUT = """
    SELECT title, songs, artists, facts_per_play, count(*) AS plays, plays * (facts_per_play - 1) AS surplus_facts
    FROM (
        SELECT title, count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists,
               count(*) AS facts_per_play
        FROM dim_songs JOIN dim_artists USING (artist_id) GROUP BY title HAVING count(*) > 1
    ) JOIN stg_events ON title = song_title
    GROUP BY title, songs, artists, facts_per_play
"""

_CHANGED = """
    CASE WHEN NOT EXISTS (FROM dim_songs d WHERE d.song_id = v.song_id AND d.{0} IS NOT DISTINCT FROM v.{0})
         THEN '{0}' END
"""

IGNORED_SONG_CHANGES = f"""
    SELECT v.*,
           concat_ws(',', {", ".join(map(_CHANGED.format, ("title", "artist_id", "year", "duration")))})
               AS changed_columns
    FROM (SELECT song_id, title, artist_id, year, duration, min(load_no) AS first_load FROM stg_songs GROUP BY ALL) v
    WHERE song_id IN (SELECT song_id FROM dim_songs) AND NOT EXISTS (
        FROM dim_songs d
        WHERE d.song_id = v.song_id
          AND (d.title, d.artist_id, d.year, d.duration) IS NOT DISTINCT FROM (v.title, v.artist_id, v.year, v.duration)
    )
"""

MATCH_PLAYS_TO_ONE_SONG = """
    WITH candidates AS (
        SELECT e.*, song_id, abs(duration::BIGINT - ev_length::BIGINT) AS length_gap,
               CASE WHEN song_id IS NOT NULL THEN EXISTS (
                   FROM dim_artists a WHERE a.artist_id = s.artist_id AND a.artist_name = e.artist_name
               ) END AS artist_agrees
        FROM (
            SELECT song_title, artist_name, ev_length, count(*) AS plays
            FROM stg_events WHERE song_title IS NOT NULL GROUP BY ALL
        ) e LEFT JOIN dim_songs s ON title = song_title
    )
    SELECT song_title, artist_name, ev_length, plays, count(DISTINCT song_id) OVER request AS candidate_songs,
           song_id, artist_agrees, length_gap
    FROM candidates
    WINDOW request AS (PARTITION BY song_title, artist_name, ev_length)
    QUALIFY row_number() OVER (request ORDER BY artist_agrees DESC, length_gap NULLS LAST, song_id) = 1
"""

ARTIST_IDENTITY_CLUSTERS = """
    WITH RECURSIVE names AS (
        SELECT DISTINCT artist_id, nullif(lower(trim(artist_name, ' ')), '') AS name
        FROM (SELECT artist_id, artist_name FROM stg_songs UNION SELECT artist_id, artist_name FROM dim_artists)
        WHERE artist_id IS NOT NULL
    ),
    reached(artist_id, other_id) AS (
        SELECT artist_id, artist_id FROM names
        UNION
        SELECT r.artist_id, b.artist_id
        FROM reached r JOIN names a ON a.artist_id = r.other_id JOIN names b ON b.name = a.name
    )
    SELECT artist_id, min(other_id) AS cluster_id, count(DISTINCT other_id) AS cluster_size FROM reached GROUP BY ALL
"""

_OVERLAP = """
    SELECT '{feed}' AS feed, load_no, count(*) AS lines_accepted, count(*) FILTER (is_staged) AS already_staged,
           count(*) FILTER (NOT is_staged AND first_load < load_no) AS in_earlier_delivery,
           count(*) FILTER (NOT is_staged AND first_load = load_no AND sighting > 1) AS repeated_in_delivery,
           count(*) FILTER (NOT is_staged AND sighting = 1) AS new_rows
    FROM (
        SELECT load_no, json_array({values}) IN (SELECT json_array({values}) FROM stg_{rows}) AS is_staged,
               min(load_no) OVER copies AS first_load, row_number() OVER copies AS sighting
        FROM fed_{rows} WINDOW copies AS (PARTITION BY {values} ORDER BY load_no)
    )
    GROUP BY load_no
"""

FEED_OVERLAP = f"""
    WITH {PARSED_FEEDS_CTES}
    {_OVERLAP.format(feed="log", rows="events", values=", ".join(LOG_MAPPING))}
    UNION ALL {_OVERLAP.format(feed="songs", rows="songs", values=", ".join(SONG_MAPPING))}
"""

LOST_REQUESTS = f"""
    WITH {LOGGED_EVENTS_CTE},
    sessions AS (
        SELECT userid, sessionid, min(moment)::DATE AS session_date, max(iteminsession)::BIGINT + 1 AS made
        FROM logged WHERE sessionid IS NOT NULL AND iteminsession >= 0 GROUP BY userid, sessionid
        QUALIFY userid IS NOT NULL OR count(userid) OVER (PARTITION BY sessionid) = 0
    ),
    counted AS (
        SELECT session_date, count(DISTINCT iteminsession) AS seen, made - seen AS lost
        FROM sessions s JOIN logged e USING (sessionid)
        WHERE (e.userid IS NULL OR e.userid = s.userid) AND iteminsession BETWEEN 0 AND made - 1
        GROUP BY s.userid, sessionid, session_date, made
    )
    SELECT session_date, count(*) AS sessions, count(*) FILTER (lost > 0) AS sessions_with_gaps,
           sum(seen)::BIGINT AS requests_seen, sum(lost)::BIGINT AS requests_lost,
           requests_lost / (requests_seen + requests_lost) AS loss_rate
    FROM counted GROUP BY session_date
"""

DAILY_VOLUME_ALERTS = f"""
    WITH {LOGGED_EVENTS_CTE},
    daily AS (SELECT moment::DATE AS day, count(*) AS total FROM logged WHERE moment IS NOT NULL GROUP BY ALL),
    pauses AS (SELECT day, lead(day) OVER (ORDER BY day) - day AS pause FROM daily),
    calendar AS (SELECT day + unnest(range(if(pause <= 365, pause, 1)))::INT AS event_date FROM pauses),
    compared AS (
        SELECT event_date, coalesce((SELECT total FROM daily WHERE day = event_date), 0) AS requests,
               (SELECT median(total) FROM daily WHERE event_date - day IN (7, 14, 21, 28)) AS usual_requests
        FROM calendar
    )
    SELECT *, CASE WHEN requests * 1.5 < usual_requests THEN 'low'
                   WHEN requests > usual_requests * 1.5 THEN 'high' END AS alert
    FROM compared WHERE requests > 0 OR usual_requests IS NOT NULL
"""

_USER_VALUES = ("first_name", "last_name", "gender", "level")
_VALUE_SETS = ", ".join(
    f"list_sort(list(DISTINCT {name})) AS {name}s" for name in _USER_VALUES
)
_CHANGED_SETS = ", ".join(
    f"if(old.{name}s IS DISTINCT FROM new.{name}s, '{name}', NULL)"
    for name in _USER_VALUES
)
_USER_SETS = f"list(DISTINCT json_array({', '.join(_USER_VALUES)})::VARCHAR) AS variants, {_VALUE_SETS}"

PENDING_USER_CHANGES = f"""
    SELECT user_id, len(list_intersect(old.variants, new.variants)) AS rows_kept,
           len(old.variants) - rows_kept AS rows_removed, len(new.variants) - rows_kept AS rows_added,
           concat_ws(',', {_CHANGED_SETS}) AS changed_columns
    FROM (SELECT user_id, {_USER_SETS} FROM dim_users GROUP BY user_id) old
    JOIN (SELECT userid, {_USER_SETS} FROM stg_events GROUP BY userid) new ON userid = user_id
    WHERE rows_removed + rows_added > 0
"""
