"""DuckDB SQL for each streaming job's output once all input is processed. New surrogate keys are omitted."""

from playmart.plans.sql import (
    COMPLETE,
    FACT_ROW,
    NOT_A_FACT_YET,
    TIME_ROW,
    event_song_join_sql,
)
from playmart.sources.sql import LOGGED_EVENTS_CTE

STREAM_SONG_DIMENSION = """
    SELECT *, NULL::INT AS added_in FROM dim_songs
    UNION ALL
    SELECT DISTINCT song_id, title, artist_id, year, duration, load_no
    FROM stg_songs ANTI JOIN dim_songs USING (song_id) WHERE song_id IS NOT NULL
    QUALIFY load_no = min(load_no) OVER (PARTITION BY song_id)
"""

STREAM_TIME_DIMENSION = f"""
    WITH {LOGGED_EVENTS_CTE}
    SELECT DISTINCT {TIME_ROW} FROM logged ANTI JOIN dim_time t ON t.start_time = second WHERE second IS NOT NULL
"""

STREAM_SONGPLAYS = f"WITH {LOGGED_EVENTS_CTE} SELECT DISTINCT {FACT_ROW} FROM {event_song_join_sql()} WHERE {COMPLETE} AND {NOT_A_FACT_YET}"

STREAM_LATE_SONG_MATCHES = f"""
    WITH {LOGGED_EVENTS_CTE}
    SELECT userid AS user_id, second AS start_time, song_id, min(e.load_no) AS event_load,
           min(s.load_no) AS song_load, greatest(song_load::BIGINT - event_load, 0) AS loads_waited
    FROM logged e JOIN stg_songs s ON s.title = song_title ANTI JOIN dim_songs d ON d.title = song_title
    WHERE userid IS NOT NULL AND second IS NOT NULL AND song_id IS NOT NULL
    GROUP BY userid, second, song_id
"""

STREAM_CURRENT_USERS = f"""
    WITH {LOGGED_EVENTS_CTE}
    SELECT userid AS user_id, first_name, last_name, gender, level, moment AS last_seen
    FROM logged WHERE userid IS NOT NULL AND moment IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY userid
        ORDER BY moment DESC, level DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                 gender DESC NULLS LAST
    ) = 1
"""

STREAM_HOURLY_ACTIVITY = f"""
    WITH {LOGGED_EVENTS_CTE}
    SELECT date_trunc('hour', moment) AS hour_start, level, count(*) AS requests, count(song_title) AS plays,
           count(*) FILTER (status >= 400) AS errors, count(DISTINCT userid) AS active_users
    FROM logged WHERE moment IS NOT NULL GROUP BY ALL
"""

STREAM_LISTENING_SESSIONS = f"""
    WITH {LOGGED_EVENTS_CTE},
    paused AS (
        SELECT *, millis - lag(millis) OVER (PARTITION BY userid ORDER BY millis) > 1800000 AS after_pause
        FROM logged WHERE userid IS NOT NULL AND song_title IS NOT NULL AND millis IS NOT NULL
    )
    SELECT userid AS user_id, min(moment) AS first_play, max(moment) AS last_play, count(*) AS plays,
           count(*) FILTER (level = 'paid') AS paid_plays
    FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY userid ORDER BY millis) AS session FROM paused)
    GROUP BY userid, session
"""
