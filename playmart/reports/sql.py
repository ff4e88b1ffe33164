"""DuckDB SQL equivalents of the exact reports, written against the warehouse tables."""

from playmart.sources.sql import LOGGED_EVENTS_CTE

_IN_SESSION = "userid IS NOT NULL AND sessionid IS NOT NULL AND millis IS NOT NULL"

TOP_SONGS_WEEKLY = """
    SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id))::INT AS place,
           song_id, (SELECT min(title) FROM dim_songs s WHERE s.song_id = weekly.song_id) AS title, plays, listeners
    FROM (
        SELECT date_trunc('week', start_time)::DATE AS week_start, song_id, count(*) AS plays,
               count(DISTINCT user_id) AS listeners
        FROM fact_songplays GROUP BY ALL
    ) weekly
    QUALIFY place <= 10
"""

TOP_ARTISTS_BY_LOCATION = """
    SELECT location,
           (row_number() OVER (PARTITION BY location ORDER BY listeners DESC, plays DESC, artist_id))::INT AS place,
           artist_id, (SELECT min(artist_name) FROM dim_artists a WHERE a.artist_id = heard.artist_id) AS artist_name,
           listeners, plays
    FROM (
        SELECT location, artist_id, count(DISTINCT user_id) AS listeners, count(*) AS plays
        FROM fact_songplays GROUP BY ALL
    ) heard
    QUALIFY place <= 5
"""

PLAYS_BY_RELEASE_DECADE = """
    SELECT CASE WHEN year > 0 THEN year // 10 * 10 END AS decade, count(*) AS plays,
           count(DISTINCT song_id) AS songs, count(DISTINCT user_id) AS listeners,
           coalesce(sum(duration), 0)::DECIMAL(28,0) AS seconds_played
    FROM fact_songplays
    LEFT JOIN (SELECT song_id, max(year) AS year, max(duration) AS duration FROM dim_songs GROUP BY ALL) USING (song_id)
    GROUP BY decade
"""

ARTIST_CATALOG_COVERAGE = """
    SELECT a.artist_id, count(DISTINCT s.song_id) AS songs, count(DISTINCT f.song_id) AS songs_played,
           count(DISTINCT songplay_id) AS plays, songs_played / nullif(songs, 0) AS coverage,
           max(start_time) AS last_played
    FROM dim_artists a
    LEFT JOIN dim_songs s ON s.artist_id = a.artist_id
    LEFT JOIN fact_songplays f ON f.song_id = s.song_id
    GROUP BY a.artist_id
"""

ARTIST_MONTHLY_TREND = """
    WITH monthly AS (
        SELECT artist_id, date_trunc('month', start_time)::DATE AS play_month, count(*) AS plays
        FROM fact_songplays GROUP BY ALL
    )
    SELECT m.*, coalesce(p.plays, 0) AS previous_plays, m.plays / p.plays AS growth_factor,
           (sum(m.plays) OVER (PARTITION BY m.artist_id ORDER BY m.play_month))::BIGINT AS plays_to_date,
           m.plays / sum(m.plays) OVER (PARTITION BY m.play_month) AS share
    FROM monthly m
    LEFT JOIN monthly p ON p.artist_id = m.artist_id AND p.play_month = m.play_month - INTERVAL 1 MONTH
"""

SONGS_PLAYED_TOGETHER = """
    WITH heard AS (
        SELECT *, count(*) OVER (PARTITION BY song_id) AS sessions
        FROM (SELECT DISTINCT user_id, session_id, song_id FROM fact_songplays)
    )
    SELECT a.song_id AS song_a, b.song_id AS song_b, count(*) AS sessions_both, a.sessions AS sessions_a,
           b.sessions AS sessions_b, sessions_both / (sessions_a + sessions_b - sessions_both) AS overlap
    FROM heard a JOIN heard b ON a.user_id = b.user_id AND a.session_id = b.session_id AND a.song_id < b.song_id
    GROUP BY song_a, song_b, sessions_a, sessions_b HAVING count(*) >= 3
"""

PLAYS_CALENDAR_ROLLUP = """
    SELECT CASE grouping(year, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END
               AS grain,
           year, month, day, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
           count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs
    FROM fact_songplays JOIN dim_time USING (start_time)
    GROUP BY ROLLUP (year, month, day) HAVING count(*) > 0
"""

PLAYS_BY_HOUR_AND_WEEKDAY = """
    SELECT level, weekday, hour, count(*) AS plays, count(DISTINCT user_id) AS listeners,
           count(*) / sum(count(*)) OVER (PARTITION BY level) AS share
    FROM fact_songplays JOIN dim_time USING (start_time) GROUP BY level, weekday, hour
"""

LISTENING_BY_GENDER_AND_LEVEL = """
    SELECT gender, level, count(*) AS plays, count(DISTINCT user_id) AS listeners,
           count(DISTINCT (user_id, session_id)) AS sessions, plays / listeners AS plays_per_listener
    FROM fact_songplays LEFT JOIN (SELECT user_id, min(gender) AS gender FROM dim_users GROUP BY ALL) USING (user_id)
    GROUP BY gender, level
"""

RETENTION_COHORTS = """
    WITH cohorts AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM (
            SELECT user_id, date_trunc('month', min(start_time))::DATE AS cohort_month
            FROM fact_songplays GROUP BY user_id
        )
    )
    SELECT cohort_month, date_diff('month', cohort_month, start_time::DATE)::INT AS months_since,
           count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
    FROM fact_songplays JOIN cohorts USING (user_id) GROUP BY cohort_month, months_since, cohort_size
"""

USER_LISTENING_PROFILE = """
    WITH days AS (SELECT DISTINCT user_id, start_time::DATE AS day FROM fact_songplays),
    streaks AS (
        SELECT user_id, streak, count(*) AS days
        FROM (SELECT user_id, day - (rank() OVER (PARTITION BY user_id ORDER BY day))::INT AS streak FROM days)
        GROUP BY ALL
    ),
    favourites AS (
        SELECT user_id, artist_id AS top_artist_id, count(*) AS top_artist_plays
        FROM fact_songplays GROUP BY user_id, artist_id
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist_id) = 1
    )
    FROM (
        SELECT user_id, count(*) AS plays, count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists,
               min(start_time) AS first_play, max(start_time) AS last_play,
               count(DISTINCT start_time::DATE) AS active_days
        FROM fact_songplays GROUP BY user_id
    )
    JOIN (SELECT user_id, max(days) AS longest_streak FROM streaks GROUP BY user_id) USING (user_id)
    JOIN favourites USING (user_id)
"""

ACTIVE_USERS_ROLLING = f"""
    WITH {LOGGED_EVENTS_CTE},
    days AS (
        SELECT *, day = min(day) OVER (PARTITION BY userid) AS is_first
        FROM (SELECT DISTINCT userid, moment::DATE AS day FROM logged WHERE userid IS NOT NULL AND moment IS NOT NULL)
    )
    SELECT activity_date, count(DISTINCT userid) FILTER (day = activity_date) AS users_1d,
           count(DISTINCT userid) FILTER (day > activity_date - 7) AS users_7d, count(DISTINCT userid) AS users_28d,
           count(*) FILTER (day = activity_date AND is_first) AS new_users
    FROM (SELECT DISTINCT day AS activity_date FROM days)
    JOIN days ON day BETWEEN activity_date - 27 AND activity_date
    GROUP BY activity_date
"""

UPGRADE_FUNNEL = f"""
    WITH {LOGGED_EVENTS_CTE},
    free AS (
        SELECT userid, min(millis) AS free_at, date_trunc('month', min(moment))::DATE AS cohort_month
        FROM logged WHERE level = 'free' AND userid IS NOT NULL AND millis IS NOT NULL GROUP BY userid
    ),
    viewed AS (
        SELECT *, (
            SELECT min(millis) FROM logged e WHERE e.userid = free.userid AND page = 'Upgrade' AND millis >= free_at
        ) AS viewed_at FROM free
    ),
    upgraded AS (
        SELECT *, (
            SELECT min(millis) FROM logged e
            WHERE e.userid = viewed.userid AND page = 'UpgradeDone' AND millis >= viewed_at
        ) AS upgraded_at FROM viewed
    )
    SELECT cohort_month, count(*) AS free_users, count(viewed_at) AS viewed_users,
           count(upgraded_at) AS upgraded_users, upgraded_users / free_users AS conversion,
           avg((upgraded_at - free_at) / 3600000) AS mean_hours_to_upgrade
    FROM upgraded GROUP BY cohort_month
"""

ERROR_RATES_BY_CLIENT = f"""
    WITH {LOGGED_EVENTS_CTE}
    SELECT date_trunc('week', moment)::DATE AS week_start, string_split(replace(useragent, '"', ''), '/')[1] AS client,
           count(*) AS requests, count(*) FILTER (status >= 400) AS errors, errors / requests AS error_rate,
           count(DISTINCT userid) FILTER (status >= 400) AS users_hit
    FROM logged WHERE status IS NOT NULL AND moment IS NOT NULL GROUP BY week_start, client
"""

SESSION_SUMMARY = f"""
    WITH {LOGGED_EVENTS_CTE}
    SELECT userid, sessionid, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS requests,
           count(song_title) AS plays, count(DISTINCT song_title) AS titles, count(*) FILTER (status >= 400) AS errors,
           first(page ORDER BY moment, page NULLS LAST) AS entry_page,
           first(page ORDER BY moment DESC, page NULLS LAST) AS exit_page
    FROM (SELECT DISTINCT * EXCLUDE (load_no) FROM logged WHERE {_IN_SESSION}) GROUP BY userid, sessionid
"""

PAGE_TRANSITIONS = f"""
    WITH {LOGGED_EVENTS_CTE},
    steps AS (
        SELECT page AS from_page,
               lead(page) OVER (PARTITION BY userid, sessionid ORDER BY millis, iteminsession NULLS FIRST, page)
                   AS to_page
        FROM (
            SELECT DISTINCT userid, sessionid, millis, iteminsession, page
            FROM logged WHERE {_IN_SESSION} AND page IS NOT NULL
        )
    )
    SELECT from_page, to_page, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
    FROM steps WHERE to_page IS NOT NULL GROUP BY from_page, to_page
"""

SONG_SKIP_RATES = f"""
    WITH {LOGGED_EVENTS_CTE},
    requests AS (SELECT DISTINCT userid, sessionid, millis, song_title FROM logged WHERE {_IN_SESSION}),
    pauses AS (
        SELECT *, lead(millis) OVER (PARTITION BY userid, sessionid ORDER BY millis) - millis AS pause
        FROM (SELECT DISTINCT userid, sessionid, millis FROM requests)
    )
    SELECT song_title, count(*) AS plays, count(pause) AS ended_plays, count(*) FILTER (pause < 30000) AS skips,
           skips / nullif(ended_plays, 0) AS skip_rate
    FROM requests JOIN pauses USING (userid, sessionid, millis) WHERE song_title IS NOT NULL GROUP BY song_title
"""

PEAK_CONCURRENT_PLAYS = f"""
    WITH {LOGGED_EVENTS_CTE},
    plays AS (
        SELECT millis, least(
            millis + 1000 * max(ev_length)::HUGEINT, lead(millis) OVER (PARTITION BY userid, sessionid ORDER BY millis)
        ) AS ends, any_value(moment)::DATE AS play_date
        FROM logged
        WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND song_title IS NOT NULL AND millis IS NOT NULL
          AND ev_length > 0
        GROUP BY userid, sessionid, millis
    ),
    changes AS (
        SELECT millis, 1 AS change, play_date FROM plays
        UNION ALL SELECT ends, -1, NULL FROM plays
        UNION ALL SELECT DISTINCT epoch_ms(play_date), 0, play_date FROM plays
    ),
    levels AS (SELECT *, sum(change) OVER (ORDER BY millis) AS running FROM changes)
    SELECT play_date, sum(change)::BIGINT AS plays_started, max(running)::BIGINT AS peak_plays,
           make_timestamp(1000 * first(millis ORDER BY running DESC, millis)::BIGINT) AS peak_at
    FROM levels WHERE play_date IS NOT NULL GROUP BY play_date
"""
