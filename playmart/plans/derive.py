"""Transformations from staged rows to star schema rows. Nothing here reads or writes storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    dayofweek,
    explode,
    hour,
    lit,
    month,
    sequence,
    weekofyear,
    year,
)

from playmart.functions.epoch import event_second
from playmart.operators.skew import HotKeySource, lookup_join
from playmart.schemas import DIM_SONGS, FACT_SONGPLAYS

# A play whose key already exists in the fact table is not inserted again, regardless of its session.
PLAY_KEY = ("user_id", "song_id", "start_time")
PLAY_VALUES = [
    name for name in FACT_SONGPLAYS.columns if name != FACT_SONGPLAYS.identity
]


def song_rows(records: DataFrame, *also: str) -> DataFrame:
    """Return the distinct song rows from staged catalogue records, keeping every variant of an ID."""
    return records.select(*DIM_SONGS.columns, *also).distinct()


def artist_rows(records: DataFrame, *also: str) -> DataFrame:
    """Return the distinct artist rows from staged catalogue records, keeping every variant of an ID."""
    location_cols = [
        col(f"artist_{name}").alias(name)
        for name in ("location", "latitude", "longitude")
    ]
    return records.select("artist_id", "artist_name", *location_cols, *also).distinct()


def user_rows(events: DataFrame) -> DataFrame:
    """Return the distinct non-anonymous user rows from staged events. A user seen at two levels has two rows."""
    users = events.select(
        col("userid").alias("user_id"), "first_name", "last_name", "gender", "level"
    )
    return users.filter("user_id IS NOT NULL").distinct()


def resolve_user_levels(users: DataFrame) -> DataFrame:
    """Return each user's maximum level, so 'paid' takes precedence over 'free' regardless of staging order."""
    return users.groupBy("user_id").agg(F.max("level").alias("level"))


def event_times(events: DataFrame) -> DataFrame:
    """Return each staged event's timestamp at second precision as `start_time`, or null if it has no valid time."""
    return events.select(event_second().alias("start_time"))


def with_calendar_columns(df: DataFrame) -> DataFrame:
    """Add the date and time parts of `start_time`, using ISO weeks, calendar years and Sunday as weekday 0."""
    return df.withColumns(
        {
            "hour": hour("start_time"),
            "day": dayofmonth("start_time"),
            "week": weekofyear("start_time"),
            "month": month("start_time"),
            "year": year("start_time"),
            "weekday": dayofweek("start_time") - 1,
        }
    )


def logged_plays(events: DataFrame, *also: str) -> DataFrame:
    """Select the events with a song `title`, regardless of page, and map them to the fact table's columns."""
    return events.filter("song_title IS NOT NULL").select(
        col("song_title").alias("title"),
        event_second().alias("start_time"),
        col("userid").alias("user_id"),
        "level",
        col("sessionid").cast("string").alias("session_id"),
        "location",
        col("useragent").alias("user_agent"),
        *also,
    )


def playable_songs(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Return each (title, song_id, artist_id) with a known artist, and its number of song-artist row `pairs`.

    Both dimensions may contain duplicate IDs. Pre-aggregating each side keeps the join one-to-many.
    """
    titled_songs = songs.filter("title IS NOT NULL")
    song_counts = titled_songs.groupBy("title", "song_id", "artist_id").agg(
        count("*").alias("song_rows")
    )
    artist_counts = artists.groupBy("artist_id").agg(count("*").alias("artist_rows"))
    return lookup_join(
        song_counts, artist_counts, ["artist_id"], origin=titled_songs
    ).select(
        "title",
        "song_id",
        "artist_id",
        (col("song_rows") * col("artist_rows")).alias("pairs"),
    )


def match_titles(
    plays: DataFrame, song_lookup: DataFrame, origin: HotKeySource = None
) -> DataFrame:
    """Join logged plays to all playable songs with the exact same title, dropping unmatched plays."""
    return lookup_join(plays, song_lookup, ["title"], origin=origin).select(
        *PLAY_VALUES, "pairs"
    )


def expand_to_fact_rows(matches: DataFrame) -> DataFrame:
    """Explode each match into one fact row per song-artist pair. Apply last to avoid shuffling the duplicates."""
    return matches.select(
        *PLAY_VALUES, explode(sequence(lit(1), "pairs")).alias("copy")
    ).drop("copy")
