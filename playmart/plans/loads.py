"""Incremental loads from staging into each star schema table.

A load produces the same result as merging everything staged so far. Since staging is append-only, each load
receives the previously merged part of each source and derives only the rows that may have changed since.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from playmart.functions.calendar import covering_ranges, day_of
from playmart.operators.frames import union_by_name
from playmart.operators.marks import POSITION, flag_by_position, with_row_position
from playmart.operators.merge import (
    find_new_rows,
    find_new_rows_by_time,
    replace_by_key,
    update_from,
)
from playmart.operators.sieve import apply_bloom_filter
from playmart.operators.sizing import is_small, measured
from playmart.operators.skew import find_hot_keys_and_days, lookup_join
from playmart.plans import derive
from playmart.plans.inserts import read_overlapping_days
from playmart.schemas import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_TIME,
    DIM_USERS,
    FACT_SONGPLAYS,
    STG_EVENTS,
    STG_SONGS,
    TableSpec,
)
from playmart.sources.storage import materialize
from playmart.sources.table import Table
from playmart.sources.value_index import prune_parts_by_value


@dataclass(frozen=True)
class IncrementalSource:
    """A source table for a load: the full table (`whole`) and the part already merged (`old`)."""

    whole: Table
    old: Table

    @property
    def new(self) -> Table:
        return self.whole.since(self.old)


@dataclass(frozen=True)
class LoadSpec:
    """Specification for loading one target table.

    Attributes:
        rows: takes the target and one `IncrementalSource` for each of `sources`, and returns the rows to write.
        replaces_target: whether those rows overwrite the target instead of being appended to it.
    """

    name: str
    target: TableSpec
    sources: tuple[TableSpec, ...]
    rows: Callable[..., DataFrame]
    replaces_target: bool = False


def new_songs(target: Table, records: IncrementalSource) -> DataFrame:
    """Return all staged variants of song IDs missing from the dimension. Existing songs are never updated."""
    staged = records.new.read()
    return find_new_rows(derive.song_rows(staged), target.read(), DIM_SONGS.key, staged)


def new_artists(target: Table, records: IncrementalSource) -> DataFrame:
    """Return all staged variants of artist IDs missing from the dimension. Existing artists are never updated."""
    staged = records.new.read()
    return find_new_rows(
        derive.artist_rows(staged), target.read(), DIM_ARTISTS.key, staged
    )


def replaced_users(target: Table, events: IncrementalSource) -> DataFrame:
    """Return the user dimension with staged users upserted, replacing all their rows. Other users are unchanged."""
    existing = target.read().withColumn("from_staging", lit(False))
    return replace_by_key(
        existing,
        _staged_users(target, events).withColumn("from_staging", lit(True)),
        DIM_USERS.key,
    )


def relevelled_users(target: Table, events: IncrementalSource) -> DataFrame:
    """Return the user dimension with each staged user's level updated to their maximum staged level."""
    return _with_staged_levels(target.read(), _staged_users(target, events))


def relevelled_and_new_users(target: Table, events: IncrementalSource) -> DataFrame:
    """Update levels as in `relevelled_users`, and add the staged rows of users missing from the dimension."""
    existing = target.read()
    staged = _staged_users(target, events)
    updated = _with_staged_levels(existing, staged).withColumn("is_new", lit(False))
    new_users = find_new_rows(staged, existing, DIM_USERS.key)
    return union_by_name(
        [
            updated,
            new_users.withColumns({"from_staging": lit(True), "is_new": lit(True)}),
        ]
    )


def new_times(target: Table, events: IncrementalSource) -> DataFrame:
    """Return the staged event timestamps missing from the time dimension, with their calendar columns."""
    return build_missing_time_rows(target, derive.event_times(events.new.read()))


def build_missing_time_rows(target: Table, times: DataFrame) -> DataFrame:
    """Build the missing time dimension rows for `times`. Both join sides have unique keys, so there is no skew."""
    return derive.with_calendar_columns(
        times.distinct().join(
            read_overlapping_days(target, times), "start_time", "left_anti"
        )
    )


def new_plays(
    target: Table,
    events: IncrementalSource,
    songs: IncrementalSource,
    artists: IncrementalSource,
) -> DataFrame:
    """Return the missing facts by matching new events to all songs, and old events to late-arriving songs."""
    plays = derive.logged_plays(events.new.read())
    new_matches = _find_new_matches(
        target, plays, derive.playable_songs(songs.whole.read(), artists.whole.read())
    )
    if events.old.parts and (songs.new.parts or artists.new.parts):
        new_matches = new_matches.unionByName(
            late_matches(target, events.old, songs, artists)
        )
    return derive.expand_to_fact_rows(new_matches)


def _find_new_matches(
    target: Table, plays: DataFrame, song_lookup: DataFrame
) -> DataFrame:
    """Return matches missing from the fact table. One pass over the plays finds their dates and both joins' hot keys."""
    existing = target.read()
    if all(map(is_small, (plays, song_lookup, existing))):
        return find_new_rows(
            derive.match_titles(plays, song_lookup), existing, derive.PLAY_KEY, plays
        )
    (hot_titles, hot_user_times), days = find_hot_keys_and_days(
        plays, day_of("start_time"), ["title"], ["user_id", "start_time"]
    )
    matches = derive.match_titles(plays, song_lookup, hot_titles)
    return find_new_rows_by_time(
        matches,
        target.read_days(covering_ranges(days)),
        derive.PLAY_KEY,
        "start_time",
        hot_user_times,
    )


def late_matches(
    target: Table,
    events: Table,
    songs: IncrementalSource,
    artists: IncrementalSource,
    mostly_known: bool = False,
) -> DataFrame:
    """Match previously merged events to newly playable songs, and return the matches missing from the fact table.

    Set `mostly_known` if most matches are already loaded: a key-only pass then finds the remaining events first.
    """
    late_songs = derive.playable_songs(
        songs.new.read(), artists.whole.read()
    ).unionByName(derive.playable_songs(songs.old.read(), artists.new.read()))
    late_songs = measured(late_songs)
    pruned_events = prune_parts_by_value(
        events, "song_title", late_songs.select("title")
    ).read()
    if mostly_known and not is_small(pruned_events):
        plays = _find_plays_missing_facts(
            target, with_row_position(pruned_events), late_songs
        )
    else:
        plays = _prefilter_by_title(derive.logged_plays(pruned_events), late_songs)
    matches = measured(derive.match_titles(plays, late_songs))
    return find_new_rows(
        matches,
        read_overlapping_days(target, matches),
        derive.PLAY_KEY,
        matches.select("song_id"),
    )


def _prefilter_by_title(plays: DataFrame, song_lookup: DataFrame) -> DataFrame:
    """Bloom-filter plays by title unless the lookup is small, so that only likely matches are shuffled."""
    return (
        plays
        if is_small(song_lookup)
        else apply_bloom_filter(plays, song_lookup, ["title"])
    )


def _find_plays_missing_facts(
    target: Table, events: DataFrame, song_lookup: DataFrame
) -> DataFrame:
    """Return plays missing a fact for at least one playable song with their title. `events` must have row positions."""
    keys = derive.logged_plays(events, *POSITION).select(
        *POSITION, "title", "user_id", "start_time"
    )
    keys = _prefilter_by_title(keys, song_lookup)
    matches = measured(
        lookup_join(keys, song_lookup.select("title", "song_id"), ["title"]).drop(
            "title"
        )
    )
    new_matches = find_new_rows(
        matches, read_overlapping_days(target, matches), derive.PLAY_KEY
    )
    return materialize(
        derive.logged_plays(
            flag_by_position(events, new_matches, "lacks").filter("lacks")
        )
    )


def _staged_users(target: Table, events: IncrementalSource) -> DataFrame:
    """Return the user rows for all staged events, reusing `from_staging` rows instead of rereading old events."""
    staged = derive.user_rows(events.new.read())
    if events.old.parts:
        staged = staged.unionByName(
            target.read("from_staging").filter("from_staging").drop("from_staging")
        ).distinct()
    return measured(staged)


def _with_staged_levels(existing: DataFrame, staged: DataFrame) -> DataFrame:
    updated = update_from(
        existing.withColumn("old_level", col("level")),
        derive.resolve_user_levels(staged),
        DIM_USERS.key,
    )
    return updated.withColumnRenamed("matched", "from_staging")


SONGS_LOAD = LoadSpec("songs", DIM_SONGS, (STG_SONGS,), new_songs)
ARTISTS_LOAD = LoadSpec("artists", DIM_ARTISTS, (STG_SONGS,), new_artists)
USERS_LOAD = LoadSpec(
    "users", DIM_USERS, (STG_EVENTS,), replaced_users, replaces_target=True
)
USER_LEVELS_LOAD = LoadSpec(
    "user_levels", DIM_USERS, (STG_EVENTS,), relevelled_users, replaces_target=True
)
USERS_KEEP_NAMES_LOAD = LoadSpec(
    "users_keeping_names",
    DIM_USERS,
    (STG_EVENTS,),
    relevelled_and_new_users,
    replaces_target=True,
)
TIME_LOAD = LoadSpec("time", DIM_TIME, (STG_EVENTS,), new_times)
PLAYS_LOAD = LoadSpec(
    "plays", FACT_SONGPLAYS, (STG_EVENTS, DIM_SONGS, DIM_ARTISTS), new_plays
)


def get_star_loads(keep_user_names: bool = False) -> tuple[LoadSpec, ...]:
    """Return the five loads in execution order. Plays load last so that they see the refreshed dimensions."""
    return (
        SONGS_LOAD,
        ARTISTS_LOAD,
        USERS_KEEP_NAMES_LOAD if keep_user_names else USERS_LOAD,
        TIME_LOAD,
        PLAYS_LOAD,
    )
