"""Audits of how title-based joins and first-write-wins merges affect the catalogue and its plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    posexplode,
    struct,
    to_json,
    when,
)

from playmart.functions.text import normalize_text
from playmart.operators.graph import connected_components
from playmart.operators.skew import lookup_join
from playmart.plans import derive
from playmart.schemas import DIM_ARTISTS, DIM_SONGS, STG_EVENTS, STG_SONGS
from playmart.sources.warehouse import Warehouse


def unmatched_titles(spark: SparkSession, location: str) -> DataFrame:
    """Return played titles missing from the song dimension, with the first staged load that would supply each."""
    warehouse = Warehouse(spark, location)
    title = col("title").alias("song_title")
    play_stats = (
        warehouse.read(STG_EVENTS)
        .filter("song_title IS NOT NULL")
        .groupBy("song_title")
        .agg(
            count("*").alias("plays"),
            count_distinct("userid").alias("listeners"),
            F.min("load_no").alias("first_played_load"),
        )
    )
    catalog_titles = warehouse.read(DIM_SONGS).select(title).distinct()
    staged_by_title = (
        warehouse.read(STG_SONGS).filter("song_id IS NOT NULL").groupBy(title)
    )
    first_loads = staged_by_title.agg(F.min("load_no").alias("first_catalog_load"))
    return play_stats.join(catalog_titles, "song_title", "left_anti").join(
        first_loads, "song_title", "left"
    )


def title_fanout(spark: SparkSession, location: str) -> DataFrame:
    """Return played titles that fan out to multiple facts per play due to shared titles or duplicate artist keys."""
    warehouse = Warehouse(spark, location)
    fanout = (
        derive.playable_songs(warehouse.read(DIM_SONGS), warehouse.read(DIM_ARTISTS))
        .groupBy("title")
        .agg(
            count_distinct("song_id").alias("songs"),
            count_distinct("artist_id").alias("artists"),
            F.sum("pairs").alias("facts_per_play"),
        )
        .filter("facts_per_play > 1")
    )
    play_counts = (
        warehouse.read(STG_EVENTS)
        .groupBy(col("song_title").alias("title"))
        .agg(count("*").alias("plays"))
    )
    return fanout.join(play_counts, "title").withColumn(
        "surplus_facts", col("plays") * (col("facts_per_play") - 1)
    )


def ignored_song_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return staged updates that a merge discards because the song already exists, with their changed columns."""
    warehouse = Warehouse(spark, location)
    existing = warehouse.read(DIM_SONGS)
    attributes = [name for name in DIM_SONGS.columns if name != "song_id"]
    # Match variants to existing rows by id, full row and each attribute. JSON keys make the join null-safe.
    column_sets = {"id": [], "row": attributes, **{name: [name] for name in attributes}}
    json_keys = array(
        *(to_json(struct("song_id", *names)) for names in column_sets.values())
    )
    exploded_keys = posexplode(json_keys).alias("aspect", "value")

    staged = warehouse.read(STG_SONGS).filter("song_id IS NOT NULL")
    variants = staged.groupBy(DIM_SONGS.columns).agg(
        F.min("load_no").alias("first_load")
    )
    existing_keys = existing.select(exploded_keys).distinct()
    matches = lookup_join(
        variants.select("*", exploded_keys), existing_keys, ["aspect", "value"]
    )
    has_match = {
        name: bool_or(col("aspect") == index) for index, name in enumerate(column_sets)
    }
    changed_columns = concat_ws(
        ",", *(when(~has_match[name], name) for name in attributes)
    )
    diffs = matches.groupBy(variants.columns).agg(
        has_match["row"].alias("is_stored"), changed_columns.alias("changed_columns")
    )
    return diffs.filter("NOT is_stored").drop("is_stored")


def artist_identity_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster likely duplicate artist ids that are linked, directly or transitively, by a normalized name."""
    warehouse = Warehouse(spark, location)
    staged_edges, existing_edges = (
        warehouse.read(spec).select(
            col("artist_id").alias("member"),
            normalize_text(col("artist_name")).alias("link"),
        )
        for spec in (STG_SONGS, DIM_ARTISTS)
    )
    components = connected_components(
        staged_edges.union(existing_edges).filter("member IS NOT NULL")
    )
    return components.selectExpr(
        "member AS artist_id", "least_member AS cluster_id", "size AS cluster_size"
    )
