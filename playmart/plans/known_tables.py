"""Registry of all tables declared by the jobs, for tools that look up a table by name."""

from playmart.plans import aggregates, exports
from playmart.schemas import FEED_REJECTS, STAGING_ARCHIVE_TABLES, WAREHOUSE_TABLES
from playmart.streaming.tables import STREAM_TABLES

KNOWN_TABLES = (
    *WAREHOUSE_TABLES,
    *STAGING_ARCHIVE_TABLES.values(),
    *STREAM_TABLES,
    FEED_REJECTS,
    aggregates.DAILY_SONG_PLAYS,
    aggregates.DAILY_USERS,
    exports.WIDE_PLAYS,
    exports.LEVEL_HISTORY,
)
