"""Stage feed lines: parse them once, record the rejected lines, then commit each feed separately."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from playmart.operators.merge import find_new_rows
from playmart.schemas import FEED_REJECTS, STAGING_TABLES
from playmart.sources.feeds import Feed, add_line_numbers, with_read_order
from playmart.sources.mapping import ACCEPTED, BLANK, REJECTED
from playmart.sources.storage import ParquetOutput
from playmart.sources.table import Table
from playmart.sources.warehouse import Warehouse


class RejectedLineError(ValueError):
    """Raised when a feed staged in strict mode contains a rejected line."""

    def __init__(
        self,
        feed: str,
        file_path: str,
        line_no: int,
        reason: str,
        column_name: str | None,
    ):
        detail = f"{reason} for {column_name}" if column_name else reason
        super().__init__(
            f"cannot stage the {feed} feed: line {line_no} of {file_path} is rejected ({detail})"
        )
        self.feed = feed
        self.file_path = file_path
        self.line_no = line_no


@dataclass(frozen=True)
class PendingLoad:
    """Parsed lines that have been written to storage but not yet committed to a table.

    Methods take a `load_no` to select one load, or None for all loads in the batch.

    Attributes:
        counts: line counts by feed name, load number and parse status (`verdict`).
        rejects: an uncommitted version of the error table containing only this batch's rejected lines.
        default_load: the load number assigned to lines that had none.
    """

    warehouse: Warehouse
    output: ParquetOutput
    counts: Mapping[tuple[str, int, str], int]
    rejects: Table
    default_load: int

    @property
    def loads(self) -> list[int]:
        return sorted({load_no for _, load_no, _ in self.counts})

    def lines(self, feed: Feed, parse_status: str, load_no: int | None = None) -> int:
        loads = self.loads if load_no is None else [load_no]
        return sum(
            self.counts.get((feed.name, load, parse_status), 0) for load in loads
        )

    def error_table(self) -> Table:
        """Return the uncommitted error table with only new rejected lines appended, so retries add no duplicates."""
        errors = self.warehouse.table(FEED_REJECTS)
        if errors.parts and self.rejects.parts:
            return errors.append(
                find_new_rows(self.rejects.read(), errors.read(), FEED_REJECTS.key)
            )
        return errors.attach(*self.rejects.parts)

    def staged(self, feed: Feed, load_no: int | None = None) -> Table:
        """Return an uncommitted version of the feed's staging table with the accepted lines appended."""
        table = self.warehouse.table(feed.staging).note(
            "last_load", max([self.default_load - 1, *self.loads])
        )
        return table.attach(
            *self.output.folders(_accepted_partition_glob(feed, load_no))
        )

    def commit(
        self, feeds: Sequence[Feed], load_no: int | None = None, strict: bool = False
    ) -> None:
        """Stage the feeds in order, with one atomic commit per feed.

        If `strict`, a feed with a rejected line raises `RejectedLineError`. Earlier feeds remain
        committed; rows from the failed feed and all later feeds are discarded.
        """
        for index, feed in enumerate(feeds):
            if strict and self.lines(feed, REJECTED, load_no):
                for uncommitted_feed in feeds[index:]:
                    self.output.discard(
                        _accepted_partition_glob(uncommitted_feed, load_no)
                    )
                raise self._first_reject(feed, load_no)
            self.staged(feed, load_no).commit()

    def _first_reject(self, feed: Feed, load_no: int | None) -> RejectedLineError:
        rejects = self.rejects.read().filter(col("feed") == feed.name)
        if load_no is not None:
            rejects = rejects.filter(col("load_no") == load_no)
        return RejectedLineError(
            **rejects.drop("load_no", "line")
            .orderBy("file_path", "line_no")
            .first()
            .asDict()
        )


def _accepted_partition_glob(feed: Feed, load_no: int | None) -> str:
    return f"verdict={ACCEPTED}/feed={feed.name}/load={'*' if load_no is None else load_no}"


def write_pending_load(
    warehouse: Warehouse, parsed_lines: DataFrame, default_load: int | None = None
) -> PendingLoad:
    """Write the parsed lines of one or both feeds, in a single pass and without a shuffle.

    Accepted rows are partitioned by feed and load, ready to be attached to staging, and keep `file_path`
    as an audit column. Lines without a `load_no` get `default_load`, or the next available load number.
    """
    default_load = default_load or 1 + max(
        get_last_load_no(warehouse.table(spec)) for spec in STAGING_TABLES
    )
    has_line_numbers = "line_no" in parsed_lines.columns
    load_no = coalesce("load_no", lit(default_load))
    df = (
        parsed_lines if has_line_numbers else with_read_order(parsed_lines)
    ).withColumns(
        {
            "load_no": load_no,
            "load": load_no,
            "line": when(col("verdict") == REJECTED, col("line")),
        }
    )
    output = warehouse.root.write("deliveries/data", df, "verdict", "feed", "load")

    written = output.read()
    counts = {
        tuple(row[:3]): row[3]
        for row in written.groupBy("feed", "load", "verdict").count().collect()
    }
    error_table = warehouse.create(FEED_REJECTS).emptied()
    if any(parse_status == REJECTED for _, _, parse_status in counts):
        rejected = written.filter(col("verdict") == REJECTED)
        error_table = error_table.append(
            get_rejected_lines(
                rejected if has_line_numbers else add_line_numbers(rejected, written)
            )
        )
    output.discard(f"verdict={{{BLANK},{REJECTED}}}")
    return PendingLoad(warehouse, output, counts, error_table, default_load)


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Select the rejected lines as error table rows. The input must already have line numbers."""
    return parsed_lines.filter(col("verdict") == REJECTED).select(FEED_REJECTS.columns)


def get_last_load_no(table: Table) -> int:
    """Return a staging table's load number high-water mark. Jobs that delete rows first save it in `table.notes`."""
    if "last_load" in table.notes or not table.parts:
        return table.notes.get("last_load", 0)
    return table.read().agg(F.max("load_no")).first()[0] or 0
