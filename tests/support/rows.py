"""Row factories with sensible defaults, and plain Parquet table writers. All people and songs are fictional."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart import Warehouse
from playmart.schemas import LOG_LINES, SONG_LINES, WAREHOUSE_TABLES, TableSpec

NOON = datetime(2024, 11, 3, 12)


def ts(moment: datetime = NOON, **later: float) -> str:
    """Format `moment`, plus an optional offset, as the epoch milliseconds string used in the event log."""
    return str(
        (moment + timedelta(**later) - datetime(1970, 1, 1))
        // timedelta(milliseconds=1)
    )


def make_event(**values) -> dict:
    user = {
        "userid": 1,
        "first_name": "Ann",
        "last_name": "Oak",
        "gender": "F",
        "level": "free",
    }
    return {
        **user,
        "sessionid": 10,
        "page": "NextSong",
        "song_title": "Tide",
        "ts": ts(),
        "load_no": 1,
        **values,
    }


def make_song_record(**values) -> dict:
    song = {"song_id": "S1", "title": "Tide", "year": 1999, "duration": 200}
    return {**song, "artist_id": "A1", "artist_name": "Reed", "load_no": 1, **values}


def make_fact(songplay_id: int, **values) -> dict:
    play = {
        "start_time": NOON,
        "user_id": 1,
        "level": "free",
        "song_id": "S1",
        "artist_id": "A1",
        "session_id": "10",
    }
    return {"songplay_id": songplay_id, **play, **values}


def make_artist(**values) -> dict:
    return {"artist_id": "A1", "artist_name": "Reed", **values}


def make_user(**values) -> dict:
    return {
        "user_id": 1,
        "first_name": "Ann",
        "last_name": "Oak",
        "gender": "F",
        "level": "free",
        **values,
    }


def make_time_row(moment: datetime) -> dict:
    date_parts = {
        name: getattr(moment, name) for name in ("hour", "day", "month", "year")
    }
    return {
        "start_time": moment,
        "week": moment.isocalendar().week,
        "weekday": moment.isoweekday() % 7,
        **date_parts,
    }


def line(text: str, load_no: int = 7) -> dict:
    return {"file_path": "a.json", "line_no": 1, "load_no": load_no, "line": text}


def make_log_line(**values) -> str:
    return json.dumps(
        {
            "userId": "1",
            "sessionId": 10,
            "song": "Tide",
            "ts": int(ts()),
            "level": "free",
            **values,
        }
    )


def make_song_line(**values) -> str:
    return json.dumps(
        {
            "song_id": "S1",
            "title": "Tide",
            "artist_id": "A1",
            "duration": 200.9,
            **values,
        }
    )


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, using Arrow so that reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_rows(path: Path, spec: TableSpec, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema)), path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all nine tables and return their location. Omitted tables are written empty."""
    for spec in (*WAREHOUSE_TABLES, LOG_LINES, SONG_LINES):
        write_rows(folder / f"{spec.name}.parquet", spec, tables.pop(spec.name, ()))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def append(warehouse: Warehouse, spec: TableSpec, rows: Iterable[dict]) -> None:
    """Append rows to a table as a single file and commit."""
    warehouse.table(spec).append(
        make_df(warehouse.spark, spec.schema, rows).coalesce(1)
    ).commit()


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
