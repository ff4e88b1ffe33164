"""Failures that are made up for the tests."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from playmart.sources.table import Table


@contextmanager
def crash_after_commit_to(spec):
    """Inject a crash right after the next non-empty commit to a table, and expect the job or stream to fail."""
    original_commit = Table.commit

    def commit_and_crash(table):
        committed = original_commit(table)
        if table.spec is spec and table.parts:
            raise RuntimeError("crash made up for the test")
        return committed

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="crash made up"
    ):
        patch.setattr(Table, "commit", commit_and_crash)
        yield


@contextmanager
def unreadable(*parts):
    """Temporarily overwrite the Parquet files in `parts` with zeros so that any attempt to read them fails."""
    files = [
        file
        for part in parts
        for file in Path(part.removeprefix("file:")).rglob("*.parquet")
    ]
    contents = [file.read_bytes() for file in files]
    assert files
    for file, content in zip(files, contents):
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in zip(files, contents):
        file.write_bytes(content)
