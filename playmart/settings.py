"""Configuration for the entry points."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields
from pathlib import Path


class SettingsError(ValueError):
    """Raised when settings are malformed or invalid for the job."""


@dataclass(frozen=True)
class Settings:
    """Warehouse and feed locations, plus load options. Locations are Hadoop paths or URIs.

    Attributes:
        warehouse: root directory of the warehouse tables.
        log_folder: directory of activity log JSON Lines files.
        song_folder: directory of song catalog JSON Lines files.
        log_mapping: path mapping file for the log. Defaults to the bundled mapping.
        strict: fail on a malformed line or a missing required value instead of quarantining the record.
        keep_user_names: update only the subscription level of existing users instead of replacing their rows.
    """

    warehouse: str
    log_folder: str | None = None
    song_folder: str | None = None
    log_mapping: str | None = None
    strict: bool = False
    keep_user_names: bool = False

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Load and validate settings from a TOML file whose keys match the attributes of this class."""
        values = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        expected_types = {
            field.name: bool if isinstance(field.default, bool) else str
            for field in fields(cls)
        }
        for name, value in values.items():
            if name not in expected_types:
                raise SettingsError(f"{path}: unknown setting {name!r}")
            if not isinstance(value, expected_types[name]):
                raise SettingsError(
                    f"{path}: {name!r} must be of type {expected_types[name].__name__}"
                )
        if "warehouse" not in values:
            raise SettingsError(f"{path}: the setting 'warehouse' is missing")
        return cls(**values)
