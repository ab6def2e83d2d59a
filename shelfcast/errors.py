"""User-facing exceptions for missing or invalid job inputs."""

from collections.abc import Collection, Iterable


class MissingInputError(FileNotFoundError):
    """A required table, export or model is missing or only partially written."""


class ColumnError(ValueError):
    """An input is missing a required column or has duplicate column names."""


class CheckpointError(RuntimeError):
    """A stream's checkpoint does not match the one used to write its tables."""


def require_columns(
    columns: Collection[str], required: Iterable[str], source: str
) -> None:
    """Raise ``ColumnError`` listing any required columns missing from ``source``."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise ColumnError(
            f"{source} lacks {', '.join(missing)}; it has {', '.join(columns)}"
        )
