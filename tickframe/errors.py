"""Exceptions and validation checks that make a job fail fast on invalid input."""

from pyspark.sql import DataFrame


class InputError(Exception):
    """A job cannot run on the input it was given."""


class MissingInputError(InputError, FileNotFoundError):
    """An input file or folder does not exist."""


class MissingColumnError(InputError, ValueError):
    """A table is missing a required column."""


class EmptyInputError(InputError, ValueError):
    """The input has no valid rows to process."""


class OccupiedOutputError(InputError, FileExistsError):
    """An output path contains files that were not written by a job."""


def require_columns(df: DataFrame, description: str, *columns: str) -> None:
    """Raise ``MissingColumnError``, citing ``description``, if ``df`` lacks any of ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"Column {', '.join(missing)} is missing from {description}; found {', '.join(df.columns)}."
        )


def require_rows(df: DataFrame, description: str) -> None:
    """Raise ``EmptyInputError``, citing ``description``, if ``df`` is empty."""
    if df.isEmpty():
        raise EmptyInputError(
            f"No usable rows in {description}; check for missing prices or dates."
        )
