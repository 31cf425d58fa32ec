"""Channel-code and person-key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelview.functions.days import as_column

# Fixed-width registry layout: a four-character code, then a name of up to 100 characters.
CODE_WIDTH = 4
NAME_WIDTH = 100
RECORD_SEPARATOR = "|"


def registry_record(line: str | Column) -> Column:
    """The part of a registry line before its first ``|`` (the whole line if none)."""
    return F.substring_index(as_column(line), RECORD_SEPARATOR, 1)


def registry_code(record: str | Column) -> Column:
    """Characters 1-4 of a registry record."""
    return F.substring(as_column(record), 1, CODE_WIDTH)


def registry_name(record: str | Column) -> Column:
    """Characters 5-104 of a registry record without trailing spaces; ``''`` for a code-only line."""
    return F.rtrim(F.substring(as_column(record), CODE_WIDTH + 1, NAME_WIDTH))


def pad_channel_code(code: str | Column) -> Column:
    """Left-pad a code with zeros to four characters, cutting longer ones (``7`` -> ``0007``)."""
    return F.lpad(as_column(code), CODE_WIDTH, "0")


def person_key(panel: str | Column, prg: str | Column) -> Column:
    """Household id followed by member number; null when either is null."""
    return F.concat(as_column(panel), as_column(prg))
