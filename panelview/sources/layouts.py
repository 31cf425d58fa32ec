"""Feed layouts: column lists, header spellings over the years and the 2022-05 cutover.

Feeds are kept in their *landed* form: one text column per header spelling a
file may use (``FAT.EXP`` lands as ``fat_dot_exp``, ``SKY CINEMA`` as
``sky_cinema``) plus where the row came from (``year``, ``month`` of the month
folder, ``src_file``, ``line_no``, ``delivered_at``). The loaders turn landed
rows into the conformed tables, so layout history lives here as data.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

# Default span of the feeds.
FEED_START = dt.date(2018, 10, 1)
FEED_END = dt.date(2022, 12, 31)
# First day of the meter trial, which runs beside the regular feed.
TRIAL_START = dt.date(2022, 7, 1)

# Person types: I individual, G guest.
DEFAULT_PERSON_TYPES = ("I", "G")
# Statement types kept for audience work: L live, V time-shifted.
STATEMENT_TYPES = ("L", "V")

# First month whose statement files carry the three class columns and whose class lookups exist.
NEW_LAYOUT_FROM = (2022, 5)
# Last month whose panel files use the old age headers (ETA12, ETA23).
OLD_AGE_HEADERS_UNTIL = (2019, 9)

# Registry roots in precedence order: a code named in two roots takes the earlier root's name.
REGISTRY_ROOTS = ("national", "local", "circuit")

# Conformed panel columns, in output order.
PANEL_COLUMNS = (
    "DATA", "PANEL", "PRG", "TIPO", "FAT_EXP", "CS", "CSE", "STUDI", "SESSO", "ETA11",
    "ABBONATO", "ETA22", "SKY_CINEMA", "SKY_SPORT", "SKY_CALCIO", "MYSKY",
    "NUOVECLASSIETA", "REGIONE", "CSE30", "BROADBAND",
)

# Conformed statement columns, in output order.
STATEMENT_COLUMNS = (
    "DATA", "PANEL", "PRG", "TIPO", "TIPO_STM", "EMITTENTE", "ORAI_LIVE", "DURATA_LIVE",
    "TOTALE_EMITTENTI", "CLASSIFICAZIONE_ASCOLTO", "CLASSIFICAZIONE_DEVICE",
    "DESCRIZIONE_CLASSIFICAZIONE_DEVICE", "DESCRIZIONE_CLASSIFICAZIONE_ASCOLTO",
)
# Statement columns that only files from the new layout carry.
NEW_LAYOUT_COLUMNS = ("TOTALE_EMITTENTI", "CLASSIFICAZIONE_ASCOLTO", "CLASSIFICAZIONE_DEVICE")

# The eleven data columns of a statement line, as landed.
STATEMENT_DATA_COLUMNS = (
    "data", "panel", "prg", "tipo", "tipo_stm", "emittente", "orai_live", "durata_live",
    "totale_emittenti", "classificazione_ascolto", "classificazione_device",
)

LINEAGE_COLUMNS = ("year", "month", "src_file", "line_no", "delivered_at")


@dataclass(frozen=True)
class Spelling:
    """A landed column that fills a conformed column, optionally only up to some month."""

    landed: str
    until: tuple[int, int] | None = None


# Landed spellings for each conformed panel column, in order of preference.
PANEL_SPELLINGS: dict[str, tuple[Spelling, ...]] = {
    "FAT_EXP": (Spelling("fat_exp"), Spelling("fat_dot_exp")),
    "CSE30": (Spelling("cse30"), Spelling("cse3_dot_0")),
    "ETA11": (Spelling("eta11"), Spelling("eta12", until=OLD_AGE_HEADERS_UNTIL)),
    "ETA22": (Spelling("eta22"), Spelling("eta23", until=OLD_AGE_HEADERS_UNTIL)),
}


def landed_name(header: str) -> str:
    """Landed column name of a file header: lower case, ``.`` as ``_dot_``, spaces as ``_``."""
    name = header.strip().lower().replace(".", "_dot_")
    return re.sub(r"\s+", "_", name)


def panel_spellings(column: str) -> tuple[Spelling, ...]:
    return PANEL_SPELLINGS.get(column, (Spelling(column.lower()),))
