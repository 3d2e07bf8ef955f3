"""String functions: trimming, empty-to-NULL, Latin-1 mojibake repair, name aliases, number text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of every string when a table is cleaned:
# space, tab, carriage return and line feed.
TRIM_CHARACTERS = " \t\r\n"

# Spellings used by the disease export, mapped to the spelling of the indicator panel.
PANEL_ALIASES: dict[str, str] = {
    "United States of America": "United States",
    "Viet Nam": "Vietnam",
}


def strip_text(c: Column) -> Column:
    """Trim spaces, tabs, CR and LF from both ends; an empty result becomes NULL."""
    trimmed = F.trim(c, F.lit(TRIM_CHARACTERS))
    return F.when(trimmed == F.lit(""), F.lit(None).cast("string")).otherwise(trimmed)


def repair_latin1(c: Column) -> Column:
    """Undo UTF-8 text that was decoded as Latin-1.

    Applies only when every character is at most U+00FF and the Latin-1 bytes form
    valid UTF-8; otherwise (and for NULL) the value is returned unchanged. So
    ``COâ\\x82\\x82`` becomes ``CO₂`` while ``CO₂`` and ``Côte`` stay as they are.
    """
    latin1_only = c.rlike("^[\\u0000-\\u00ff]*$")
    decoded = F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string"))
    return F.coalesce(F.when(latin1_only, decoded), c)


def apply_aliases(c: Column, aliases: Mapping[str, str] = PANEL_ALIASES) -> Column:
    """Replace exact alias spellings by their canonical name; other values pass through."""
    expr = None
    for alias, name in aliases.items():
        expr = (F.when(c == F.lit(alias), F.lit(name)) if expr is None
                else expr.when(c == F.lit(alias), F.lit(name)))
    return c if expr is None else expr.otherwise(c)


def thousands(c: Column) -> Column:
    """Whole number (half to even) with a comma every three digits, e.g. 1235.5 -> '1,236'."""
    return F.format_number(c.cast("double"), 0)


def snake_header(name: str) -> str:
    """Header normalisation: lower case, spaces to underscores."""
    return name.lower().replace(" ", "_")
