"""Column expressions shared by the scans and analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lineup documents live at .../league_<L>/team_<T>/<G>_event.json.
LINEUP_PATH = r"league_([0-9]+)/team_([0-9]+)/([0-9]+)_event\.json\z"

# A footballer id in a live score map key: base-10, optional sign, digits only.
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"

# Position codes of the player dimension and their report labels; any other
# code, a null code or an unknown footballer is reported as "00".
POSITION_LABELS = {1: "GKP", 2: "DEF", 3: "MID", 4: "FWD"}
UNKNOWN_POSITION = "00"

# First lineup slot that is on the bench.
FIRST_BENCH_SLOT = 12


def strict_long(text: Column) -> Column:
    """A string read as a base-10 BIGINT, or null when it is not one."""
    return F.when(text.rlike(SIGNED_INTEGER), text.try_cast("long"))


def live_file_gameweek(path: Column) -> Column:
    """Gameweek of a live score file: leading digits of the last path segment,
    up to its first '_' or '.' ('gw/12_live.json' gives 12); null otherwise."""
    segment = F.regexp_extract(path, r"([^/]*)$", 1)
    prefix = F.regexp_extract(segment, r"^([^_.]*)", 1)
    return F.when(prefix.rlike(r"^[0-9]+$"), prefix.try_cast("long"))


def lineup_path_key(path: Column, group: int) -> Column:
    """League (1), team (2) or gameweek (3) of a lineup document path, or null
    when the path is not a lineup document."""
    matched = path.rlike(LINEUP_PATH)
    return F.when(matched, F.regexp_extract(path, LINEUP_PATH, group).try_cast("long"))


def decode_position(element_type: Column) -> Column:
    """Position label of a position code; everything else is '00'."""
    expr = None
    for code, label in POSITION_LABELS.items():
        expr = (F.when(element_type == code, label) if expr is None
                else expr.when(element_type == code, label))
    return expr.otherwise(UNKNOWN_POSITION)


def concat_skip_nulls(*parts: Column) -> Column:
    """Concatenation in which a null part counts as empty text."""
    return F.concat_ws("", *parts)


def team_image(short_name: Column) -> Column:
    """Dashboard image path of a team."""
    return concat_skip_nulls(F.lit("app/static/"), short_name, F.lit(".png"))


def full_name(first: Column, last: Column) -> Column:
    """Manager's full name, first and last separated by one space."""
    return concat_skip_nulls(first, F.lit(" "), last)
