"""Path and name expressions for the landing zone and the file ledger."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column) -> Column:
    """The text after the last ``/``."""
    return F.substring_index(path, "/", -1)


def folder_of(path: Column) -> Column:
    """The path up to, not including, its last ``/``."""
    return F.regexp_replace(path, r"/[^/]*$", "")


def strip_trailing_slash(location: Column) -> Column:
    return F.regexp_replace(location, r"/+$", "")


def ledger_path(location: Column, name: Column) -> Column:
    """A ledger row's file path: its folder without trailing ``/``, ``/``, its name."""
    return F.concat(strip_trailing_slash(location), F.lit("/"), name)


def is_csv_name(name: Column) -> Column:
    """Case-sensitive ``.csv`` ending: ``.CSV`` and ``.txt`` are not sales files."""
    return F.coalesce(name.endswith(".csv"), F.lit(False))


def error_key(name: Column, reason: Column, prefix: str = "errors/") -> Column:
    """Quarantine key: prefix, then the name with ``_ERROR_<reason>`` inserted
    before its last ``.`` (or appended when it has none).  A null or empty
    reason leaves the name as it is."""
    ext = F.substring_index(name, ".", -1)
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    marker = F.concat(F.lit("_ERROR_"), reason)
    tagged = F.when(F.instr(name, ".") > 0, F.concat(stem, marker, F.lit("."), ext)).otherwise(
        F.concat(name, marker)
    )
    plain = F.coalesce(reason, F.lit("")) == ""
    return F.concat(F.lit(prefix), F.when(plain, name).otherwise(tagged))
