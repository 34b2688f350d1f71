"""Normalize source field names into column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Applied in order to the lowercased field name.
_REPLACEMENTS = (("nibrs", ""), (" ", "_"), ("__", "_"))


def normalize_column_name(field: str) -> str:
    """Convert a field name to a column name, e.g. `NIBRS Offense Code` to `offense_code`."""
    name = field.lower()
    for old, new in _REPLACEMENTS:
        name = name.replace(old, new)
    return name.strip("_")


def plain_name_of(field: Column) -> Column:
    """Apply the `normalize_column_name` rules to a column of field names."""
    name = F.lower(field)
    for old, new in _REPLACEMENTS:
        name = F.replace(name, F.lit(old), F.lit(new))
    return F.btrim(name, F.lit("_"))
