"""Row keys of the wide-column stores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_key(c: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 text of a value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.md5(c.cast("string"))


def cell_text(c: Column | str) -> Column:
    """A value as cell text: NULL and '' become the text 'null'."""
    c = F.col(c) if isinstance(c, str) else c
    t = c.cast("string")
    return F.when(t.isNull() | (t == ""), F.lit("null")).otherwise(t)
