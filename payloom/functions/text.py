"""Text matching rules for catalog names and search filters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(text: Column) -> Column:
    """Catalog lookup key: names match ignoring case and trailing spaces.

    Null and empty names never match anything, so both map to null.
    """
    key = F.lower(F.rtrim(text))
    return F.when(key != "", key)


def contains_pattern(text: Column, user_filter: str) -> Column:
    """``text`` matches ``'%' + user_filter + '%'`` as a LIKE pattern.

    ``%`` is any run of characters and ``_`` one character; everything else,
    backslashes included, is literal. Case is ignored, accents are not. A null
    text never matches.
    """
    escaped = user_filter.replace("\\", "\\\\")
    return F.coalesce(text.ilike(f"%{escaped}%"), F.lit(False))
