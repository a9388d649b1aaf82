"""Hash keys: content keys over many attributes and composite keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import col_of

# Text that stands for NULL in a content key; every non-NULL value is
# prefixed with ':' so it can never equal the marker.
_NULL_MARK = "~"


def content_key(cols: Sequence[Column | str]) -> Column:
    """32-hex MD5 that is equal exactly when every attribute is equal,
    NULLs included. Only the last attribute may be free text containing '|'."""
    parts = [F.coalesce(F.concat(F.lit(":"), col_of(c).cast("string")), F.lit(_NULL_MARK)) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def composite_key(*cols: Column | str) -> Column:
    """MD5 of the parts' text joined by '|' (NULL if a part is NULL)."""
    pieces: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit("|"))
        pieces.append(col_of(c).cast("string"))
    return F.md5(F.concat(*pieces))
