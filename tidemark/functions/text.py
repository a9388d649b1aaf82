"""Text standardisation as Spark Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented vowels that lose their accent in standardised names (both cases);
# Ñ/ñ is deliberately absent: it stays a letter of its own.
_ACCENTED = "áéíóúüÁÉÍÓÚÜ"
_PLAIN = "aeiouuAEIOUU"

# Latin letters folded to ASCII when comparing names loosely: the letter with
# its accent removed, Ñ becoming N and Ç becoming C.
_FOLD_FROM = "ÀÁÂÃÄÅàáâãäåÈÉÊËèéêëÌÍÎÏìíîïÒÓÔÕÖòóôõöÙÚÛÜùúûüÑñÇçÝýÿ"
_FOLD_TO = "AAAAAAaaaaaaEEEEeeeeIIIIiiiiOOOOOoooooUUUUuuuuNnCcYyy"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Accent-free, single-spaced, trimmed, upper-case text; empty becomes NULL.

    Only á é í ó ú ü lose accents; Ñ is kept.
    """
    c = col_of(c)
    collapsed = F.regexp_replace(F.translate(c, _ACCENTED, _PLAIN), r"\s+", " ")
    return F.nullif(F.upper(F.trim(collapsed)), F.lit(""))


def fold_ascii(c: Column | str) -> Column:
    """Lower-case ASCII letters and digits only, for loose name matching."""
    c = col_of(c)
    return F.regexp_replace(F.lower(F.translate(c, _FOLD_FROM, _FOLD_TO)), "[^a-z0-9]", "")


def default_if_blank(c: Column | str, default: str) -> Column:
    """NULL or empty text becomes ``default``."""
    return F.coalesce(F.nullif(col_of(c), F.lit("")), F.lit(default))


def base_name(c: Column | str) -> Column:
    """The text after the last '/', or the whole value when it has none."""
    return F.substring_index(col_of(c), "/", -1)


def label_matches(label: Column | str, official: Column | str, min_len: int = 3) -> Column:
    """True when a word of ``label`` (split on spaces and '_') of at least
    ``min_len`` folded characters occurs inside the folded ``official`` name."""
    folded_official = fold_ascii(official)
    words = F.split(col_of(label), "[ _]+")
    return F.exists(
        words,
        lambda w: (F.length(fold_ascii(w)) >= min_len) & (F.instr(folded_official, fold_ascii(w)) > 0),
    )
