"""Text normalisation: accents, white space, product labels, permits and place names."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from surtidor.functions.parsing import strip_outer_space

# Unicode blocks whose precomposed letters are mapped to their base letter: Latin-1
# Supplement, Latin Extended-A and -B, Greek, Cyrillic, Latin Extended Additional and Greek Extended.
_ACCENTED_RANGES = ((0x00C0, 0x024F), (0x0370, 0x052F), (0x1E00, 0x1FFF))


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Build the translate() table from Unicode decomposition: letter -> base letter."""
    src, dst = [], []
    for lo, hi in _ACCENTED_RANGES:
        for code in range(lo, hi + 1):
            ch = chr(code)
            base = "".join(b for b in unicodedata.normalize("NFD", ch) if not unicodedata.combining(b))
            if len(base) == 1 and base != ch:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


def strip_accents(c: Column) -> Column:
    """Decompose accented letters and drop combining marks ('Diésel' -> 'Diesel', 'Ñ' -> 'N')."""
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(c, src, dst), r"\p{M}+", "")


def collapse_space(c: Column) -> Column:
    """Trim outer white space and make every inner run of white space one blank."""
    return F.regexp_replace(strip_outer_space(c), r"\s+", " ")


# Text with something besides white space and combining marks normalises to a non-empty label.
NON_BLANK_LABEL = r"[^\s\p{M}]"


# Labels made only of these characters are already canonical.
CANONICAL_LABEL = r"^[a-z0-9]+\z"


def normalize_product_text(raw: Column) -> Column:
    """Canonical product name of a label: tidy blanks, lower case, no accents.

    Labels that are already canonical (the vast majority) skip the accent and blank rules.
    """
    return F.when(raw.rlike(CANONICAL_LABEL), raw).otherwise(strip_accents(F.lower(collapse_space(raw))))


def normalize_product(raw: Column) -> Column:
    """Canonical product name; NULL for a NULL or blank label."""
    return F.when(raw.rlike(NON_BLANK_LABEL), normalize_product_text(raw))


def permit_key(cre_id: Column) -> Column:
    """Permit number as a join key: outer white space removed, upper-cased."""
    return F.upper(strip_outer_space(cre_id))


def normalize_region(c: Column) -> Column:
    """State or city name for grouping: tidy blanks, upper case, no accents."""
    return strip_accents(F.upper(collapse_space(c)))


def clean_station_name(name: Column) -> Column:
    """Display name: '&amp;' decoded, blanks tidied, upper case, accents and 'Ñ' kept.

    The entity text is matched in any case, so the case of the input never changes the result.
    """
    n = F.upper(collapse_space(F.regexp_replace(name, r"(?i)&amp;", "&")))
    return F.when(n != F.lit(""), n)


def name_tokens(name: Column) -> Column:
    """Distinct runs of letters and digits of a station name, for similarity matching."""
    n = strip_accents(F.upper(F.replace(name, F.lit("&amp;"), F.lit("&"))))
    return F.array_distinct(F.filter(F.split(n, r"[^\p{L}\p{N}]+"), lambda t: t != F.lit("")))
