"""Text standardisation as native Column expressions.

These rules reproduce the staging step's Python string methods without a UDF:
``str.strip``, ``str.title``, ``str.lower`` and a prefix regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: Unicode white space plus the
# information separators U+001C to U+001F.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"

# Letters that have an upper- or lower-case form; runs of them are the words
# of Python's title case, and every other character separates them.
CASED = r"\p{IsLowercase}\p{IsUppercase}\p{Lt}"

# An address must begin with: non-@ characters, '@', non-@ characters, '.', a non-@ character.
EMAIL_PREFIX = r"^[^@]+@[^@]+\.[^@]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: Column | str) -> Column:
    """Remove white space from both ends, as ``str.strip()`` does."""
    return F.regexp_replace(_col(c), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def title_case(c: Column | str) -> Column:
    """Strip, then capitalise each run of cased letters, as ``s.strip().title()``.

    NULL and '' give NULL; a value of white space only gives ''.
    ``initcap`` alone is not enough: it starts words only after spaces, while
    the rule starts one after any uncased character ('AC/DC' -> 'Ac/Dc').
    """
    src = _col(c)
    stripped = strip_white_space(src)
    runs = F.regexp_extract_all(stripped, F.lit(f"([{CASED}]+|[^{CASED}]+)"), 1)
    titled = F.array_join(
        F.transform(runs, lambda r: F.when(r.rlike(f"^[{CASED}]"), F.initcap(r)).otherwise(r)), ""
    )
    return F.when(src.isNull() | (src == ""), F.lit(None).cast("string")).otherwise(titled)


def normalize_email(c: Column | str) -> Column:
    """Trimmed lower case, or NULL unless the value starts like an address."""
    cleaned = F.lower(strip_white_space(_col(c)))
    return F.when(cleaned.rlike(EMAIL_PREFIX), cleaned)


def trim_spaces(c: Column | str) -> Column:
    """Strip the space character U+0020 from both ends; tabs and no-break spaces stay."""
    return F.btrim(_col(c), F.lit(" "))


def truncate_to_width(c: Column | str, width: int) -> Column:
    """Keep the first ``width`` code points; NULL stays NULL."""
    return F.substring(_col(c), 1, width)
