"""String parsing and normalization helpers. Invalid input becomes null instead of failing the job."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from millpond.functions.columns import ColumnOrName

DECIMAL_PATTERN = r"[+-]?\d+(?:\.\d+)?"
INTEGER_PATTERN = r"[+-]?\d{1,15}"


def _extract_full_match(text: ColumnOrName, pattern: str) -> Column:
    return F.regexp_extract(text, rf"^{pattern}\z", 0)


def decimal(text: ColumnOrName) -> Column:
    """Parse digits with an optional sign and fraction as a double. Whitespace and exponents are not accepted."""
    return _extract_full_match(text, DECIMAL_PATTERN).try_cast("double")


def whole_number(text: ColumnOrName) -> Column:
    """Parse up to 15 digits with an optional sign as a bigint."""
    return _extract_full_match(text, INTEGER_PATTERN).try_cast("bigint")


def is_one_of(text: ColumnOrName, words: Iterable[str]) -> Column:
    """Check whether the text matches one of the given ASCII words, ignoring case.

    Uses a regex because ``lower`` would make each JVM build Unicode tables.
    """
    return F.rlike(text, F.lit(rf"(?i)^(?:{'|'.join(map(re.escape, words))})\z"))


def strip(text: ColumnOrName) -> Column:
    """Remove all leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return F.regexp_replace(text, r"(?U)^\s+|(?<!\s)\s+\z", "")


def normalize_key(text: ColumnOrName) -> Column:
    """Trim and uppercase a manually entered code or name for matching."""
    return F.upper(F.trim(text))


def join_sorted(values: ColumnOrName) -> Column:
    """Sort an array of strings and join it with commas."""
    return F.array_join(F.sort_array(values), ",")
