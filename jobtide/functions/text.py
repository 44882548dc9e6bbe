"""Text expressions: keys, trimming, HTML stripping and word tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for NULL inside a surrogate key, so that a NULL part and
# an empty part hash differently.
NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"

# A tag is '<', one or more characters other than '>', then '>'.
HTML_TAG = "<[^>]+>"

# A word is a maximal run of Unicode letters or digits.
WORD = r"[\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case MD5 hex of the parts joined by '-', NULL parts as a sentinel."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_SENTINEL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def clean_text(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and inner spaces stay."""
    return F.trim(_col(c))


def clean_title(c: Column | str) -> Column:
    """Lower-case, then remove leading and trailing U+0020 spaces."""
    return F.trim(F.lower(_col(c)))


def strip_html(c: Column | str) -> Column:
    """Delete every tag; entities and the text between tags are kept."""
    return F.regexp_replace(_col(c), HTML_TAG, "")


def word_tokens(c: Column | str) -> Column:
    """Array of lower-cased words (runs of letters or digits), in text order."""
    words = F.regexp_extract_all(_col(c), F.lit(WORD), 0)
    return F.transform(words, lambda w: F.lower(w))
