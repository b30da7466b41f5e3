"""Parsing ids out of list text and writing id lists as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only.
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# ASCII digits only.
_DIGITS = r"^[0-9]+\z"


def _trim_spaces(text: Column) -> Column:
    return F.trim(text, F.lit(" "))


def parse_user_id(text: Column) -> Column:
    """A signed 64-bit id from text trimmed of spaces, or NULL.

    Accepts an optional sign and ASCII digits, leading zeros included (``007`` is 7).
    Full-width digits, letters, blanks and values beyond 64 bits give NULL.
    """
    t = _trim_spaces(text)
    return F.when(t.rlike(_SIGNED_DIGITS), t.try_cast("bigint"))


def parse_item_id(text: Column) -> Column:
    """A positive 64-bit item id from text trimmed of spaces, or NULL.

    Only ASCII digits are accepted; zero, signs, letters and overflow give NULL.
    """
    t = _trim_spaces(text)
    v = F.when(t.rlike(_DIGITS), t.try_cast("bigint"))
    return F.when(v > 0, v)


def join_ids(ids: Column) -> Column:
    """Comma-joined decimal text of an array of ids, in array order, without spaces."""
    return F.array_join(F.transform(ids, lambda x: x.cast("string")), ",")
