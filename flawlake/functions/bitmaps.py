"""Helpers for bitmaps stored as 64-bit words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64


def word_index(position: Column) -> Column:
    """Return the index of the word that contains the bit at ``position``."""
    return F.floor(position / WORD_BITS)


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit for ``position`` set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(position, WORD_BITS).cast("int")
    )


def has_bit(words: Column, position: Column) -> Column:
    """Check whether the bit at ``position`` is set in an array of words."""
    return F.bit_get(words[word_index(position)], position % WORD_BITS) == 1
