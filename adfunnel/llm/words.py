"""Words of texts as arrays, and values bound once inside array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from adfunnel.llm.tables import ascii_lower

# Everything in ASCII but letters and digits parts words; all other characters belong to them.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def with_value(value: Column, make: Callable[[Column], Column]) -> Column:
    """An expression of a value that is computed once, where a lambda would compute it for every element."""
    return F.get(F.transform(F.array(value), make), F.lit(0))


def words(text: Column) -> Column:
    """The lower-cased words of a text; none for null."""
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), lambda word: word != "")
