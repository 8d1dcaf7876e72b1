"""Text rules for the restaurant register and the exchange formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """NULL for NULL, empty or space-only text; the text unchanged otherwise."""
    v = _col(c)
    return F.when(F.trim(v) == "", F.lit(None).cast("string")).otherwise(v)


def is_blank(c: str | Column) -> Column:
    v = _col(c)
    return v.isNull() | (F.trim(v) == "")


def register_address(building, street, borough, zipcode) -> Column:
    """Building, street, borough and zipcode joined by single spaces.

    A NULL part counts as empty text, so its separators stay in place; this
    keeps the key identical to the one written for the geocoder.
    """
    parts = [F.coalesce(_col(p), F.lit("")) for p in (building, street, borough, zipcode)]
    return F.concat_ws(" ", *parts)


def normal_address(c: str | Column) -> Column:
    """Upper case, runs of white space collapsed to one space, trimmed."""
    return F.trim(F.regexp_replace(F.upper(_col(c)), r"\s+", " "))


def normalize_cuisine(c: str | Column, slash_commas: bool = True) -> Column:
    """Any cuisine mentioning 'Latin' becomes 'Latin'; ', ' becomes '/'."""
    v = _col(c)
    rest = F.replace(v, F.lit(", "), F.lit("/")) if slash_commas else v
    return F.when(v.contains("Latin"), F.lit("Latin")).otherwise(rest)


def seeded_bucket(seed: int | str, key: str | Column, buckets: int = 100) -> Column:
    """First 8 hex digits of md5('seed:key') as an integer, modulo ``buckets``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def unit_hash(seed: int, *keys: str | Column) -> Column:
    """A repeatable number in [0, 1) from the keys alone, independent of partitioning."""
    h = F.xxhash64(F.lit(seed), *[_col(k) for k in keys])
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)
