"""Nearest known address of a misspelt or incomplete one.

Comparing every pair of addresses would be quadratic. Few edits leave most
three-letter pieces of an address in place, so of any seven pieces at least one
survives two edits. Each address to locate therefore only meets the known ones
that share one of its seven rarest pieces at about the same position. Digits are
never edited, so both must also have all digits in common, or the first ones where
a part is missing. Only these pairs are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.text import is_blank, normal_address, register_address

PIECE = 3  # letters
FIRST = 3  # digits that addresses with a missing part are looked up by
_FORM = ["written", "front", "back", "open"]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def edits_between_digits(a: Column, b: Column) -> Column:
    """Fewest characters to insert, delete or replace to turn ``a`` into ``b`` with all digits kept; else NULL.

    Fixed digits cut both texts into the same number of parts, which are compared one by one.
    """
    parts = F.zip_with(F.split(a, "[0-9]"), F.split(b, "[0-9]"), lambda x, y: F.levenshtein(x, y))
    return F.when(_digits(a) == _digits(b), F.aggregate(parts, F.lit(0), lambda total, n: total + n))


def address_forms(records: DataFrame) -> DataFrame:
    """``restaurant_id, address`` and the normal forms to look for.

    ``written`` is the whole address. Where borough or zipcode is blank the form is
    ``open``: any text may stand between ``front`` and ``back``.
    """
    b = F.col("best")
    no_borough, no_zip = is_blank(b["borough"]), is_blank(b["zipcode"])

    def joined(*parts: Column) -> Column:
        return normal_address(F.concat_ws(" ", *[F.coalesce(p, F.lit("")) for p in parts]))

    written = joined(b["building"], b["street"], b["borough"], b["zipcode"])
    front = (F.when(no_borough, joined(b["building"], b["street"]))
             .when(no_zip, joined(b["building"], b["street"], b["borough"])).otherwise(written))
    return records.select(
        "restaurant_id", register_address(b["building"], b["street"], b["borough"], b["zipcode"]).alias("address"),
        written.alias("written"), front.alias("front"),
        F.when(no_borough & ~no_zip, joined(b["zipcode"])).otherwise("").alias("back"), (no_borough | no_zip).alias("open"))


def form_edits(known: Column, most: int) -> Column:
    """Edits from a form (see ``address_forms``) to a ``known`` address, exact up to ``most``."""
    front = F.when(F.col("front") == "", "").otherwise(F.concat("front", F.lit(" ")))
    back = F.when(F.col("back") == "", "").otherwise(F.concat(F.lit(" "), "back"))
    shifts = F.array(*[F.lit(n) for n in range(-most, most + 1)])
    none = F.array(F.lit(0))

    def ends(part: Column, cut) -> Column:
        """Lengths at which an end of the known address may answer to ``part``, each with its edits."""
        return F.transform(F.when(part == "", none).otherwise(shifts), lambda n: F.struct(
            (F.length(part) + n).alias("length"), edits_between_digits(part, cut(F.length(part) + n)).alias("edits")))

    filled = F.flatten(F.transform(ends(front, lambda n: F.substring(known, F.lit(1), n)), lambda a: F.transform(
        ends(back, lambda n: F.when(n > 0, F.right(known, n)).otherwise("")),
        lambda z: F.when(a["length"] + z["length"] < F.length(known), a["edits"] + z["edits"]))))
    return F.least(edits_between_digits(F.col("written"), known), F.when(F.col("open"), F.array_min(filled)))


def _pieces(text: Column) -> Column:
    """Array of (piece, place) of every run of PIECE letters."""
    places = F.when(F.length(text) >= PIECE, F.sequence(F.lit(1), F.length(text) - PIECE + 1)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.struct(F.substring(text, i, F.lit(PIECE)).alias("piece"), i.alias("place")))


def _first_digits(digits: Column) -> Column:
    """Array of the first digits that a known address may have if its digits start with these."""
    tails = [""]
    found = F.array(F.left(digits, F.lit(FIRST)))
    for missing in range(1, FIRST + 1):
        tails += [f"{n:0{missing}}" for n in range(10 ** missing)]
        found = F.when(F.length(digits) == FIRST - missing, F.transform(
            F.array(*[F.lit(t) for t in tails]), lambda t: F.concat(digits, t))).otherwise(found)
    return found


def nearest_addresses(forms: DataFrame, known: DataFrame, most: int = 2) -> DataFrame:
    """For each form: the fewest edits to a ``known`` address, how many are that near, and the smallest of them.

    ``known`` has distinct ``address`` values in normal form and carries ``lat, lon``. Forms
    with no known address within ``most`` edits have no row.
    """
    forms = forms.select(*_FORM).distinct()
    whole = F.array(F.struct(F.lit("").alias("piece"), F.lit(0).alias("place")))  # shared by all, for short forms
    indexed = known.select("*", _digits(F.col("address")).alias("digits"),
                           F.inline(F.concat(_pieces(F.col("address")), whole)))
    often = indexed.groupBy("piece").agg(F.count(F.lit(1)).alias("uses"))

    needed = most * PIECE + 1
    short = F.length("front") - PIECE + 1 < needed
    rarest = Window.partitionBy(*_FORM).orderBy(F.coalesce("uses", F.lit(0)), "piece", "place")
    pieces = (
        forms.filter(~short).select(*_FORM, F.inline(_pieces(F.col("front")))).join(often, "piece", "left")
        .withColumn("rank", F.row_number().over(rarest)).filter(F.col("rank") <= needed)
        .select(*_FORM, "piece", F.explode(F.sequence(F.col("place") - most, F.col("place") + most)).alias("place"))
        .unionByName(forms.filter(short).select(*_FORM, F.inline(whole)))
    )
    # The index has a row for every piece of every known address, far more than its source suggests: never broadcast it.
    complete = (
        pieces.filter(~F.col("open")).withColumn("digits", _digits(F.col("written")))
        .join(indexed.hint("merge"), ["piece", "place", "digits"])
    )
    fronts, backs = _digits(F.col("front")), _digits(F.col("back"))
    parted = (
        pieces.filter("open").withColumns({"fronts": fronts, "backs": backs})
        .withColumn("first", F.explode(_first_digits(F.col("fronts"))))
        .join(indexed.withColumn("first", F.left("digits", F.lit(FIRST))).hint("merge"), ["piece", "place", "first"])
        .filter(F.startswith("digits", "fronts") & F.endswith("digits", "backs"))
    )
    found = [*_FORM, "address", "lat", "lon"]
    near = (
        complete.select(*found).unionByName(parted.select(*found)).distinct()
        .withColumn("edits", form_edits(F.col("address"), most)).filter(F.col("edits") <= most)
    )
    return (near.groupBy(*_FORM, "edits")
            .agg(F.count(F.lit(1)).alias("candidates"), F.min(F.struct("address", "lat", "lon")).alias("nearest"))
            .groupBy(*_FORM).agg(F.min(F.struct("edits", "candidates", "nearest")).alias("found"))
            .select(*_FORM, "found.*"))


def locate_unmatched(records: DataFrame, geocodes: DataFrame, most: int = 2) -> DataFrame:
    """Coordinates for restaurants whose address matches no geocode, from the nearest address that does.

    ``records`` come from ``catalogue.current_records``. One row per restaurant without a
    match in normal form. Coordinates are given only if a single address is nearest.
    """
    known = (
        geocodes.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy(normal_address("address").alias("address")).agg(F.min(F.struct("lat", "lon")).alias("p"))
        .select("address", "p.lat", "p.lon")
    )
    missing = address_forms(records).join(known.select(F.col("address").alias("written")), "written", "left_anti")
    one = F.col("candidates") == 1
    return missing.join(nearest_addresses(missing, known, most), _FORM, "left").select(
        "restaurant_id", "address", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"), "edits",
        F.when(one, F.col("nearest.address")).alias("nearest_address"),
        F.when(one, F.col("nearest.lat")).alias("lat"), F.when(one, F.col("nearest.lon")).alias("lon"))
