"""Mix sources of documents to target weights, cut at each source's exact word budget.

Every document gets a hash-random key. Keys are uniform, so equal ranges of them
cut each source into even bins. Prefix sums over the bins' word counts tell in
which bin a source's budget ends, and a running count in that bin alone finds the
key to cut at. Whether a document is in the mix then follows from its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.session import row_count_at_most, run_folder
from tripscope.sources.sinks import write_parquet
from tripscope.sources.tables import load_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
BROADCAST_SOURCES = 100_000
_BIN_BITS = 40


def word_count(text: str = "text") -> Column:
    """Words of a text between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words to take from each source, from rows ``source, source_size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words. A target stops at ``most`` times its source, and
    what is left goes to the others by weight. That is one common level: each
    target is the lower of its limit and level x weight, where sources reach
    their limit in the order of limit / weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    place = (F.row_number().over(order) - 1) % len(weights)
    earlier = filled.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1).cast("double"))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("left", F.sum("source_size").over(everything) * F.lit(float(share))
                    - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(everything)
                    - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.col("open_weight"))
        # The first source that the level leaves below its limit sets the level for all after it.
        .withColumn("final", F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"),
                                          F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"])
        .select("source", "source_size",
                F.least(F.col("limit"), F.coalesce(F.col("final") * F.col("weight"), F.col("limit"))).alias("target"))
    )


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """Add each document's ``size`` in words and its hash-random ``key``; a text without an id is its own id."""
    sized = docs.withColumn("size", word_count())
    return sized.withColumn("key", F.shiftrightunsigned(F.xxhash64(
        F.lit(seed), F.coalesce("doc_id", F.xxhash64("text")), "size"), 1))


def source_cuts(sized: DataFrame, bin_rows: int = 20_000, **options) -> DataFrame:
    """Where the mix cuts each source, from rows ``source, size, key``.

    ``epochs`` whole passes go into the mix, then all documents with keys below
    ``cut``, and ``part`` words of the document at the cut, or of all its ``copies``.
    """
    bins = max(1, sized.count() // bin_rows)
    sized = sized.withColumn("bin", F.shiftright(F.shiftright("key", 63 - _BIN_BITS) * bins, _BIN_BITS))
    totals = sized.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(totals.groupBy("source").agg(F.sum("bin_size").alias("source_size")), **options)
    budget = F.round("target").cast("long")
    targets = (targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size")))
                                  .otherwise(0).cast("long"))
               .withColumn("rest", budget - F.col("epochs") * F.col("source_size")))

    ends = (totals.withColumn("offset", F.coalesce(F.sum("bin_size").over(before), F.lit(0))).alias("b")
            .join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
            .where("offset <= rest AND rest < offset + bin_size")
            .select(F.col("b.source").alias("bin_source"), F.col("bin").alias("bin_no"), (F.col("rest") - F.col("offset")).alias("room")))
    running = Window.partitionBy("source", "bin").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (sized.select("source", "bin", "key", "size")
            .join(ends, F.col("source").eqNullSafe(F.col("bin_source")) & (F.col("bin") == F.col("bin_no")))
            .groupBy("source", "bin", "key", "bin_source", "room").agg(F.sum("size").alias("size"), F.count("*").alias("copies"))
            .withColumn("upto", F.sum("size").over(running)).where("upto > room")
            .groupBy("bin_source").agg(F.min(F.struct(
                "key", (F.col("room") - F.col("upto") + F.col("size")).alias("part"), "copies")).alias("cut")))
    return targets.join(cuts, F.col("source").eqNullSafe(F.col("bin_source")), "left").select(
        F.col("source").alias("cut_source"), "source_size", "target", "epochs",
        F.coalesce("cut.key", F.lit(0)).alias("cut"), F.coalesce("cut.part", F.lit(0)).alias("part"),
        F.coalesce("cut.copies", F.lit(0)).alias("copies"))


def _cut(sized: DataFrame, cuts: DataFrame) -> DataFrame:
    """Give every document its source's cut, and the words of it that the last, partial pass takes.

    Copies of the document at the cut are taken one after the other.
    """
    repeated = not cuts.where("copies > 1").isEmpty()
    if row_count_at_most(cuts, BROADCAST_SOURCES):
        cuts = F.broadcast(cuts)
    found = sized.join(cuts, F.col("source").eqNullSafe(F.col("cut_source"))).withColumn(
        "last", F.when(F.col("key") < F.col("cut"), F.col("size"))
        .when(F.col("key") == F.col("cut"), F.least("part", "size")).otherwise(0)).drop("cut_source")
    if not repeated:
        return found
    at_cut = (F.col("key") == F.col("cut")) & (F.col("copies") > 1)
    # Stored copies keep their places. They are numbered slice by slice, so that any number of them spreads over tasks.
    folder = run_folder(sized.sparkSession, "mixing-copies")
    copies = write_parquet(found.where(at_cut).withColumn("place", F.monotonically_increasing_id()), folder + "/copies")
    copies = copies.withColumn("slice", F.shiftright("place", 33))
    before = Window.partitionBy("of").orderBy("part_no").rowsBetween(Window.unboundedPreceding, -1)
    slices = (copies.groupBy(F.col("source").alias("of"), F.col("slice").alias("part_no")).agg(F.count("*").alias("n"))
              .withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    number = F.col("earlier") + F.row_number().over(Window.partitionBy("source", "slice").orderBy("place")) - 1
    numbered = copies.join(slices, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part_no"))).withColumn(
        "last", F.greatest(F.lit(0), F.least("size", F.col("part") - number * F.col("size"))))
    return found.where(~at_cut).unionByName(numbered.select(found.columns))


def _plan(docs: DataFrame, seed: int, options: dict) -> tuple[DataFrame, DataFrame]:
    folder = run_folder(docs.sparkSession, "mixing")
    sized = write_parquet(_sized(docs.select("doc_id", "text", "source"), seed).drop("text"), f"{folder}/sizes")
    return sized, write_parquet(source_cuts(sized, **options), f"{folder}/cuts")


def mix_shares(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """How many words of every document the mix takes: ``doc_id, size, source_size, target, taken``.

    Null texts and texts without words have size 0 and are never taken. A null
    source is a source of its own. The mix depends on ids, sizes and sources alone, and
    on texts without an id: reruns agree. If a source's cut falls on a repeated row, its
    copies are taken one after the other, up to the cut.
    """
    return _cut(*_plan(docs, seed, options)).select(
        "doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.col("last")).alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, repeated as often as the mix takes them.

    Texts stay whole: the document at a source's cut comes once more if at least
    half of it is taken.
    """
    rows = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("document"))
    _, cuts = _plan(docs, seed, options)
    copies = F.col("epochs") + ((F.col("size") > 0) & (F.col("last") * 2 >= F.col("size"))).cast("long")
    return (_cut(_sized(rows, seed).drop("text"), cuts).where("size > 0")
            .select("document", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))).alias("copy"))
            .select("document.*"))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document of the ``documents`` table."""
    return mix_shares(load_table(spark, tables_dir, "documents"))
