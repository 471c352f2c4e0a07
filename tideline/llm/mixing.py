"""Mix sources to target weights by capped water-filling, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts of a source, by hash, within which documents are put in order; they split a source of any size.
SLICES = 4096


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, epochs: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row (``source``, ``source_size``) for each source.

    Sources weigh ``weights`` in turn, by code point, null last, and share ``share`` times all words.  No target
    passes ``epochs`` times its source; what is over goes to the others by weight.  Sources fill up in order
    of cap over weight, so running sums show which are full, and the rest split what is left.  The windows
    without a key hold one row for each source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.select(
        "source", "source_size", (F.col("source_size") * epochs).alias("cap"),
        F.element_at(F.array(*map(F.lit, map(float, weights))),
                     ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")).alias("weight"))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    levelled = weighed.withColumn("level", level).withColumn("full", F.col("cap") <= F.col("weight") * F.col("level"))
    # The first source that is not full has the highest level of those, and it holds for all of them.
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return levelled.select("source", "source_size", F.when(F.col("full"), F.col("cap"))
                           .otherwise(F.col("weight") * common).alias("target"))


def mix_sources(docs: DataFrame, weights: list[float] = (5, 2, 1), share: float = 1.5, epochs: float = 2.0,
                seed: int = 0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken`` (all in words) to every row of ``docs``.

    A source that needs r repetitions gives every document floor(r) times, and once more those that come
    first in a seeded order until the target is met; the last of them is taken in part.  So each source
    meets its target to the word, no document passes ``epochs`` times its size, and reruns agree.  Rows without
    words take 0; null is a source like others; repeated rows are separate documents.  Columns of ``docs``
    with these names are replaced.
    """
    added = ("size", "source_size", "target", "taken")
    sized = docs.drop(*added, "_place", "_slice", "_before").withColumn("size", word_count("text"))
    sized = sized.withColumn("_place", F.xxhash64(F.lit(seed), "doc_id"))
    sized = sized.withColumn("_slice", F.pmod(F.shiftrightunsigned("_place", 32), F.lit(SLICES)))
    slices = sized.groupBy("source", "_slice").agg(F.sum("size").alias("n"))
    sources = source_targets(slices.groupBy("source").agg(F.sum("n").alias("source_size")), weights, share, epochs)
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(F.col("source").alias("s"), F.col("_slice").alias("k"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    starts = starts.join(sources, starts.s.eqNullSafe(sources.source)).drop("source")
    within = Window.partitionBy("source", "_slice").orderBy("_place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sized.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("_slice") == F.col("k"))))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    extra = F.round("target") - whole * F.col("source_size") - F.col("_before") - F.col("_within")
    taken = (whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), extra))).cast("long")
    return placed.withColumn("taken", taken).select(*(c for c in docs.columns if c not in added), *added)


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as it is taken, a last part cut after its last taken word."""
    copies = F.ceil(F.col("taken") / F.greatest(F.col("size"), F.lit(1))).cast("int")
    out = mixed.filter("taken > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
    words = F.least(F.col("size"), F.col("taken") - (F.col("_copy") - 1) * F.col("size")).cast("int")
    parts = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")  # one for each word, and one for leading space
    lead = F.col("text").rlike(r"^[\x20\x09-\x0D]").cast("int")
    cut = F.when(words < F.col("size"), F.array_join(F.slice(parts, F.lit(1), words + lead), "")).otherwise(F.col("text"))
    return out.withColumn("text", cut).drop("_copy", "size", "source_size", "target", "taken")
