"""Mix sources of documents to target weights.

Documents get hash-random keys. Within each source they are ordered by key, prefix sums of
their word counts are computed over key ranges side by side, and the source is cut where its
budget ends; a budget above the source's size repeats it. The outcome is one small row per
source, which tells for every document from its own key how much of it the mix takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.common import land

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
ROWS_PER_RANGE = 10_000


def word_count(text: str) -> Column:
    """Words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float,
                   repeats: int) -> DataFrame:
    """Add ``target`` to rows of source and source_size.

    Sources in code-point order, null last, take the weights in turn and share ``share`` of
    all words. No target exceeds ``repeats`` times its source; what a full source cannot take
    goes to the others by weight. With sources ordered by the level at which they fill up,
    the common level is the highest one reached by any split into full and open sources.
    """
    table = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    full = sources.withColumn("weight", F.element_at(table, place % len(weights) + 1)).withColumn(
        "full", F.col("source_size") * float(repeats))
    by_level = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (full.withColumn("level", left / open_weight)
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least("full", F.col("level") * F.col("weight")))
            .drop("weight", "full", "level"))


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
             repeats: int = 2, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """One row per source: its size, target, whole epochs and where the last epoch is cut.

    ``sized`` has source, key and size. Documents below cut_key are taken once more, those at
    cut_key in the part cut_part, the others not.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = source_targets(sources, weights, share, repeats)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    sources = land(sources.select(
        "source", "source_size", "target", epochs.alias("epochs"),
        (budget - epochs * F.col("source_size")).alias("rest"),
        F.ceil(F.col("n") / rows_per_range).alias("ranges")), "mix-sources")

    split = sources.selectExpr("source AS _source", "ranges", "rest")
    own_range = F.floor((F.col("key") / F.lit(2.0 ** 64) + 0.5) * F.col("ranges"))
    ranged = (sized.join(split, F.col("source").eqNullSafe(F.col("_source")))
              .groupBy("source", own_range.alias("range"), "key", "rest").agg(F.sum("size").alias("size")))
    so_far = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(F.col("source").alias("_source"), F.col("range").alias("_range")).agg(
        F.sum("size").alias("range_size"))
    sums = sums.withColumn("skipped", F.coalesce(F.sum("range_size").over(so_far), F.lit(0)))
    in_range = Window.partitionBy("source", "range").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    # Only the range in which the budget ends needs its rows in order.
    cut = (ranged.join(sums, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
           .where("skipped <= rest AND rest < skipped + range_size")
           .withColumn("before", F.col("skipped") + F.coalesce(F.sum("size").over(in_range), F.lit(0)))
           .where("before <= rest AND rest < before + size")
           .select("_source", F.col("key").alias("cut_key"),
                   ((F.col("rest") - F.col("before")) / F.col("size")).alias("cut_part")))
    return land(sources.join(cut, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", "epochs", "cut_key", "cut_part"), "mix-plan")


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
        weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, repeats: int = 2,
        seed: int = 1, with_text: bool = False) -> DataFrame:
    """How many words of each document the mix takes.

    Columns: the id, size (words), source_size and target of its source, epochs (whole copies
    taken) and taken (words taken, copies counted); with ``with_text`` doc, which holds all
    columns of ``docs``, in place of the id. Every row stays, in any order. A null text has size 0, a null source is a source
    of its own, rows with one id share one key and are cut alike, and an empty table gives none.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    sized = docs.select(F.col(source_col).alias("source"), key.alias("key"), F.col(id_col).alias("id"),
                        word_count(text_col).alias("size"))
    if with_text:
        own = ["doc"]
        rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(source_col).alias("_source"), key.alias("_key"),
                           word_count(text_col).alias("size"))
        sized = land(sized.drop("id"), "mix-sizes")
    else:
        own = [id_col]
        sized = land(sized, "mix-sizes")
        rows = sized.select(F.col("id").alias(id_col), F.col("source").alias("_source"),
                            F.col("key").alias("_key"), "size")
    plan = plan_mix(sized, weights, share, repeats)
    last = (F.when(F.col("_key") < F.col("cut_key"), F.col("size"))
            .when(F.col("_key") == F.col("cut_key"), F.floor(F.col("size") * F.col("cut_part")))
            .otherwise(0))
    plan = plan.withColumnRenamed("source", "_plan_source")
    return rows.join(plan, F.col("_source").eqNullSafe(F.col("_plan_source"))).select(
        *own, "size", "source_size", "target", "epochs",
        (F.col("epochs") * F.col("size") + last).alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                    text_col: str = "text", **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row per copy taken.

    The document at which a source's budget ends is cut after its last word taken; documents
    without words are kept once where their source is taken at all.
    """
    mixed = mix(docs, id_col, source_col, text_col, with_text=True, **options)
    text = F.col("doc")[text_col]
    rest = F.col("taken") - F.col("epochs") * F.col("size")
    words = F.regexp_extract_all(text, F.lit(rf"([\x20\x09-\x0D]*{WORD})"), 1)
    part = F.when(rest == F.col("size"), text).otherwise(F.array_join(F.slice(words, F.lit(1), rest.cast("int")), ""))
    copies = F.concat(F.array_repeat(text, F.col("epochs").cast("int")),
                      F.when(rest > 0, F.array(part)).otherwise(F.array().cast("array<string>")))
    copies = F.when((F.col("size") == 0) & (F.col("target") > 0), F.array(text)).otherwise(copies)
    return mixed.select("doc", F.explode(copies).alias("copy")).select(
        *[(F.col("copy") if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns])
