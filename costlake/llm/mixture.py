"""Mixing sources to target weights with Pareto order sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.llm.tables import read, sent, stored

#: Weights of the sources in code-point order, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Ranges into which the sampling order of one source is cut before single rows are ranked.
STEPS = 4096


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2,
                   weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Target words of every source of ``sizes`` (source, source_size), in a column target.

    Sources ordered by code point, null last, weigh ``weights`` in turn and share ``share`` times all words.
    No source gets more than ``most`` times its own words; what it cannot take goes to the others by weight.
    The level, words for each unit of weight, solves this at once: with sources in the order in which they
    fill up, it is the first level at which the next source stays below its cap.
    """
    place = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = fill.rowsBetween(0, Window.unboundedFollowing)
    everything = fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(place) - 1) % len(weights) + 1)
    return (sizes.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("level", (share * F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
            .withColumn("level", F.first(F.expr("if(level <= full_at, level, null)"), ignorenulls=True).over(everything))
            .select(*sizes.columns, F.coalesce(F.least("cap", F.col("level") * F.col("weight")), "cap")
                    .alias("target")))


def mixed(docs: DataFrame, share: float = 1.5, most: int = 2, seed: int = 7,
          weights: tuple[int, ...] = WEIGHTS, preference: str | None = None) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, text, source).

    Returns doc_id, source, row_hash (XXH64 of doc_id and text), size (words), source_size and target (words the
    source has and should give), copies and taken (words the mix takes of the row).

    A document's wanted copies are its source's target over its words, times its ``preference`` (a column of
    positive numbers; a null counts as 1) relative to the source's average. The whole part is taken for certain. The
    rest is a Pareto order sample: a document ranks by the odds of a random number over the odds of its remaining
    fraction, and the source takes documents in that order up to its target. One document is then added or left
    out where that brings the source closer. The random number comes from doc_id, text and ``seed``, so reruns
    agree. No document is taken more than ``most`` times. Empty and null texts have size 0. Rows without a source
    form one of their own; repeated rows count as documents each; other columns are not read.
    """
    liked = F.coalesce(F.col(preference).cast("double"), F.lit(1.0)) if preference else F.lit(1.0)
    rows = stored(docs.select(
        "doc_id", "source", F.xxhash64("doc_id", "text").alias("row_hash"), liked.alias("liked"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"))
        .withColumn("row", F.monotonically_increasing_id()), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"),
                                       F.sum(F.col("size") * F.col("liked")).alias("pull"))
    goals = source_targets(sizes, share, most, weights).withColumnRenamed("source", "of")
    wanted = F.when(F.col("pull") > 0, F.least(F.lit(float(most)), F.col("target") / F.col("pull") * F.col("liked"))
                    ).otherwise(0.0)
    chance = (F.shiftrightunsigned(F.xxhash64("row_hash", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    part = F.col("wanted") - F.col("whole")
    rows = (rows.join(goals, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("wanted", wanted).withColumn("whole", F.floor(F.col("wanted") + 1e-9)).withColumn("chance", chance)
            .withColumn("rank", F.when(F.col("whole") >= most, None).when(part <= 0, float("inf"))
                        .otherwise(F.col("chance") / (1 - F.col("chance")) * (1 - part) / part))
            .withColumn("step", F.when(F.col("rank") < float("inf"), F.floor(F.col("rank") / (1 + F.col("rank")) * STEPS))
                        .when(F.col("rank").isNotNull(), STEPS)))
    # Words by source and range of ranks are few rows; they tell the range in which a source reaches its target.
    run = Window.partitionBy("of").orderBy(F.col("step").asc_nulls_last())
    steps = (rows.groupBy("of", "step").agg(F.sum("size").alias("words"), F.first("target").alias("goal"),
                                            F.sum(F.col("whole") * F.col("size")).alias("certain"))
             .withColumn("room", F.col("goal") - F.sum("certain").over(Window.partitionBy("of")))
             .withColumn("until", F.sum("words").over(run)).filter("step IS NOT NULL")
             .select(F.col("of").alias("step_of"), F.col("step").alias("at"), "room", "until",
                     (F.col("until") - F.col("words")).alias("before")))
    rows = rows.join(steps, F.col("of").eqNullSafe(F.col("step_of")) & (F.col("step") == F.col("at")), "left")
    at_edge = F.coalesce((F.col("before") < F.col("room")) & (F.col("until") > F.col("room")), F.lit(False))
    in_order = (Window.partitionBy("of").orderBy("rank", "chance", "row_hash", "row")
                .rowsBetween(Window.unboundedPreceding, 0))
    edge = rows.filter(at_edge).withColumn(
        "more", (F.col("before") + F.sum("size").over(in_order) <= F.col("room")).cast("int"))
    clear = rows.filter(~at_edge).withColumn("more", F.coalesce((F.col("until") <= F.col("room")).cast("int"), F.lit(0)))
    drawn = stored(clear.union(edge).select("row", "doc_id", "source", "row_hash", "size", "source_size", "target", "rank",
                                            "whole", "more"), "drawn")
    gaps = drawn.groupBy(F.col("source").alias("of")).agg(
        (F.first("target") - F.sum((F.col("whole") + F.col("more")) * F.col("size"))).alias("gap"))
    turn = 1 - 2 * F.col("more")
    last = (drawn.filter("rank IS NOT NULL").join(gaps, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("left", F.abs(F.col("gap") - turn * F.col("size"))).filter(F.col("left") < F.abs("gap"))
            .groupBy("of").agg(F.min(F.struct("left", "rank", "row_hash", "row", turn.alias("turn"))).alias("last"))
            .select("last.row", "last.turn"))
    copies = (F.col("whole") + F.col("more") + F.coalesce("turn", F.lit(0))).cast("long")
    return (drawn.join(last, "row", "left").withColumn("copies", copies)
            .select("doc_id", "source", "row_hash", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixture_rows(docs: DataFrame, **choices) -> DataFrame:
    """``docs`` with every row as often as the mix takes it (see ``mixed``), all columns kept. Of rows with equal
    doc_id and text, one stands for all."""
    taken = stored(mixed(docs, **choices).groupBy("row_hash").agg(F.sum("copies").alias("copies"), F.count("*").alias("n"))
                   .filter("copies > 0"), "taken")

    def found(some: str) -> DataFrame:
        times = sent(taken.filter(some).select("row_hash", "copies"))
        return docs.join(times, F.xxhash64(docs["doc_id"], docs["text"]) == times["row_hash"]).select(
            F.struct(*(docs[c] for c in docs.columns)).alias("kept"), times["row_hash"].alias("row"), times["copies"].alias("times"))

    rows = found("n = 1").union(found("n > 1").dropDuplicates(["row"]))
    return rows.select("kept", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("copy")).select("kept.*")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes of every document."""
    return mixed(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")
