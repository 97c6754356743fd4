"""Mixing sources to target weights along a curriculum.

Each source gets a share of the words to train on and a schedule that says how
its weight moves over training. Integrating the schedule gives the words a
source should have delivered by any time; inverting that gives the time at
which each of its documents is due, and documents are sorted by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsbook.session import scratch_path

# A source's documents are dealt over this many slots, each summed in its own
# task, so that no source has to be sorted as a whole.
SLOTS = 1024


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Weights 1, 2, 3, repeating, for sources in code-point order, null last.

    ``ramp`` makes lightly weighted sources fade out over training and heavily
    weighted ones come in.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    k = F.pmod(place, F.lit(len(weights))) + 1
    mid = (len(weights) + 1) / 2
    return sources.select(
        "source",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), k).alias("weight"),
        ((k - F.lit(mid)) / F.lit(float(len(weights)))).alias("ramp"),
    )


def targets(sizes: DataFrame, most_repeats: float) -> DataFrame:
    """Share the total size by weight, with no source above ``most_repeats`` times its own size.

    ``sizes`` has one row per source: source, weight, ramp, source_size. The
    excess of full sources goes to the others by weight. Sources fill up in the
    order of their limit per weight, so one ordered pass finds the level at
    which the rest share evenly.
    """
    limit = F.col("source_size") * F.lit(float(most_repeats))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    filled = by_level.rowsBetween(Window.unboundedPreceding, -1)
    left = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    return (
        sizes.withColumn("cap", limit)
        .withColumn("full_at", limit / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("spare", F.col("total") - F.coalesce(F.sum("cap").over(filled), F.lit(0.0)))
        .withColumn("level", F.col("spare") / F.sum("weight").over(left))
        # Up to the first source that the even level does not fill, levels rise; after it they fall.
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .select("source", "ramp", "source_size", "target")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | None = None,
    most_repeats: float = 3.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words the mix takes of each document, and when.

    ``weights`` has ``source``, ``weight`` (above 0) and ``ramp`` (-1 to 1: the
    source's weight moves linearly from 1-ramp to 1+ramp times its mean over
    training); :func:`cycled_weights` unless given. All targets together equal
    the words of the corpus.

    Returns per input row: the id column, ``source``, ``size`` (words), ``source_size``,
    ``target`` (of its source), ``taken`` (words taken, repeats counted) and
    ``position`` (0 to 1, when it is first due). A source is gone through in a
    fixed random order, again and again until its target is reached; the last
    document is taken in part. So a source's ``taken`` add up to its target,
    rounded. Null texts have size 0 and are never taken; null sources are one
    source; rows with equal ids are counted each. An empty table gives no rows.
    """
    spark = docs.sparkSession
    words = F.coalesce(F.size(F.regexp_extract_all(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))), F.lit(0))
    draw = F.xxhash64(F.col(id_col), F.lit(seed))
    path = scratch_path(spark, "sizes")
    (
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.when(F.col(text_col).isNull(), 0).otherwise(words).cast("long").alias("size"),
            draw.alias("draw"),
            F.pmod(draw, F.lit(SLOTS)).cast("int").alias("slot"),
        ).write.parquet(path)
    )
    sized = spark.read.parquet(path)

    slots = sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    sizes = slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    weights = cycled_weights(sizes) if weights is None else weights
    weights = weights.withColumnRenamed("source", "s")
    wanted = targets(sizes.join(weights, F.col("source").eqNullSafe(F.col("s"))).drop("s"), most_repeats)
    before = F.sum("slot_size").over(Window.partitionBy("source").orderBy("slot")) - F.col("slot_size")
    slots = slots.select(F.col("source").alias("s"), F.col("slot").alias("k"), before.alias("slot_start"))
    slots = slots.join(wanted, F.col("s").eqNullSafe(F.col("source"))).drop("source")

    in_slot = Window.partitionBy("source", "slot").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("within", F.sum("size").over(in_slot) - F.col("size")).join(
        slots, F.col("source").eqNullSafe(F.col("s")) & (F.col("slot") == F.col("k"))
    )
    offset = F.col("slot_start") + F.col("within")
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - rounds * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - offset))
    return placed.select(
        F.col("id").alias(id_col),
        "source",
        "size",
        "source_size",
        "target",
        (F.col("size") * rounds + part).cast("long").alias("taken"),
        due(F.when(F.col("target") > 0, offset / F.col("target")).otherwise(0.0), F.col("ramp")).alias("position"),
        "ramp",
        offset.alias("offset"),
    )


def due(share, ramp):
    """The time at which a source has delivered ``share`` of its words.

    With a weight of 1 + ramp * (2t - 1) at time t, it has delivered
    t + ramp * (t^2 - t); this is the inverse.
    """
    share = F.least(F.lit(1.0), share)
    slope = 1 - ramp
    root = F.sqrt(F.greatest(F.lit(0.0), slope * slope + 4 * ramp * share))
    # The form that stays exact as the ramp nears 0.
    return F.coalesce(F.try_divide(2 * share, slope + root), F.lit(0.0))


def training_order(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The mixed corpus: each document as often as the plan takes it, sorted by when it is due.

    Documents stay whole: a part of at least half a document counts as a whole
    one, a smaller part as none. ``docs`` must have unique ids. Returns its
    columns; a document taken three times gives three rows.
    """
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    share = (F.col("again") * F.col("source_size") + F.col("offset")) / F.col("target")
    passes = (
        plan.where(copies > 0)
        .select(id_col, "source_size", "target", "ramp", "offset", F.explode(F.sequence(F.lit(0), copies - 1)).alias("again"))
        .select(F.col(id_col).alias("mix_id"), due(share, F.col("ramp")).alias("mix_position"))
    )
    mixed = docs.join(passes, docs[id_col] == F.col("mix_id"))
    return by_position(mixed, "mix_position", "mix_id").select(*docs.columns)


def by_position(rows: DataFrame, position_col: str = "position", id_col: str = "doc_id") -> DataFrame:
    """Rows in the order of training, by a distributed range sort."""
    return rows.repartitionByRange(position_col, id_col).sortWithinPartitions(position_col, id_col)
