"""Mix sources to target weights, with weights that change over the training run.

Each source has a weight at the start and one at the end; between them it changes evenly.
Its integral over the run sets the source's share of all words. Within the source, documents
follow each other in hash order, and the k-th word is wanted when the source's cumulative
demand reaches k: inverting the demand gives every document its training position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotpulse.llm.arrow_rows import read_documents
from lotpulse.llm.words import WORD_PATTERN

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MOST_REPEATS = 2
TILT = 0.5
BUCKET_BITS = 14


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                   most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` and ``slope`` to (source, source_size), one row per source.

    Sources in code-point order, null last, get the ``weights`` in turn. They share ``budget``
    times all words by weight. No target exceeds ``most`` times its source's size; what is
    above goes to the others by weight, until no target is too high. ``slope`` runs from
    -TILT to TILT: early sources are used more at the start of the run, late ones at its end.
    """
    place = Window.orderBy(F.col("source").isNull(), "source")
    everyone = Window.partitionBy(F.lit(0))
    by_ratio = Window.orderBy("_ratio", "_place")
    before, rest = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes.withColumn("_place", F.row_number().over(place) - 1)
              .withColumn("_weight", F.get(turn, F.col("_place") % len(weights)))
              .withColumn("_cap", F.lit(float(most)) * F.col("source_size"))
              .withColumn("_ratio", F.col("_cap") / F.col("_weight"))
              .withColumn("_total", F.lit(float(budget)) * F.sum("source_size").over(everyone)))
    # Caps bind from the lowest ratio of cap to weight upwards.
    level = (F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(rest)
    levelled = ranked.withColumn("_level", level).withColumn("_open", F.col("_ratio") > F.col("_level"))
    shared = F.min(F.when(F.col("_open"), F.struct("_ratio", "_place", "_level"))).over(everyone)["_level"]
    count = F.count(F.lit(1)).over(everyone)
    return levelled.select(
        "source", "source_size", F.when(F.col("_open"), F.col("_weight") * shared).otherwise(F.col("_cap")).alias("target"),
        F.when(count > 1, TILT * (2 * F.col("_place") / (count - 1) - 1)).otherwise(F.lit(0.0)).alias("slope"))


def training_position(done: Column, slope: Column) -> Column:
    """When, from 0 to 1, a source has supplied the share ``done`` of its words.

    With the weight 1 + slope * (2t - 1) at time t, the demand up to t is
    slope * t**2 + (1 - slope) * t; this is its inverse.
    """
    start = 1 - slope
    return 2 * done / (start + F.sqrt(start * start + 4 * slope * done))


def plan_mixture(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
                 weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, most: int = MOST_REPEATS) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``taken`` and ``positions``.

    ``size`` counts words (null text: 0) and ``taken`` the words that the mix takes, repeats
    included. ``positions`` has one training position for each time the document is used;
    empty if it is not. A source is used whole as often as its target allows, then documents
    in hash order up to the rest, each if more than half of it fits. Hash order depends on key
    and text alone, so reruns agree; rows equal in both are interchangeable. Columns of
    ``docs`` with these names are replaced.
    """
    made = ("size", "source_size", "target", "taken", "positions")
    keep = [c for c in docs.columns if c not in made]
    order = F.xxhash64(F.col(key), F.col(text))

    def named(name: Column) -> Column:
        """Never null, so that the join and the window can share one shuffle of the texts."""
        return F.coalesce(F.concat(F.lit("="), name.cast("string")), F.lit(""))

    sized = docs.select(
        *keep, F.col(source).alias("_source"), named(F.col(source)).alias("_group"), order.alias("_order"),
        F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("_size"),
        F.shiftrightunsigned(order, 64 - BUCKET_BITS).cast("int").alias("_bucket"))
    buckets = sized.groupBy("_source", "_bucket").agg(F.sum("_size").alias("_bucket_size"))
    sources = source_targets(buckets.groupBy(F.col("_source").alias("source"))
                             .agg(F.sum("_bucket_size").alias("source_size")), weights, budget, most)
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (buckets.withColumn("_offset", F.coalesce(F.sum("_bucket_size").over(earlier), F.lit(0)))
               .join(sources, F.col("_source").eqNullSafe(F.col("source")))
               .select(named(F.col("_source")).alias("_group"), "_bucket", "_offset",
                       F.col("source_size").alias("_source_size"), F.col("target").alias("_target"), "slope"))
    inside = (Window.partitionBy("_group", "_bucket").orderBy("_order", key, "_size")
              .rowsBetween(Window.unboundedPreceding, -1))
    middle = F.col("_offset") + F.coalesce(F.sum("_size").over(inside), F.lit(0)) + F.col("_size") / 2
    whole = F.floor(F.col("_target") / F.greatest("_source_size", F.lit(1)))
    copies = (whole + (F.col("_middle") < F.col("_target") - whole * F.col("_source_size")).cast("int")).cast("int")

    def done(i: Column) -> Column:
        return F.least((i * F.col("_source_size") + F.col("_middle")) / F.greatest("_target", F.lit(1.0)), F.lit(1.0))

    positions = F.when(F.col("_copies") > 0, F.transform(
        F.sequence(F.lit(0), F.col("_copies") - 1), lambda i: training_position(done(i), F.col("slope"))))
    return (sized.join(offsets, ["_group", "_bucket"])
            .withColumn("_middle", middle).withColumn("_copies", copies)
            .select(*keep, F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
                    F.col("_target").alias("target"), (F.col("_size") * F.col("_copies")).alias("taken"),
                    F.coalesce(positions, F.array().cast("array<double>")).alias("positions")))


def mix_documents(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """The training mix: rows of ``docs``, some left out and some twice, range-sorted by position."""
    plan = plan_mixture(docs.withColumns({f"_in_{c}": F.col(c) for c in docs.columns}).select(
        *(f"_in_{c}" for c in docs.columns)), f"_in_{text}", f"_in_{source}", f"_in_{key}")
    return (plan.withColumn("_position", F.explode("positions")).orderBy("_position", f"_in_{key}")
            .select(*(F.col(f"_in_{c}").alias(c) for c in docs.columns)))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, sorted by its first position; unused ones last."""
    plan = plan_mixture(read_documents(spark, data_dir).select("doc_id", "source", "text"))
    return (plan.select("doc_id", "size", "source_size", "target", "taken", "positions")
            .orderBy(F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0)), "doc_id"))
