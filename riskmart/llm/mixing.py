"""Mix the sources of a corpus to target weights by Pareto order sampling.

A source's target says how many words the mix takes from it. Documents first get the whole copies that
are certain; the rest of the target is drawn without replacement in the order of random odds divided by
inclusion odds, until the words drawn reach the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.llm.common import stored, word_list

#: Documents of one source whose order decides the last draws; they are looked at together.
BUCKET_ROWS = 500


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, max_copies: int) -> DataFrame:
    """One row per source of ``sizes`` (source, size): source_size, target, n_docs.

    Sources in code point order, null last, take ``weights`` in turn. Together the targets make up ``share``
    times all words; none exceeds ``max_copies`` times its source's size. What a full source leaves goes to
    the others by weight: with sources in the order in which they fill up, the level that the others reach
    follows from running sums.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights))
    everything = Window.partitionBy()
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    return (
        by_source.withColumn("weight", weight)
        .withColumn("full", max_copies * F.col("source_size").cast("double"))
        .withColumn("full_at", F.col("full") / F.col("weight"))
        .withColumn("wanted", share * F.sum("source_size").over(everything))
        .withColumn("level", (F.col("wanted") - F.coalesce(F.sum("full").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .select("source", "source_size", "n_docs", F.least("full", F.coalesce(F.col("level") * F.col("weight"), F.col("full"))).alias("target"))
    )


def mix(
    docs: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    weights: Sequence[int] = (3, 1, 2),
    share: float = 1.5,
    max_copies: int = 2,
    preference: Column | None = None,
    seed: int = 7,
) -> DataFrame:
    """The columns ``carry`` in a struct ``row``, with size, source_size, target, copies and taken.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. A document's expected number of copies is its
    source's target over the source's size, times ``preference`` (a positive number per document, 1 if
    left out), at most ``max_copies``. The whole part is certain. The fraction is its inclusion
    probability in the draw; random numbers come from a hash of ``seed``, doc_id and text, so reruns agree,
    documents without an id are drawn one by one, and repeated rows share their luck. The draw ends in a bucket of about ``BUCKET_ROWS`` documents, where a document
    is passed over if it would exceed the target. A null text has no words and the mix takes none of it;
    an empty table gives an empty result.
    """
    # of the text too, as ids may be missing or repeated
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    uniform = (F.pmod(key, F.lit(2**52)) + 0.5) / F.lit(float(2**52))
    prefer = F.lit(1.0) if preference is None else F.coalesce(preference.cast("double"), F.lit(1.0))
    sized = stored(
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), key.alias("id"), F.col("source").alias("source"),
            F.size(word_list(F.col("text"))).cast("long").alias("size"), uniform.alias("luck"), prefer.alias("prefer"),
        ),
        "sizes",
    )
    targets = source_targets(sized.select("source", "size"), weights, share, max_copies)
    targets = stored(targets.withColumnRenamed("source", "of_source"), "targets")

    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    odds = lambda p: F.least(F.greatest(p, F.lit(1e-12)), F.lit(1 - 1e-12)) / (1 - F.least(F.greatest(p, F.lit(1e-12)), F.lit(1 - 1e-12)))
    expected = F.least(F.col("ratio") * F.col("prefer"), F.lit(float(max_copies)))
    ranked = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("ratio", ratio)
        .withColumn("certain", F.floor(expected))
        .withColumn("order", odds(F.col("luck")) / odds(expected - F.col("certain")))
        # the order's rank in 0 to 1 where all documents are alike, so that buckets are even
        .withColumn("place", F.col("order") * odds(F.col("ratio") - F.floor("ratio")))
        .withColumn("place", F.col("place") / (1 + F.col("place")))
        .withColumn("bucket", F.floor(F.col("place") * F.ceil(F.col("n_docs") / BUCKET_ROWS)))
        .withColumn("open", F.col("certain") < max_copies)
    )

    # Words per bucket find the bucket in which a source's draw ends.
    in_draw = F.when(F.col("open"), F.col("size")).otherwise(0)
    buckets = ranked.groupBy("of_source", "bucket").agg(
        F.sum(in_draw).alias("drawn"), F.sum(F.col("certain") * F.col("size")).alias("sure"), F.first("target").alias("target")
    )
    by_source = Window.partitionBy("of_source")
    ends = (
        buckets.withColumn("left", F.col("target") - F.sum("sure").over(by_source))
        .withColumn("reached", F.sum("drawn").over(by_source.orderBy("bucket")))
        .where("reached > left")
        .groupBy("of_source")
        .agg(F.min_by(F.struct("bucket", (F.col("left") - (F.col("reached") - F.col("drawn"))).alias("left")), "bucket").alias("end"))
        .select(F.col("of_source").alias("end_source"), F.col("end.bucket").alias("end_bucket"), F.col("end.left").alias("left"))
    )
    ends = stored(ends, "ends")
    last = (
        ranked.where("open")
        .join(ends, F.col("of_source").eqNullSafe(F.col("end_source")) & (F.col("bucket") == F.col("end_bucket")))
        .groupBy("of_source", "id").agg(F.min("order").alias("order"), F.sum("size").alias("size"), F.first("left").alias("left"))
        .groupBy("of_source").agg(F.array_sort(F.collect_list(F.struct("order", "id", "size"))).alias("docs"), F.first("left").alias("left"))
    )
    start = F.struct(F.col("left").alias("left"), F.array().cast("array<bigint>").alias("ids"))
    fits = lambda acc, doc: F.struct(
        F.when(doc["size"] <= acc["left"], acc["left"] - doc["size"]).otherwise(acc["left"]).alias("left"),
        F.when(doc["size"] <= acc["left"], F.array_append(acc["ids"], doc["id"])).otherwise(acc["ids"]).alias("ids"),
    )
    last = last.select(F.col("of_source").alias("last_source"), F.aggregate("docs", start, fits, lambda acc: acc["ids"]).alias("last_ids"))
    ends = ends.join(last, F.col("end_source").eqNullSafe(F.col("last_source")), "left").drop("last_source")
    ends = stored(ends, "draws")

    drawn = (
        F.when(F.col("end_bucket").isNull() | (F.col("bucket") < F.col("end_bucket")), True)
        .when(F.col("bucket") == F.col("end_bucket"), F.coalesce(F.array_contains("last_ids", F.col("id")), F.lit(False)))
        .otherwise(False)
    )
    copies = (F.col("certain") + (F.col("open") & drawn & (F.col("size") > 0) & (F.col("target") > 0)).cast("int")).cast("int")
    return ranked.join(ends, F.col("of_source").eqNullSafe(F.col("end_source")), "left").select(
        "row", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, with its columns."""
    taken = mix(docs, carry=docs.columns).where("copies > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
