"""Quality rules whose thresholds adapt to each language and source.

Every text is measured once. Mergeable quantile sketches of each measure, one per language and source,
give the group's usual range, and a document goes if a measure lies far above what is usual where it
comes from. Two fixed base rules (too few words, too much repetition) come first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.llm.common import SPACE, let, stored, word_list

#: Measures with an adaptive upper threshold: how each is made, and the least width of the usual range.
#: The least width keeps groups in which nearly all values are equal from rejecting ordinary texts.
ADAPTIVE = {
    "symbols_per_word": ("n_symbols / n_words", 0.1),
    "duplicate_line_share": ("n_dup_lines / n_lines", 0.2),
    "chars_per_word": ("word_chars / n_words", 2.0),
}


def repeated_words(words: Column, width: int = 5) -> Column:
    """Number of words that lie in a window of ``width`` words found twice or more in the same text.

    Windows are compared by a 64-bit hash. Only texts that have a repeated window are sorted.
    """

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            same = lambda x, j: F.get(s, j)["h"].eqNullSafe(x["h"])
            return F.transform(F.filter(s, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"])

        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
        step = lambda acc, i: F.struct(
            (i + width).alias("end"), (acc["total"] + i + width - F.greatest(acc["end"], i)).alias("total")
        )
        return F.aggregate(F.array_sort(let(ordered, positions)), start, step, lambda acc: acc["total"])

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(hashes) - width),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]),
        )

    def count(w: Column) -> Column:
        return F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) <= width, 0).otherwise(let(let(hashes, windows), count)).cast("long")


def measures(text: Column, words: Column) -> dict[str, Column]:
    """What the rules look at, per text: counts of words, symbols, repeated lines and repeated passages."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.char_length(F.array_join(words, "")).cast("long"),
        "n_symbols": (F.char_length(text) - F.char_length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long"),
        "line_counts": let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))),
        "n_repeat_words": repeated_words(words),
    }


def quality_verdicts(
    docs: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    min_words: int = 10,
    max_repeat_percent: int = 20,
    reach: float = 3.0,
    accuracy: int = 1000,
) -> DataFrame:
    """The columns ``carry`` in a struct ``row``, the measures, ``base_failed`` and ``kept``.

    ``docs`` needs ``text``, ``lang`` and ``source``; other columns may have any name. A document fails
    the base rules with fewer than ``min_words`` words or with more than ``max_repeat_percent`` percent of
    its words in repeated five-word passages. Any other goes only if a measure exceeds its group's upper
    quartile by more than ``reach`` times the range between the quartiles. Groups are languages within
    sources, null being a value like any other. Quartiles come from sketches with a rank error of at most
    1 / ``accuracy``, over the documents that pass the base rules. A null text is an empty one and fails.
    Repeated rows are each judged, alike. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"),
        F.col("lang").alias("lang"), F.col("source").alias("source"), text.alias("text"), word_list(text).alias("words"),
    )
    measured = base.select("row", "lang", "source", *[c.alias(k) for k, c in measures(F.col("text"), F.col("words")).items()])
    measured = measured.select(
        "row", "lang", "source", "n_words", "word_chars", "n_symbols", "n_repeat_words",
        F.col("line_counts.all").cast("long").alias("n_lines"),
        (F.col("line_counts.all") - F.col("line_counts.distinct")).cast("long").alias("n_dup_lines"),
    ).withColumn("base_failed", F.expr(f"n_words < {min_words} or 100 * n_repeat_words > {max_repeat_percent} * n_words"))
    measured = stored(measured, "quality")

    quartiles = [
        F.percentile_approx(F.expr(value), [0.25, 0.75], accuracy).alias(name) for name, (value, _) in ADAPTIVE.items()
    ]
    usual = measured.where("not base_failed").groupBy("lang", "source").agg(*quartiles)
    limits = usual.select(
        F.col("lang").alias("group_lang"), F.col("source").alias("group_source"),
        *[
            (F.col(name)[1] + reach * F.greatest(F.col(name)[1] - F.col(name)[0], F.lit(width))).alias(f"max_{name}")
            for name, (_, width) in ADAPTIVE.items()
        ],
    )
    # As a table its size is known, so Spark sends it to the documents while it is small, and texts aren't shuffled.
    limits = stored(limits, "limits")
    same = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))
    judged = measured.join(limits, same, "left")
    usual_enough = F.lit(True)
    for name, (value, _) in ADAPTIVE.items():
        usual_enough &= F.expr(value) <= F.col(f"max_{name}")
    kept = F.when(F.col("base_failed"), False).otherwise(F.coalesce(usual_enough, F.lit(True)))
    return judged.withColumn("kept", kept).drop("group_lang", "group_source")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the quality rules keep, with their columns."""
    return quality_verdicts(docs, carry=docs.columns).where("kept").select("row.*")
