"""Find personal data: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns find what is surely written as such. They miss what is written differently or runs into other
numbers, as a phone number with an address after it. Generators of high recall propose candidates for these, which may
overlap what the strict patterns found. Boosted trees score each by its format and context. They learn from candidates that
stand alone, where the strict patterns tell which are right. Per kind, the threshold is the lowest score at which
candidates kept apart from learning are right as often as asked for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.llm.common import let, stored

KINDS = ("email", "ip", "card", "phone")

_NAME = "A-Za-z0-9._%+-"

#: A match starts where a run of its characters does, or right after the last match. So no text is read more than twice.
STRICT = {
    "email": rf"(?:(?<![{_NAME}])|\G)[{_NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

#: What may be personal data: also written out, without a country code, in groups, or right beside other numbers.
LOOSE = {
    "email": rf"(?:(?<![{_NAME}])|\G)[{_NAME}]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]++)+",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
    "phone": r"(?<![0-9+])(?:\+?[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
}

#: What the strict pattern of a kind would take in after a candidate, which then doesn't stand alone.
GOES_ON = {"email": r"^[A-Za-z0-9.-]", "ip": r"^\.[0-9]", "card": r"^[ -]?[0-9]", "phone": r"^[ ().-]*[0-9]"}

#: Words before a candidate that tell what it is.
HINTS = {
    "mail": r"(?i)mail|contact|write", "host": r"(?i)\b(?:ip|host|server|address)\b", "card": r"(?i)card|visa|credit|account",
    "phone": r"(?i)phone|tel|call|fax|mobile", "other": r"(?i)version|token|key|secret|number|\bno\b|\bid\b|\bref\b|order|isbn",
}

_MARK = "\x01"


@dataclass(frozen=True)
class Model:
    """Boosted trees and the least score of each kind; no trees where nothing could be learned."""

    trees: GBTClassificationModel | None
    thresholds: dict[str, float]


def _matches(text: Column, pattern: str) -> Column:
    """Each match with the number of characters since the last one, and what stands before and after it."""
    parts = F.split(F.regexp_replace(text, f"({pattern})", f"{_MARK}$1{_MARK}"), _MARK)

    def odd(parts: Column) -> Column:
        found = lambda i: F.struct(
            F.char_length(F.get(parts, i - 1)).alias("gap"), F.get(parts, i).alias("match"),
            F.right(F.get(parts, i - 1), F.lit(24)).alias("before"), F.left(F.get(parts, i + 1), F.lit(12)).alias("after"),
        )
        return F.when(F.size(parts) > 1, F.transform(F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)), found))

    return let(parts, odd)


def _right(kind: Column, match: Column) -> Column:
    """Whether a match of a strict pattern holds what its kind asks for."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    small = F.forall(F.split(match, r"\."), lambda part: F.ltrim(part, F.lit("0")).rlike("^(?:[0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))
    return (
        F.when(kind == "ip", small).when(kind == "phone", F.char_length(digits).between(9, 15))
        .when(kind == "card", F.char_length(digits).between(13, 19) & F.call_function("luhn_check", digits)).otherwise(True)
    )


def _features(kind: Column) -> dict[str, Column]:
    """Format and context of a candidate as numbers."""
    match, before, after = (F.coalesce(F.col(c), F.lit("")) for c in ("match", "before", "after"))
    count = lambda text, kept: F.char_length(F.regexp_replace(text, f"[^{kept}]", ""))
    digits = F.regexp_replace(match, "[^0-9]", "")
    parts = F.array_max(F.transform(F.split(match, "[^0-9]+"), lambda p: F.coalesce(F.left(p, F.lit(4)).try_cast("int"), F.lit(0))))
    flags = {
        "luhn": F.coalesce(F.call_function("luhn_check", digits), F.lit(False)), "leading_zero": digits.startswith("0"),
        "letter_before": before.rlike(r"\p{L}$"), "letter_after": after.rlike(r"^\p{L}"), "sign_before": before.rlike("[\"'=:#/_]$"),
        "sign_after": after.rlike("^[\"'=:#/_]"), "number_after": after.rlike("^[ .-]?[0-9]"), "number_before": before.rlike("[0-9][ .-]?$"),
        **{f"is_{k}": kind == k for k in KINDS}, **{f"hint_{name}": before.rlike(words) for name, words in HINTS.items()},
    }
    counts = {
        "length": F.char_length(match), "digits": F.char_length(digits), "letters": count(match, "A-Za-z"), "spaces": count(match, " "),
        "dots": count(match, "."), "dashes": count(match, r"\-"), "brackets": count(match, r"()\[\]"), "largest": parts,
    }
    return {name: value.cast("double") for name, value in {**flags, **counts}.items()}


def proposals(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents, numbered by ``row``, and the spans that strict patterns and generators find in whole texts."""
    # A character that can't belong to a match gives way to the mark; lengths stay.
    text = F.translate(F.coalesce(F.col("text"), F.lit("")), _MARK, "\x02")
    found = [F.struct(F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), _matches(text, pattern).alias("matches"))
             for strict, patterns in ((True, STRICT), (False, LOOSE)) for kind, pattern in patterns.items()]
    some = F.when(text.rlike("[0-9@]|[(\\[]at[)\\]]"), F.filter(F.array(*found), lambda f: f["matches"].isNotNull()))
    read = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").alias("doc_id"), some.alias("found")), "matches")
    each = read.select("row", F.explode("found").alias("f")).select("row", "f.kind", "f.strict", F.posexplode("f.matches").alias("at", "m"))
    each = each.select("row", "kind", "strict", "at", "m.*")
    so_far = F.sum(F.col("gap") + F.char_length("match")).over(Window.partitionBy("row", "kind", "strict").orderBy("at"))
    spans = each.withColumn("end", so_far.cast("long")).withColumn("start", F.col("end") - F.char_length("match"))
    spans = spans.where(~F.col("strict") | _right(F.col("kind"), F.col("match")))
    return read.drop("found"), stored(spans.select("row", "kind", "strict", "start", "end", "match", "before", "after"), "spans")


def train(spans: DataFrame, precision: float = 0.95, trees: int = 20, depth: int = 4) -> Model:
    """Learn from all candidates among ``spans`` that stand alone.

    A fifth of them, by their text, is kept apart to find the thresholds at which ``precision`` of a kind are right. Kinds without
    right candidates get no threshold. With right or wrong ones alone there is nothing to tell apart, and no trees.
    """
    kind = F.col("kind")
    goes_on = F.coalesce(*[F.when(kind == k, F.col("after").rlike(p)) for k, p in GOES_ON.items()])
    shape = F.coalesce(*[F.when(kind == k, F.regexp_replace("match", f"^(?:{p})$", "") == "") for k, p in STRICT.items()])
    known = spans.where(~F.col("strict") & ~goes_on).withColumn("label", (shape & _right(kind, F.col("match"))).cast("double"))
    known = known.withColumn("apart", F.pmod(F.xxhash64("match"), F.lit(5)) == 0)
    known = stored(_vectors(known).select("kind", "label", "apart", "features"), "known")
    if known.where("not apart").select("label").distinct().count() < 2:
        return Model(None, {})
    # Boosting runs many short jobs, so tasks should be few where candidates are.
    few = known.where("not apart").coalesce(1 + known.count() // 20_000)
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=7, maxBins=64).fit(few)
    scored = fitted.transform(known.where("apart")).select("kind", "label", F.floor(100 * vector_to_array("probability")[1]).alias("score"))
    counts = scored.groupBy("kind", "score").agg(F.sum("label").alias("right"), F.count("*").alias("all"))
    above = Window.partitionBy("kind").orderBy(F.desc("score"))
    share = F.sum("right").over(above) / F.sum("all").over(above)
    best = counts.withColumn("share", share).where(F.col("share") >= precision).groupBy("kind").agg(F.min("score").alias("score"))
    return Model(fitted, {r.kind: r.score / 100 for r in best.collect()})  # one row for each kind


def _vectors(spans: DataFrame) -> DataFrame:
    features = _features(F.col("kind"))
    given = spans.select("*", *[value.alias(f"f_{name}") for name, value in features.items()])
    return VectorAssembler(inputCols=[f"f_{name}" for name in features], outputCol="features").transform(given)


def personal_data(docs: DataFrame, model: Model | None = None) -> DataFrame:
    """doc_id and spans (kind, start, end, strict) of the personal data in each row of ``docs`` (doc_id, text).

    Positions count characters; ``end`` is the first one after the span. Spans go by kind, then start. All spans of the strict
    patterns are given, and those candidates that ``model`` takes for right and that overlap none of them; ``model`` is trained on
    ``docs`` if not given. A null or empty text has no spans. Repeated rows each have theirs; an empty table gives an empty
    result. Other columns may have any name.
    """
    rows, spans = proposals(docs)
    model = model or train(spans)
    strict, others = spans.where("strict"), spans.where("not strict")
    if model.trees and model.thresholds:
        least = F.coalesce(*[F.when(F.col("kind") == kind, F.lit(score)) for kind, score in model.thresholds.items()])
        likely = model.trees.transform(_vectors(others)).where(vector_to_array("probability")[1] >= least).select(*spans.columns)
        by_start = Window.partitionBy("row").orderBy("start", F.desc("strict"))
        ended = F.max(F.when(F.col("strict"), F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
        begins = F.min(F.when(F.col("strict"), F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
        free = (F.coalesce(ended, F.lit(0)) <= F.col("start")) & (F.coalesce(begins, F.col("end")) >= F.col("end"))
        strict = strict.unionByName(likely).withColumn("free", free).where("strict or free")
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct(order.alias("order"), "start", "end", "kind", "strict")
    lists = strict.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))  # no more than a text holds
    spans_of = F.transform(F.coalesce("spans", F.array()), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["strict"].alias("strict")))
    return rows.join(lists, "row", "left").select("doc_id", spans_of.alias("spans"))
