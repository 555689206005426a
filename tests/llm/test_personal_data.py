"""Personal data in made-up texts; no address, card or number here is a real one."""

import random
import re

from pyspark.sql import functions as F

from riskmart.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def holds(kind, match):
    digits = re.sub(r"\D", "", match)
    return {
        "email": True, "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else False,
        "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15,
    }[kind]


def expected(text):
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if holds(k, m.group())]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)], "doc_id long, text string, kind string, row int, spans string")


def card(pick):
    digits = "4" + "".join(pick.choices("0123456789", k=14))
    return next(digits + d for d in "0123456789" if luhn(digits + d))


def test_strict_spans_equal_the_patterns_on_odd_strings(spark):
    pick = random.Random(5)
    parts = ["a@b.c", "@", ".", "_d", "-", " ", "1.2.3.4", "256", "0", "12", "4111 1111 1111 1111", "+1 (555) 010", "9999", "😀", "é", "\x01", "\n", "%+", "(", "--", "x"]
    texts = [None, "", "4" * 100_000, "a." * 50_000 + "@b.c", "1.2.3.4 " * 3000, "4111111111111111 " * 500]
    texts += ["".join(pick.choices(parts, k=pick.randint(1, 14))) for _ in range(2000)]
    got = {r.doc_id: r.spans for r in personal_data.personal_data(frame(spark, texts), personal_data.Model(None, {})).collect()}
    for i, text in enumerate(texts):
        assert [tuple(s)[:3] for s in got[i]] == expected(text), text
    assert personal_data.personal_data(frame(spark, texts).limit(0)).count() == 0


def test_trees_add_what_runs_into_other_numbers_and_leave_random_numbers_alone(spark):
    pick = random.Random(6)
    number = lambda n: "".join(pick.choices("123456789", k=n))
    phone = lambda: f"+1 ({number(3)}) 555-{number(4)}"
    texts = []
    for _ in range(300):
        wrong = number(16)
        texts += [f"so call {phone()} today", f"paid by {card(pick)} then", f"order {wrong} came" if not luhn(wrong) else "no order came"]
    phones = [phone() for _ in range(40)]
    texts += [f"so call {p} 190.137.22.{i} then" for i, p in enumerate(phones)]
    got = {r.doc_id: r.spans for r in personal_data.personal_data(frame(spark, texts)).collect()}
    for i, text in enumerate(texts[:900]):
        assert [tuple(s)[:3] for s in got[i]] == expected(text)
    found = sum(("phone", 8, 8 + len(p), False) in [tuple(s) for s in got[900 + i]] for i, p in enumerate(phones))
    assert found >= 36


def test_all_candidates_that_stand_alone_are_learned_from(spark, monkeypatch):
    written = {}

    def stored(df, name):
        written[name] = df.count()
        return df

    monkeypatch.setattr(personal_data, "stored", stored)
    address = F.concat_ws(".", F.lit("10.0"), F.floor(F.col("id") / 250), F.col("id") % 250)
    spans = spark.range(12_000).select(
        F.col("id").alias("row"), F.lit("ip").alias("kind"), F.lit(False).alias("strict"), F.lit(3).alias("start"),
        (3 + F.char_length(address)).alias("end"), address.alias("match"), F.lit("at ").alias("before"), F.lit(" then").alias("after"),
    )
    assert personal_data.train(spans) == personal_data.Model(None, {})  # all are right, so there is nothing to tell apart
    assert written == {"known": 12_000}
