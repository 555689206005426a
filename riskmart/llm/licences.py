"""Find licences in a corpus by the digest of their canonical text.

Two copies of a licence differ in case, punctuation, line breaks, the copyright line and a few spellings.
Canonical text has none of these, so whole texts are compared by digest: documents that are a licence,
and lines that are a licence notice.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from importlib import resources

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm.common import slices

#: Words by which a licence goes on after a copyright statement on the same line.
OPENING = (
    r"permission\s+(?:is|to)\b|redistributions?\b|(?:licensed|released|distributed)\s+under\b|every(?:one|body)\s+is\b|"
    r"this\s+(?:software|program|library|work|file|license|licence|font|document|code|project|package|is)\b|boost\s+software\b"
)

#: What differs between copies of a licence: the copyright statement, up to the end of its sentence or line or to the
#: licence's opening; the address of the Free Software Foundation; and whose name may not be used to endorse.
#: A word "copyright" or an item "(c)" within the terms is none.
STATEMENT = regex.compile(
    r"(?im)(?:\bcopyright\s*(?::\s*)?(?:\(c\)|©|[\[<{]|(?:19|20)\d\d|by\b)|©|\(c\)\s*(?:19|20)\d\d|"
    r"^\W*\(c\)(?=(?:[ \t]+(?-i:\p{Lu})[\p{L}.,'-]*){1,6}\W*$)|"
    r"^\W*copyright\s+(?!(?:notices?|holders?|owners?|and|or|law|laws|licen[sc]e|interest|statement|rights?|act|treaty)\b)(?-i:\p{Lu}))"
    rf"[^\n]*?(?=\b(?:{OPENING})|(?<!\b(?:\p{{L}}|inc|ltd|co|corp|st|dr|mr|ms|mrs|jr|sr|prof|univ|inst))\.\s+(?-i:\p{{Lu}})|$)"
    r"|\ball\s+rights\s+reserved\b"
    r"|\b(?:51\s+franklin|59\s+temple|675\s+mass)[^\n]*?(?:\busa\b|$)|<https?://fsf\.org/>"
    r"|\bneither\s+the\s+names?\s+of\s[^;]{1,200}?\snor\s+the\s+names?\s+of\s+(?:its|his|her|their|any)\b"
)

#: Of these, in lower case, a text has at least one if it has anything that ``STATEMENT`` finds.
SIGNS = ("copyright", "©", "(c)", "rights reserved", "neither", "franklin", "temple", "675 mass", "fsf.org")

#: Spellings that count as the same word: the left one becomes the right one.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "calibre": "caliber", "cancelled": "canceled",
    "capitalisations": "capitalizations", "catalogue": "catalog", "categorise": "categorize", "centre": "center",
    "copyright holder": "copyright owner", "copyright holders": "copyright owners", "emphasised": "emphasized", "favour": "favor", "favourite": "favorite",
    "fulfil": "fulfill", "fulfilment": "fulfillment", "initialise": "initialize", "judgement": "judgment",
    "labelling": "labeling", "labour": "labor", "licence": "license", "licences": "licenses", "maximise": "maximize", "modelled": "modeled",
    "modelling": "modeling", "offence": "offense", "optimise": "optimize", "organisation": "organization",
    "organise": "organize", "practise": "practice", "programme": "program", "realise": "realize", "recognise": "recognize",
    "signalling": "signaling", "sub license": "sublicense", "utilisation": "utilization", "whilst": "while", "wilful": "willful",
}

#: Names of licences in notices, beside their identifiers.
NAMES = {
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "CC0-1.0": ["CC0 1.0", "CC0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    **{
        f"CC-{code}-4.0": [f"CC {code} 4.0", f"Creative Commons {name} 4.0 International License", f"Creative Commons {name} 4.0 License"]
        for code, name in {
            "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
        }.items()
    },
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "Eclipse Public License v2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPLv3"],
    "MIT": ["MIT License"],
    "MIT-0": ["MIT No Attribution License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"],
    "Unlicense": ["The Unlicense"],
    "Zlib": ["zlib License"],
}


def _notices(licence: str) -> list[str]:
    """Lines that say that something is under ``licence``."""
    things = ["", *[f"{this} is " for this in ("This work", "This software", "This project", "This program", "This file", "This code", "This library")]]
    starts = [f"{thing}{verb} under {the}" for thing in things for verb in ("licensed", "released", "distributed") for the in ("", "the ")]
    names = [licence, *NAMES.get(licence, [])]
    return [f"SPDX-License-Identifier: {licence}{end}" for end in ("", "-only", "-or-later")] + [start + name for start in starts for name in names]


def _whole(file: str) -> list[str]:
    """The texts in which a licence occurs: with each heading or none, with and without its appendix and numbers.

    ``file`` has the headings, one a line, the terms, and an appendix if there is one, parted by lines of ``%%``.
    """
    headings, terms, *appendix = file.split("\n%%\n")
    bodies = [terms, *[f"{terms}\n{more}" for more in appendix]]
    bodies += [re.sub(r"(?m)^\s*\d+\.\s", "", body) for body in bodies]
    return bodies + [f"{heading}\n\n{body}" for heading in headings.splitlines() for body in bodies]


def _known() -> dict[str, list[str]]:
    found: dict[str, list[str]] = {}
    for file in sorted((resources.files(__package__) / "licence_texts").iterdir(), key=lambda f: f.name):
        if file.name.endswith(".txt"):
            # a file name may tell wordings of one licence apart after a tilde
            found.setdefault(file.name[:-4].split("~")[0], []).extend(_whole(file.read_text("utf-8")))
    return {name: found.get(name, []) + _notices(name) for name in sorted(found.keys() | NAMES.keys())}


#: Licences, whole, and the notices by which texts name them.
KNOWN = _known()

#: Rows above which a table of known licences isn't sent to every task.
MOST_KNOWN = 100_000


#: Spellings of a single word, and those that span several.
_WORDS = {other: usual for other, usual in SPELLINGS.items() if " " not in other}
_PHRASES = {other: usual for other, usual in SPELLINGS.items() if " " in other}
_PHRASE = re.compile(rf"\b(?:{'|'.join(_PHRASES)})\b")

#: Runs of letters and digits.
_RUN = re.compile(r"[^\W_]+")


def _has_sign(lower: str) -> bool:
    return any(sign in lower for sign in SIGNS)


def _usual_words(lower: str) -> str:
    """The words of a text in lower case, one blank between them, each in its usual spelling."""
    words = _RUN.findall(lower)
    return " ".join(map(_WORDS.get, words, words))


def _usual_phrases(words: str) -> str:
    return _PHRASE.sub(lambda found: _PHRASES[found[0]], words)


def canonical(text: str) -> str:
    """``text`` without what copies of one licence differ in.

    Copyright statements go, letters become lower case, every run of characters other than
    letters and digits becomes a blank, and equivalent spellings become one.
    """
    lower = text.lower()
    return _usual_phrases(_usual_words(STATEMENT.sub(" ", text).lower() if _has_sign(lower) else lower))


def canonical_parts(text: str) -> tuple[str, set[str]]:
    """The canonical forms of ``text`` and of its lines.

    Without a sign of a copyright statement, which can span lines, the whole is its lines put together.
    """
    lower = text.lower()
    if _has_sign(lower):
        return canonical(text), {canonical(line) for line in set(text.split("\n"))}
    lines = [_usual_words(line) for line in lower.split("\n")]
    return _usual_phrases(" ".join(filter(None, lines))), {_usual_phrases(line) for line in set(lines)}


def digest(canonical_text: str) -> str | None:
    """Digest of a canonical text, None if nothing is left of it."""
    return hashlib.sha256(canonical_text.encode("utf-8", "replace")).hexdigest() if canonical_text else None


def known_licences(spark: SparkSession, texts: dict[str, list[str]] | None = None) -> DataFrame:
    """digest and licence of each of ``texts`` (licence: its texts), or of those in ``KNOWN``."""
    found: dict[str, str] = {}
    for name, several in sorted((KNOWN if texts is None else texts).items()):
        for text in several:
            # Copies also come on a single line, where a statement ends at another place.
            for layout in {text, re.sub(r"\s+", " ", text)}:
                if key := digest(canonical(layout)):
                    found.setdefault(key, name)
    return spark.createDataFrame(list(found.items()), "digest string, licence string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document a row with the digest of its whole text, and one for each different line."""
    for batch in slices(batches):
        ids, texts, digests, lines = [], [], [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            whole, parts = canonical_parts(text)
            found = [digest(whole), *(digest(part) for part in parts if part)]
            ids += [doc_id] * len(found)
            texts += [hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=16).digest()] * len(found)
            digests += found
            lines += [False] + [True] * (len(found) - 1)
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(texts, pa.binary()), pa.array(digests, pa.string()), pa.array(lines)], ["doc_id", "copy", "digest", "line"])


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """doc_id, digest, licence and notices for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. ``known`` has digest and licence, as
    ``known_licences`` gives them. ``licence`` is the one that the whole text is, ``notices`` the sorted licences that
    whole lines of it name or are. Null texts, and texts without a letter or digit, have no digest and match nothing. Repeated rows are each
    answered, rows without an id too; an empty table gives an empty result. ``known`` goes to every task while it has at most
    ``MOST_KNOWN`` rows. Only digests are shuffled, of whole texts and of lines that match.
    """
    if known.limit(MOST_KNOWN + 1).count() <= MOST_KNOWN:
        known = F.broadcast(known)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = rows.mapInArrow(_digests, "doc_id long, copy binary, digest string, line boolean")
    matched = parts.join(known, "digest", "left").where("not line or licence is not null")
    whole = lambda column: F.max(F.when(~F.col("line"), F.col(column))).alias(column)
    # rows with the same id and text are counted here and written out again below
    found = matched.groupBy("doc_id", "copy").agg(
        whole("digest"), whole("licence"), F.array_sort(F.collect_set(F.when(F.col("line"), F.col("licence")))).alias("notices"), F.count_if(~F.col("line")).cast("int").alias("n")
    )
    return found.select("doc_id", "digest", "licence", "notices", F.explode(F.array_repeat(F.lit(0), F.col("n")))).drop("col")
