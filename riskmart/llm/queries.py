"""The corpus operators applied to whole tables of a source folder, one function a job.

Each takes the session and the folder that holds ``documents.parquet``, ``embeddings.parquet``, ``labels.parquet`` and
``conversations.parquet``. Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm import bpe, chat, licences, mixing, near_duplicates, personal_data, prefix_trie, quality, repair, token_counts, token_store, top_k, toxicity
from riskmart.llm.common import lean_reads, new_folder
from riskmart.llm.turns import joined_digests


def tokenizer(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    lean_reads(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Marks the fifth of the documents that no label is learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def store_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's place, number of tokens and checksum in a token store, read back from its files."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            values, ends = memoryview(tokens.values.to_numpy()).cast("B"), tokens.offsets.to_pylist()
            sums = [zlib.crc32(values[4 * a : 4 * b]) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.record_batch([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    path = new_folder(spark, "tokens")
    token_store.write(table(spark, source_dir, "documents"), path, tokenizer("word_bpe_49k.json"))
    return token_store.read(spark, path).mapInArrow(checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def scan_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are a known licence, and which licences others name in a notice."""
    return licences.find_licences(table(spark, source_dir, "documents"), licences.known_licences(spark))


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their pairs of neighbouring words."""
    return near_duplicates.near_duplicates(table(spark, source_dir, "documents"), width=2, percent=80)


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, exactly."""
    vectors = table(spark, source_dir, "embeddings").select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    found = top_k.nearest(vectors, F.col("id") % 50 == 0, k=5, scale=256)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score and the offending passages of every document, learned from four fifths of the labels."""
    docs = table(spark, source_dir, "documents")
    model = toxicity.train(docs, table(spark, source_dir, "labels"), ~held_out(F.col("doc_id")))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of conversations read back from the prefix trees they were written to, and of what the loss covers."""
    spark = conversations.sparkSession
    path = new_folder(spark, "chats")
    chat.write(conversations, path)
    turns = F.col("turns")
    every = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter(turns, lambda t: t["learn"]), lambda t: t["text"]), "")
    return chat.read(spark, path).select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(every, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.aggregate(turns, F.lit(0).cast("long"), lambda total, t: total + t["length"]).alias("formatted_chars"),
    )


def count_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 2,048."""
    return token_counts.token_counts(table(spark, source_dir, "documents"), tokenizer("word_bpe_49k.json"), limit=2048)


def encode_and_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    file = tokenizer("byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(table(spark, source_dir, "documents"), file), file)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mix of half as much again as the corpus takes from each document."""
    mixed = mixing.mix(table(spark, source_dir, "documents"), weights=(3, 1, 2), share=1.5, max_copies=2)
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken", "copies")


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures of every document's text, and whether the quality rules keep it."""
    judged = quality.quality_verdicts(table(spark, source_dir, "documents"))
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", *[f"max_{name}" for name in quality.ADAPTIVE],
    )


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document: how many the strict patterns find, and where all are."""
    found = personal_data.personal_data(table(spark, source_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    strict = F.filter("spans", lambda s: s["strict"])
    number = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long")
    counts = [number(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed("spans").alias("spans"))


def count_shared_prefixes(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """How often each beginning of a conversation occurs, and the text that writing it once saves."""
    return prefix_trie.prefix_trie(conversations, ids)


def repair_conversations(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults of each conversation in ``ids``, the cheapest edits that repair it, and a digest of the result."""
    found = repair.edits(conversations)
    lines = repair.repaired(conversations, found).withColumn("line", F.concat_ws(":", "role", "text"))
    digests = joined_digests(lines, ["conv_id"], ["place", "step"], "line", "\n").withColumnRenamed("sha256", "repaired_sha256")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    every = ids.join(repair.report(conversations, found), "conv_id", "left").join(digests, "conv_id", "left")
    return every.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
