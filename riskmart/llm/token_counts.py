"""Count the tokens of each text without encoding it, by merging byte pairs."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm import vocabulary
from riskmart.llm.common import REMEMBERED, held, slices


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols that remain once no adjacent pair can merge: their number less the merges made.

    The word is a linked list. A heap holds the mergeable pairs by rank, then position; a popped pair
    that an earlier merge has changed is passed over.
    """
    n = len(symbols)
    if n == 1:
        return 1
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(rank, i) for i in range(n - 1) if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
    heapq.heapify(heap)
    left = n
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if symbols[i] is None or j >= n or ranks.get((symbols[i], symbols[j])) != rank:
            continue
        symbols[i] += symbols[j]
        symbols[j] = None
        left -= 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (rank, i))
        if (h := before[i]) >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (rank, h))
    return left


class _Lengths(dict):
    """Tokens per word, worked out when a word is first seen."""

    def __init__(self, vocab: vocabulary.Vocabulary):
        self.vocab = vocab

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = n = merged_length(self.vocab.symbols(word), self.vocab.merges)
        return n


def count_text(text: str, lengths: _Lengths) -> int:
    """Tokens of one text; a special token inside it counts one."""
    pieces = lengths.vocab.pieces(text)
    return len(pieces) // 2 + sum(sum(map(lengths.__getitem__, lengths.vocab.split(p))) for p in pieces[::2] if p)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. ``tokenizer`` is the path of a
    tokenizers JSON file with a byte-level BPE model. A null text is an empty one, with no tokens. Repeated
    rows are each counted; an empty table gives an empty result. No row leaves its partition.
    """
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary.read(tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = held(("lengths", spec.value), lambda: _Lengths(vocabulary.load(spec.value)))
        for batch in slices(batches):
            counts = [count_text(text, lengths) for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
