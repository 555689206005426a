"""Token ids in ORC files, sorted by document id, and their reading.

Integer run-length encoding packs the ids. Every stripe has a row index and a Bloom filter on ``doc_id``,
so a lookup reads only the stripes that can hold its documents, and tasks read stripes side by side.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskmart.llm import vocabulary
from riskmart.llm.common import REMEMBERED, held, slices

#: How the files are laid out.
ORC = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}

#: Characters that Python takes for white space and tokenizers don't.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class _Encoder:
    """The tokenizer, with the ids of words it has seen; no token of it spans white space.

    Words that occur again outlast the others.
    """

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str], end: bytes) -> list[bytes]:
        """Ids of each text as 32-bit integers, followed by ``end``."""
        split = [[text] if _SEPARATORS.search(text) else text.split() for text in texts]
        if len(self.words) >= REMEMBERED // 2:
            self.older, self.words = self.words, {}
        unseen = [word for word in set().union(*split) if word not in self.words]
        self.words.update((word, self.older[word]) for word in unseen if word in self.older)
        new = [word for word in unseen if word not in self.words]
        for start in range(0, len(new), 10_000):
            part = new[start : start + 10_000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                self.words[word] = np.array(found.ids, np.int32).tobytes()
        return [b"".join(map(self.words.__getitem__, words)) + end for words in split]


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode ``docs`` (doc_id, text) and write the ids to ORC files under ``path`` in doc_id order.

    ``tokenizer`` is the path of a tokenizers JSON file whose tokens don't span white space. Every document
    ends with ``end_id``, so a null or empty text has that id alone. Repeated rows are each written; an
    empty table gives an empty store. Other columns are left out. The files hold doc_id, n_tokens, tokens,
    and each document's place: its part, counted in doc_id order, and the ids before it in that part.
    """
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary.read(tokenizer))
    end = np.array([end_id], np.int32).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held(("encoder", spec.value), lambda: _Encoder(spec.value))
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            found = encoder.encode(batch.column("text").to_pylist(), end)
            ends = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int64)
            tokens = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(np.full(len(found), part, np.int32)), pa.array(before + ends[:-1]), pa.array(np.diff(ends)), tokens],
                ["doc_id", "part", "first", "n_tokens", "tokens"],
            )
            before += int(ends[-1])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(encode, "doc_id long, part int, first long, n_tokens long, tokens array<int>")
    encoded.write.options(**ORC).orc(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and tokens of a store's documents.

    Filters on doc_id reach the files' indexes and Bloom filters.
    """
    store = spark.read.schema("doc_id long, part int, first long, n_tokens long, tokens array<int>").orc(path)
    sizes = store.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # one row for each part written, so small enough to send to all tasks
    bases = F.broadcast(sizes.select("part", F.coalesce(before, F.lit(0)).alias("base")))
    return store.join(bases, "part").select("doc_id", (F.col("base") + F.col("first")).alias("start"), "n_tokens", "tokens")
