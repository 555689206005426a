"""Find groups of near-duplicate documents by sketching, banding and exact comparison.

Documents with equal shingle sets form a class, which goes on as one. Classes whose sketches agree in a whole
band meet in a bucket. Each bucket first compares all its members with one of them, which finds most links
at a cost in proportion to its size. Buckets that still hold members of different groups then compare those
in blocks, by sketch first and by their full sets where the sketch leaves a doubt. A link is only ever
made on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.common import slices, stored
from riskmart.llm.components import components
from riskmart.llm.sketches import mixed, shingle_set, sketches

#: Coordinates in a band and number of bands: sets at a similarity of 0.8 share no band in 3 of a million cases.
ROWS, BANDS = 6, 42

#: Members of a bucket that one task compares with as many others.
BLOCK = 512


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` percent of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    together = np.concatenate([a, b])
    together.sort()
    shared = int((together[1:] == together[:-1]).sum())
    return 100 * shared >= percent * (len(together) - shared)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def _sketched(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, the digest of the shingle set, and a hash for each band of its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(text, width) for text in batch.column("text").to_pylist()]
            full = [i for i, s in enumerate(sets) if len(s)]
            coordinates = sketches([sets[i] for i in full], ROWS * BANDS).reshape(len(full), BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS))
            for k in range(ROWS):
                keys = mixed(keys + coordinates[:, :, k], k)
            bands: list = [None] * len(sets)
            for i, row in zip(full, keys.view(np.int64), strict=True):
                bands[i] = row
            digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    return _texts(docs).mapInArrow(run, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """id, the shingle set, and a byte for each coordinate of its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(text, width) for text in batch.column("text").to_pylist()]
            ids, sets = zip(*[(i, s) for i, s in zip(batch.column("doc_id").to_pylist(), sets, strict=True) if len(s)] or [(None, np.empty(0, np.uint64))], strict=True)
            if ids[0] is None:
                continue
            marks = (sketches(list(sets), ROWS * BANDS) & np.uint64(255)).astype(np.uint8)
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array([s.tobytes() for s in sets]), pa.array([m.tobytes() for m in marks])], ["id", "shingles", "marks"])

    return _texts(docs).mapInArrow(run, "id long, shingles binary, marks binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = [[np.frombuffer(x, np.uint64) for x in batch.column(c).to_pylist()] for c in ("a_set", "b_set")]
            linked = pa.array([similar(a, b, percent) for a, b in zip(*columns, strict=True)], pa.bool_())
            yield batch.select(["a", "b"]).filter(linked)

    a, b = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "a_set", "b_set").mapInArrow(run, "a long, b long")


def _compare_blocks(percent: int):
    """Links between members of different groups in two blocks of a bucket, as many as join the groups."""
    share = percent / 100
    doubt = share - 5 * math.sqrt(share * (1 - share) / (ROWS * BANDS))  # five standard deviations below

    def run(block: pa.Table) -> pa.Table:
        ids, at = block.column("id").to_pylist(), np.array(block.column("part").to_pylist())
        group = np.array(block.column("component").to_pylist(), np.int64)
        sets = [np.frombuffer(x, np.uint64) for x in block.column("shingles").to_pylist()]
        marks = np.stack([np.frombuffer(x, np.uint8) for x in block.column("marks").to_pylist()])
        lengths, found = np.array(list(map(len, sets))), []
        first, second = block.column("i")[0].as_py(), block.column("j")[0].as_py()
        for x in np.flatnonzero(at == first):
            others = at == second
            if first == second:
                others[: x + 1] = False
            others &= (group != group[x]) & (100 * np.minimum(lengths, lengths[x]) >= percent * np.maximum(lengths, lengths[x]))
            others = np.flatnonzero(others)
            for y in others[(marks[others] == marks[x]).mean(axis=1) >= doubt]:
                if group[x] != group[y] and similar(sets[x], sets[y], percent):
                    found.append((ids[x], ids[y]))
                    group[group == group[y]] = group[x]
        return pa.table({"a": pa.array([p[0] for p in found], pa.int64()), "b": pa.array([p[1] for p in found], pa.int64())})

    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. Two documents are linked if their sets
    of ``width``-word shingles share at least ``percent`` percent of their union. ``component_id`` is the smallest
    doc_id reachable over links, and ``kept`` marks the document that bears it. A text with fewer words than
    ``width`` has its whole sequence as one shingle. Null texts and texts without words have no shingle and no
    link. Rows that repeat a doc_id are each placed by their own text. An empty table gives an empty result.
    """
    sketched = stored(_sketched(docs, width), "sketches")
    classes = sketched.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands"))
    classes = stored(classes, "classes")

    members = classes.select("id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(members.join(shared, "bucket"), "buckets")
    sets = stored(_sets(docs.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"), width), "sets")

    stars = members.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(_confirmed(stars, sets, percent), "links")
    groups = components(links)

    # What one comparison per member has left open: buckets with members of different groups.
    grouped = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    grouped = stored(grouped, "grouped")
    mixed_buckets = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    blocks = (
        grouped.join(mixed_buckets.select("bucket"), "bucket", "left_semi")
        .where("n > 2")  # a bucket of two has been compared
        .withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("id", "component", "bucket", "part", F.least("part", "with").alias("i"), F.greatest("part", "with").alias("j"))
        .join(sets, "id")
    )
    more = stored(blocks.groupBy("bucket", "i", "j").applyInArrow(_compare_blocks(percent), "a long, b long"), "links")
    if not more.isEmpty():
        groups = components(links.union(more))

    # By class first, as all members of a class share its group.
    found = classes.join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    return (
        sketched.join(found, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with its columns: the one with the smallest doc_id.

    Rows are told apart by a key of their own, so a doc_id may be null or stand for several texts. Rows without
    words are nobody's duplicate and all stay.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    keyed = stored(docs.select(F.monotonically_increasing_id().alias("key"), row), "documents")
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")))
    ids = keyed.select("key", F.col("row.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "key"))["key"]
    kept = groups.select(F.col("doc_id").alias("key"), "component_id").join(ids, "key").groupBy("component_id").agg(first.alias("key"))
    return keyed.join(kept, "key", "left_semi").select("row.*")
