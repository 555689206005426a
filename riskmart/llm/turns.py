"""Turns of conversations in order, and digests of what belongs together, without holding a conversation whole."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.llm.common import stored


def turn_key(role: Column, text: Column) -> Column:
    """32 hexadecimal digits that two turns share only if they have the same role and text."""
    return F.substring(F.sha2(F.concat_ws(" ", F.char_length(role), role, text), 256), 1, 32)


def in_order(conversations: DataFrame, *more: Column, parts: int | None = None) -> DataFrame:
    """One stored row per turn, without its text: conv_id, turn, key, part, at and the columns ``more``.

    ``at`` grows in the order of conv_id, turn (null first), role and text (by its first 64 characters, then its key);
    ``part`` is one of ``parts`` stretches of that order, which tasks share, so a long conversation can lie in several.
    Null roles and texts are empty ones. Rows whose conv_id is null belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), turn_key(role, text).alias("key"),
        role.alias("role"), F.substring(text, 1, 64).alias("head"), *more,
    )
    order = ["conv_id", "turn", "role", "head", "key"]
    placed = rows.repartitionByRange(*([parts] if parts else []), *order).sortWithinPartitions(*order)
    return stored(placed.drop("role", "head").select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "turns")


def joined_digests(rows: DataFrame, key: Sequence[str], order: Sequence[str], piece: str, between: str) -> DataFrame:
    """The columns ``key`` and ``sha256``, the lowercase hexadecimal digest of each key's pieces joined by ``between``.

    Pieces go by ``order``. A task reads them one after the other and keeps none. Null pieces are empty ones.
    """
    names = [*key, "sha256"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            *keys, pieces = (column.to_pylist() for column in batch.columns)
            for found, text in zip(zip(*keys, strict=True), pieces, strict=True):
                if found == last:
                    state.update(between.encode())
                else:
                    if state:
                        done.append((*last, state.hexdigest()))
                    last, state = found, hashlib.sha256()
                state.update((text or "").encode())
            if done:
                yield table(done)
        if state:
            yield table([(*last, state.hexdigest())])

    def table(done: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)

    fields = {f.name: f.dataType for f in rows.schema}
    types = [pa.int64() if fields[k].typeName() == "long" else pa.string() for k in key] + [pa.string()]
    schema = ", ".join([f"{k} {fields[k].simpleString()}" for k in key] + ["sha256 string"])
    return rows.repartition(*key).sortWithinPartitions(*key, *order).select(*key, piece).mapInArrow(digest, schema)
