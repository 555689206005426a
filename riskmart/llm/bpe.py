"""Encode texts with a byte-pair automaton, and decode them again.

The automaton reads tokens. It starts with one state, on which every byte loops. Each merge of a pair
(left, right) then adds a gadget: a new arc, labelled with the merged token, wherever left could be
followed by right, while right may no longer follow left. Of all ways to cut a word into tokens, the
finished automaton accepts exactly the one that merging in rank order gives.

A token leads to the same state from everywhere, so a state is named by the token that enters it. The
state a merged token enters starts as a copy of the one its right part entered. Copies are kept as
references to what they were copied from, with the arcs removed since: the automaton takes one entry a
merge, and the arcs that texts use are worked out once and kept in a transition table.
"""

from __future__ import annotations

import itertools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm import vocabulary
from riskmart.llm.common import REMEMBERED, held, slices


def arc_labels(vocab: vocabulary.Vocabulary) -> dict[int, bytes]:
    """The bytes that each token stands for."""
    byte_of = {symbol: bytes([b]) for b, symbol in enumerate(vocabulary.byte_symbols())}
    labels = {i: b"".join(byte_of[c] for c in token) for token, i in vocab.ids.items() if all(c in byte_of for c in token)}
    return labels | {i: token.encode() for token, i in vocab.special.items()}


class Automaton:
    """The token automaton of a vocabulary, and the words it has encoded."""

    def __init__(self, vocab: vocabulary.Vocabulary):
        self.vocab = vocab
        self.labels = arc_labels(vocab)
        self.parts: dict[int, tuple[int, int]] = {}  # of each merged token
        self.born: dict[int, int] = {}  # the merge that made a token
        self.removed: dict[tuple[int, int], int] = {}  # the merge that took an arc away
        self.arcs: dict[int, bool] = {}  # by state and token
        self.prefixes: dict[int, int | None] = {}
        for rank, (left, right) in enumerate(vocab.merges):
            self._add_gadget(rank, vocab.ids[left], vocab.ids[right], vocab.ids[left + right])
        tokens = {self.labels[i]: i for i in itertools.chain(map(vocab.ids.__getitem__, vocabulary.byte_symbols()), self.parts)}
        # tokens by their bytes, and -1 for bytes that only begin a token
        self.tokens = {label[:n]: -1 for label in tokens for n in range(1, len(label))} | tokens
        self.words = _Words(self)

    def _add_gadget(self, rank: int, left: int, right: int, merged: int) -> None:
        if merged not in self.parts and self._follows(left, right, rank):
            self.parts[merged], self.born[merged] = (left, right), rank
        self.removed[left, right] = rank

    def _follows(self, state: int, token: int, time: int) -> bool:
        """Whether ``state`` has an arc labelled ``token`` once the merges before ``time`` are in."""
        while True:
            if self.removed.get((state, token), time) < time:
                return False
            made, entered = self.born.get(token, -1), self.born.get(state, -1)
            if made < 0 and entered < 0:
                return True
            if made >= entered:  # the arc came with the token's gadget, beside the arc of its left part
                left, right = self.parts[token]
                if left == right == state:  # of three equal tokens the first two merge
                    return False
                token, time = left, made
            else:  # the state is a copy of the one that its right part entered
                state, time = self.parts[state][1], entered

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one pre-split word.

        From each state the longest token goes first, and a shorter one where the automaton has no such arc. Exactly
        one cut is accepted up to each position, so a position from which no token leads on is never tried again.
        """
        data = word.encode("utf-8", "replace")
        whole = self.tokens.get(data, -1)
        if whole >= 0:
            return [whole]
        arcs, labels, size = self.arcs, self.labels, len(data)
        out, closed, start, token = [], set(), 0, self._longest(data, 0)
        while start < size:
            end = start + len(labels[token])
            if end not in closed:
                if not out:
                    allowed = True
                elif (allowed := arcs.get(arc := out[-1] << 32 | token)) is None:
                    if len(arcs) >= REMEMBERED:
                        arcs.clear()
                    arcs[arc] = allowed = self._follows(out[-1], token, len(self.vocab.merges))
                if allowed:
                    out.append(token)
                    start, token = end, self._longest(data, end)
                    continue
            if (shorter := self._shorter(token)) is not None:
                token = shorter
            else:
                closed.add(start)
                token = out.pop()
                start -= len(labels[token])
        return out

    def _longest(self, data: bytes, start: int) -> int:
        """The longest token that ``data`` has at ``start``; -1 at its end."""
        tokens, best = self.tokens, -1
        for end in range(start + 1, len(data) + 1):
            token = tokens.get(data[start:end])
            if token is None:
                break
            if token >= 0:
                best = token
        return best

    def _shorter(self, token: int) -> int | None:
        """The longest token that another begins with."""
        if token not in self.prefixes:
            label = self.labels[token]
            found = (self.tokens[label[:n]] for n in range(len(label) - 1, 0, -1))
            self.prefixes[token] = next((t for t in found if t >= 0), None)
        return self.prefixes[token]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as 32-bit integers."""
        out = []
        for k, piece in enumerate(self.vocab.pieces(text)):
            if k % 2:
                out.append(_packed([self.vocab.special[piece]]))
            else:
                out.extend(map(self.words.__getitem__, self.vocab.split(piece)))
        return b"".join(out)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"{len(ids)}i", *ids)


class _Words(dict):
    """Packed token ids of words, worked out when a word is first seen. Words that occur again outlast the others."""

    def __init__(self, machine: Automaton):
        self.machine = machine
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word) or _packed(self.machine.encode_word(word))
        self[word] = ids
        return ids


def automaton(spec: str) -> Automaton:
    """The automaton of a tokenizer file's text, which a Python process keeps for its next tasks."""
    return held(("automaton", spec), lambda: Automaton(vocabulary.load(spec)))


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ids (array of int) for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. ``tokenizer`` is the path of a
    tokenizers JSON file with a byte-level BPE model that keeps case and white space. Special tokens inside
    a text become their ids; none are added. A null or empty text has no ids. Repeated rows are each
    encoded; an empty table gives an empty result. No row leaves its partition.
    """
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary.read(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = automaton(spec.value)
        for batch in slices(batches):
            found = [machine.encode(text) for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
            flat = np.frombuffer(b"".join(found), np.int32)
            yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, ids and text for each row of ``encoded`` (doc_id, ids): the labels of the ids' arcs in order.

    Null ids give an empty text. Bytes that are no valid UTF-8, as when a character's tokens were cut
    apart, give the replacement character.
    """
    spec = encoded.sparkSession.sparkContext.broadcast(vocabulary.read(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = held(("labels", spec.value), lambda: arc_labels(vocabulary.load(spec.value)))
        for batch in slices(batches):
            texts = [b"".join(map(labels.__getitem__, ids or ())).decode("utf-8", "replace") for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
