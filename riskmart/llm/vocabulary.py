"""What a byte-level BPE tokenizer file says, as the operators need it inside tasks."""

from __future__ import annotations

import functools
import json
import unicodedata
from dataclasses import dataclass
from pathlib import Path

import regex

#: How byte-level BPE splits text when its tokenizer file names no pattern.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@functools.cache
def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else the next from U+0100 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """Ids of the tokens, ranked merges, special tokens, and how text is normalised and split."""

    ids: dict[str, int]
    merges: dict[tuple[str, str], int]
    special: dict[str, int]
    word_end: str
    pattern: regex.Pattern
    special_pattern: regex.Pattern | None
    compose: bool
    lower: bool

    def pieces(self, text: str) -> list[str]:
        """``text`` cut at special tokens, which are the odd items."""
        return self.special_pattern.split(text) if self.special_pattern else [text]

    def split(self, piece: str) -> list[str]:
        """The words of a text without special tokens, normalised."""
        if self.compose:
            piece = unicodedata.normalize("NFC", piece)
        if self.lower:
            # the final sigma is a matter of context, which tokenizers leave out
            piece = piece.replace("Σ", "σ").lower()
        return self.pattern.findall(piece)

    def symbols(self, word: str) -> list[str]:
        """The symbols that merging starts from: one per byte, the last with the word's end."""
        table = byte_symbols()
        out = [table[b] for b in word.encode("utf-8", "replace")]
        out[-1] += self.word_end
        return out


def load(text: str) -> Vocabulary:
    """The vocabulary in the text of a tokenizers JSON file of a byte-level BPE model."""
    spec = json.loads(text)
    steps = (spec["normalizer"] or {}).get("normalizers", [])
    splits = [s["pattern"]["Regex"] for s in spec["pre_tokenizer"].get("pretokenizers", []) if s["type"] == "Split"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    merges = (tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"])
    return Vocabulary(
        ids=spec["model"]["vocab"],
        merges={pair: rank for rank, pair in enumerate(merges)},
        special=special,
        word_end=spec["model"]["end_of_word_suffix"] or "",
        pattern=regex.compile(splits[0] if splits else BYTE_LEVEL),
        special_pattern=regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None,
        compose=any(s["type"] == "NFC" for s in steps),
        lower=any(s["type"] == "Lowercase" for s in steps),
    )


def read(path: str) -> str:
    """The text of a tokenizer file on the driver; operators send it to their tasks, a few MB at most."""
    return Path(path).read_text(encoding="utf-8")
