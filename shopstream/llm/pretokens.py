"""Words that a byte-pair tokenizer merges within, split as its file says."""

from __future__ import annotations

import json
import os

import regex
from tokenizers import Tokenizer

WORD_END = "</w>"
CONTROLS = frozenset("\x1c\x1d\x1e\x1f")
# Below this character, letters and composed forms are the same in all Unicode versions.
LATIN_END = "\u0180"


def read_tokenizer(path: str | None = None) -> str:
    """Text of a tokenizer file; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return [chr(byte if byte in plain else 256 + others.index(byte)) for byte in range(256)]


class WordSplitter:
    """Splits text into special tokens and pieces, and pieces into words of byte symbols."""

    def __init__(self, loaded: dict) -> None:
        self.special = {token["content"]: token["id"] for token in loaded["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pattern = regex.compile(loaded["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        symbols = byte_symbols()
        self.latin = {code: "".join(symbols[byte] for byte in chr(code).encode()) for code in range(ord(LATIN_END))}
        # Which characters are letters depends on the Unicode version, so other text is split by the library's own rules.
        rules = loaded | {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": []}
        self.rules = Tokenizer.from_str(json.dumps(rules))

    def parts(self, text: str | None) -> list[str]:
        """The text cut at special tokens, which are parts of their own."""
        text = text or ""
        # Plain substring searches are far faster than the pattern, and few texts hold a special token.
        return self.marks.split(text) if any(mark in text for mark in self.special) else [text]

    @staticmethod
    def pieces(part: str) -> list[str]:
        """Runs of characters other than white space."""
        # Python also splits at four control characters that stay in words.
        return regex.findall(r"\S+", part) if any(mark in part for mark in CONTROLS) else part.split()

    def words(self, piece: str) -> list[str]:
        """Words of a piece, each as the symbols of its bytes."""
        low = piece.lower()
        if max(low) >= LATIN_END:
            return [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(piece))]
        if low.isascii() and low.isprintable():
            # Printable ASCII characters stand for themselves.
            return [low] if low.isalpha() else self.pattern.findall(low)
        return [low.translate(self.latin)] if low.isalpha() else [word.translate(self.latin) for word in self.pattern.findall(low)]
