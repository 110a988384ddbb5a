"""Subword tokenization of whole texts inside Arrow batches, with the work per distinct string done once.

Pre-tokenization never joins what white space separates, so a text's tokens are those of its parts, cut before each run
of white space.  Common parts repeat throughout a corpus; their tokens come from a bounded cache.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# White space as Unicode has it; Python's \s also has the four separators from 1C to 1F.
PARTS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
CACHED = 1 << 19
# A word of Latin letters and what may follow it: at most two pre-tokens, which need no normalizer.
PLAIN = re.compile(r"([ \n]?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, to be sent to the tasks; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def whole_tokens(definition: str) -> frozenset[str]:
    """The strings of the vocabulary that the tokenizer turns into just their own token."""
    tokenizer = Tokenizer.from_str(definition)
    ids = list(range(tokenizer.get_vocab_size()))
    texts = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    found = tokenizer.encode_batch(texts, add_special_tokens=False)
    return frozenset(t for i, t, e in zip(ids, texts, found, strict=True) if e.ids == [i] and len(PARTS.findall(t)) == 1)


def _byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(0x100 + others.index(b)) for b in range(256)]


class Subwords:
    """Encodes texts part by part with a byte-level tokenizer.

    Rare words make up most distinct parts, so plain ones go straight to the tokenizer's merges.
    """

    def __init__(self, definition: str, whole: frozenset[str] = frozenset()):
        tokenizer, self.whole = Tokenizer.from_str(definition), whole
        # With a normalizer, white space is dropped and case ignored; without, a single space belongs to its word.
        self.folds = folds = tokenizer.normalizer is not None
        model, letters = tokenizer.model, _byte_letters()
        packed = lambda ids: np.array(ids, "<u4").tobytes()
        library = lru_cache(1 << 12)(lambda part: packed(tokenizer.encode(part, add_special_tokens=False).ids))
        merged = lru_cache(CACHED // 2)(
            lambda word: packed([t.id for t in model.tokenize("".join([letters[b] for b in word.encode()]))]))

        def encode(part: str) -> bytes:
            plain = PLAIN.fullmatch(part)
            if not plain or plain[1] == "\n" and not folds:
                return packed(tokenizer.encode(part, add_special_tokens=False).ids)
            word = merged(plain[2].lower() if folds else plain[1] + plain[2])
            return word + library(plain[3]) if plain[3] else word

        self._ids = lru_cache(CACHED)(encode)
        self._count = lru_cache(CACHED)(lambda part: len(encode(part)) // 4)

    def count(self, text: str) -> int:
        """The number of tokens; parts known to be whole tokens count one each, only the others are merged."""
        parts = PARTS.findall(text)
        rest = [p for p in parts if p not in self.whole]
        return len(parts) - len(rest) + sum(map(self._count, rest))

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        # str.split is faster; it differs in the four separators alone.
        splits = self.folds and not any(c in text for c in "\x1c\x1d\x1e\x1f")
        return b"".join(map(self._ids, text.split() if splits else PARTS.findall(text)))
