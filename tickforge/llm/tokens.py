"""Token ids of whole texts, encoding each distinct word once.

The word vocabulary drops white space before it encodes, so a text's ids are
the ids of its words one after the other.  Corpora repeat their words: a
worker keeps the ids of the words it has met and hands only new ones to the
tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Words whose ids a worker keeps, about 200 bytes each.
KEPT_WORDS = 500_000
# Marks at the end of a word, which the tokenizer looks at apart from the word.
MARKS = b".,;:!?#$%*&"
# Case matters in texts that hold either: the first byte of accents that NFC joins to some small letters but not to
# their capitals, and the beginning of special tokens.
ACCENT, SPECIAL = b"\xcc", b"<|"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _is_plain(word: bytes) -> bool:
    """Whether a word is of letters alone, in lower case too: one capital turns into a letter and an accent."""
    return word.isalpha() or word.decode().lower().isalpha()


def _letters(word: bytes) -> bytes:
    """The letters before a word's closing marks; the whole word if it holds anything else."""
    letters = word.rstrip(MARKS)
    return letters if _is_plain(letters) else word


class WordTokenizer:
    """Encodes texts to little-endian 32-bit ids with a tokenizer file that splits at white space and ignores case."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        """Free the words met so far; called when a task ends, since its worker lives on."""
        self.known: dict[bytes, bytes] = {b"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text, without special tokens."""
        data = [text.encode() for text in texts]
        # Splitting bytes cuts at ASCII white space alone, which every text may be cut at.
        words = [(d if ACCENT in d or SPECIAL in d else d.lower()).split() for d in data]
        self._learn(set().union(*words))
        known = self.known
        return [b"".join([known[w] for w in ws]) for ws in words]

    def _learn(self, words: set[bytes]) -> None:
        if len(self.known) > KEPT_WORDS:
            self.forget()
        known = self.known
        bare = {word: _letters(word) for word in words if word not in known}
        parts = {word[len(letters) :] for word, letters in bare.items()}.union(bare.values())
        parts = [part for part in parts if part not in known]
        plain = [part for part in parts if _is_plain(part)]
        for i in range(0, len(plain), 256):
            self._learn_plain(plain[i : i + 256])
        self._learn_each([part for part in parts if part not in known])
        known.update({word: known[letters] + known[word[len(letters) :]] for word, letters in bare.items()})

    def _learn_plain(self, words: list[bytes]) -> None:
        """Encode many words of letters in one text and cut its ids at the tokens that end a word."""
        (ids,) = self._ids([b" ".join(words)])
        ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        if len(ends) == len(words):  # otherwise the tokenizer takes some letter for a mark
            packed = ids.tobytes()
            self.known.update({w: packed[a:b] for w, a, b in zip(words, [0, *ends], ends, strict=False)})

    def _learn_each(self, words: list[bytes]) -> None:
        self.known.update({word: ids.tobytes() for word, ids in zip(words, self._ids(words), strict=True)})

    def _ids(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        for i in range(0, len(texts), 4096):
            for code in self.tokenizer.encode_batch_fast([t.decode() for t in texts[i : i + 4096]], add_special_tokens=False):
                yield np.array(code.ids, "<u4")


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per file and worker."""
    return WordTokenizer(path)


def in_blocks(texts: list[str | None], size: int = 1 << 18):
    """Runs of texts of about ``size`` characters, so that a block's words fit in memory; null is empty."""
    block, held = [], 0
    for text in texts:
        block.append(text or "")
        held += len(block[-1])
        if held > size:
            yield block
            block, held = [], 0
    if block:
        yield block
