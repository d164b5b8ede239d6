"""Token ids of whole texts, encoding each distinct word once per worker."""

from __future__ import annotations

import functools
import os
from array import array

import numpy as np

# Entries a worker remembers before it starts over: about 200 MB.
REMEMBERED_WORDS = 1_000_000


def word_tokenizer_file() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class TextEncoder:
    """Token ids as little-endian unsigned 32-bit integers.

    A tokenizer that drops white space gives a text the ids of its words, one
    after another, so a dictionary of words replaces most of the encoding.
    Other tokenizers encode each text as a whole.
    """

    def __init__(self, path: str):
        # Spark gives a task one core; must be set before the library's first use.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._ids: dict[bytes, bytes] = {}
        whole, *parts = self._encode(["A bc\n d'", "a", "bc", "d'"])
        self._by_word = whole == b"".join(parts)
        # Which ids close a word, where the vocabulary marks them.
        mark = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._word_end = None
        if mark:
            vocabulary = self._tokenizer.get_vocab()
            self._word_end = np.zeros(max(vocabulary.values()) + 1, bool)
            self._word_end[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words made of letters, encoded as one text of many words."""
        out = []
        for group in (words[k:k + 500] for k in range(0, len(words), 500)):
            ids = np.array(self._tokenizer.encode_batch_fast([" ".join(group)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self._word_end[ids]) + 1 if self._word_end is not None else ()
            if len(ends) == len(group):
                data, ends = ids.tobytes(), (ends * 4).tolist()
                out += [data[a:b] for a, b in zip([0, *ends], ends)]
            else:  # a letter became several parts, or ends aren't marked
                out += self._encode(group)
        return out

    def _learn(self, words: set[bytes]) -> None:
        """Add words; those ending in points or commas reuse the ids before these."""
        ids, composed = self._ids, []
        letters, others = {}, {}
        for w in words:
            text = w.decode(errors="replace")
            stem = text.rstrip(".,")
            if stem.isalpha():
                tail = text[len(stem):]
                if tail:
                    key, end = stem.encode(), tail.encode()
                    composed.append((w, key, end))
                    if end not in ids:
                        others[end] = tail
                else:
                    key = w
                if key not in ids:
                    letters[key] = stem
            else:
                others[w] = text
        ids.update(zip(letters, self._encode_words(list(letters.values()))))
        ids.update(zip(others, self._encode(list(others.values()))))
        for w, stem, tail in composed:
            ids[w] = ids[stem] + ids[tail]

    def __call__(self, text: bytes | None) -> bytes:
        if not text:
            return b""
        if not self._by_word:
            return self._encode([text.decode(errors="replace")])[0]
        words = text.lower().split()  # of bytes: A-Z and ASCII white space only
        found = list(map(self._ids.get, words))
        if None in found:
            if len(self._ids) > REMEMBERED_WORDS:
                self._ids.clear()
                self._learn(set(words))
            else:
                self._learn({w for w, ids in zip(words, found) if ids is None})
            found = map(self._ids.__getitem__, words)
        return b"".join(found)


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file."""
    return TextEncoder(path)
