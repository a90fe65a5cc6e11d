"""Token ids of whole texts from a byte-level BPE tokenizer file, with the ids of common words kept per worker."""

from __future__ import annotations

import contextlib
import functools
import os
import re
import threading
from collections.abc import Iterator

import numpy as np

KNOWN_WORDS = 1_000_000
#: Seconds for which a worker keeps an encoder, and the words it knows, after its last task.
REST = 5
#: A plain word, at most one mark and line feed, and the next line's first word: the tokenizer never joins these.
_PARTS = re.compile(r"([^\W_]+)([.,;:!?]?\n?)([^\W_]*)")


class WordEncoder:
    """Encodes text to the tokenizer's ids, as little-endian unsigned 32-bit numbers.

    Byte-level BPE never merges across the blank that starts a word, so a text without runs of blanks is the
    sum of its blank-separated words, and many words are the sum of a plain word and marks. What was met before is
    looked up; other texts go to the tokenizer whole. Strings of special tokens count as ordinary text.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        size = self.tokenizer.get_vocab_size()
        # In a byte-level vocabulary this letter stands for the blank that starts a word.
        self.starts = np.array([(self.tokenizer.id_to_token(i) or "").startswith("\u0120") for i in range(size)])
        self.known: dict[str, bytes] = {}
        self.bare: dict[str, bytes] = {"": b""}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        ids = list(map(self.known.get, words))
        if None in ids:
            new = [i for i, found in enumerate(ids) if found is None]
            if any(not words[i] or words[i][0].isspace() for i in new):
                return self.whole(text)
            for i, found in zip(new, self._learn([words[i] for i in new])):
                ids[i] = found
        return self.whole(first) + b"".join(ids)

    def _after_blanks(self, words: list[str]) -> list[bytes]:
        """Ids of each word with a blank before it: the tokenizer reads all at once, and blanks part its ids."""
        if not words:
            return []
        ids = np.array(self.tokenizer.encode(" " + " ".join(words), add_special_tokens=False).ids, "<u4")
        cuts, ids = [*(4 * np.flatnonzero(self.starts[ids])).tolist(), None], ids.tobytes()
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]

    def _learn(self, words: list[str]) -> list[bytes]:
        """Ids of words after a blank. ``known`` keeps them by word, ``bare`` those of parts without a blank."""
        known, bare = self.known, self.bare
        parts = [m.groups() if (m := _PARTS.fullmatch(word)) else (word, "", "") for word in words]
        heads = list({head for head, _, _ in parts if head not in known})
        tails = list({part for _, *rest in parts for part in rest if part not in bare})
        fresh = dict(zip(heads, self._after_blanks(heads)))
        coded = self.tokenizer.encode_batch(tails, add_special_tokens=False) if tails else []
        loose = {tail: np.array(c.ids, "<u4").tobytes() for tail, c in zip(tails, coded)}
        for kept, found, most in ((known, fresh, KNOWN_WORDS), (bare, loose, KNOWN_WORDS // 4)):
            if len(kept) < most:
                kept.update(found)
        out = [(fresh[head] if head in fresh else known[head])
               + b"".join([loose[part] if part in loose else bare[part] for part in rest if part])
               for head, *rest in parts]
        if len(known) < KNOWN_WORDS // 2:
            known.update(zip(words, out))
        return out


_resting: dict[str, tuple[threading.Timer, WordEncoder]] = {}


@contextlib.contextmanager
def borrowed_encoder(path: str) -> Iterator[WordEncoder]:
    """An encoder that knows the words of the worker's last tasks. It goes soon after them, to leave its memory to others."""
    timer, known = _resting.pop(path, (None, None))
    if timer:
        timer.cancel()
    known = known or WordEncoder(path)
    try:
        yield known
    finally:
        timer = threading.Timer(REST, _resting.pop, (path, None))
        timer.daemon = True
        _resting[path] = timer, known
        timer.start()


@functools.cache
def encoder(path: str) -> WordEncoder:
    """One encoder per worker process and file."""
    return WordEncoder(path)


def encode_escaping(text: str | None, controls: re.Pattern[str]) -> str:
    """Doubles the backslashes before a control string or the end of the text, and adds one before a control string."""
    return controls.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text or "")


def decode_escaping(text: str, controls: re.Pattern[str]) -> str:
    """Undoes ``encode_escaping``."""
    return controls.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)
