"""Token ids of whole texts, made by encoding each distinct word once."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable
from functools import cache
from itertools import chain

#: Marks but apostrophes between a letter or digit (ASCII or Latin-1) and white space: a tokenizer's group of its own.
MARKS = rb"[!-&(-/:-@\[-`{-~]"
CLOSING = re.compile(
    MARKS + rb"(?:(?<=[a-z0-9].)|(?<=\xc3[\x80-\x96\x98-\xb6\xb8-\xbf].))" + MARKS + rb"*(?=[\x20\x09-\x0D]|$)"
)


#: Longer words are encoded anew each time: where texts have no blanks, a word can be a whole text.
LONGEST = 64


class WordTable:
    """Remembers what ``encode`` gives for each word that isn't long, up to ``limit`` words beyond those in hand."""

    def __init__(self, encode: Callable[[list], list[bytes]], limit: int = 400_000):
        self.encode, self.limit, self.known = encode, limit, {}

    def lookup(self, texts: list[list]) -> list[bytes]:
        """For each text, given as its words, the joined codes of the words."""
        words = set(chain.from_iterable(texts))
        missing = [w for w in words if w not in self.known]
        if len(self.known) + len(missing) > self.limit:
            self.known = {w: self.known[w] for w in words if w in self.known}
        self.known.update(zip(missing, self.encode(missing), strict=True))
        found = [b"".join(map(self.known.__getitem__, text)) for text in texts]
        for word in [w for w in missing if len(w) > LONGEST]:
            del self.known[word]
        return found


def lower_words(text: str | None) -> list[bytes]:
    """A text's words for a lower-casing tokenizer, with closing marks apart: far fewer distinct ones."""
    return CLOSING.sub(rb" \g<0>", (text or "").encode().lower()).split()


@cache
def word_tokenizer(path: str) -> WordTable:
    """A table over a tokenizer file that lower-cases, drops white space and keeps tokens within words.

    Texts may then be cut into ``lower_words`` and encoded word by word.
    Codes are unsigned 32-bit ids, little-endian.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, normalizers

    tokenizer, plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain.encode_special_tokens = True
    plain.normalizer = normalizers.Sequence([])  # ASCII words in lower case are normal as they are

    def encode(words: list[bytes]) -> list[bytes]:
        ids = {}
        for used, ascii_only in ((plain, True), (tokenizer, False)):
            own = [w for w in words if w.isascii() == ascii_only]
            ids.update(zip(own, used.encode_batch_fast([w.decode() for w in own], add_special_tokens=False), strict=True))
        return [struct.pack(f"<{len(found)}I", *found) for found in (ids[w].ids for w in words)]

    return WordTable(encode)
