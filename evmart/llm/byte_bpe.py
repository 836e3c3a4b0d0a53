"""Encode texts with a byte-level BPE vocabulary, and decode them.

The merges are replayed over all distinct words of a slice of the corpus at
once: an index from each possible merge to the places where it applies gives
the next merge in rank order, and only the neighbours of merged symbols are
looked at again. A word that occurs a million times is encoded once per task.
"""

from __future__ import annotations

import heapq
import os
import re
from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from evmart.llm.common import text_slices
from evmart.llm.words import WordTable

#: How a text is cut into pieces before merging: contractions, then letters, digits or signs with a space before them.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode's white space. A piece never goes on from a visible character into white space, so texts are first cut there.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


class MergeReplay:
    """Encodes words by the ranks of a vocabulary: of a word's adjacent pairs, the one with the lowest rank merges first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.text = {rank: token for token, rank in ranks.items()}
        self.bytes = [ranks[bytes([i])] for i in range(256)]

    def merged(self, left: int, right: int) -> int:
        """The token that two adjacent tokens make together, or -1."""
        return self.ranks.get(self.text[left] + self.text[right], -1)

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word, unsigned 32-bit and little-endian."""
        found: list[bytes | None] = [None] * len(words)
        tokens: list[int] = []  # of all words one after another; -1 is between words, and where a token was merged away
        word_at: list[int] = []
        for i, word in enumerate(words):
            raw = word.encode()
            if (whole := self.ranks.get(raw)) is not None:
                found[i] = whole.to_bytes(4, "little")
            else:
                tokens += [self.bytes[b] for b in raw]
                tokens.append(-1)
                word_at += [i] * (len(raw) + 1)
        after = list(range(1, len(tokens) + 1))
        before = list(range(-1, len(tokens) - 1))
        merged = self.merged
        joint = [-1 if b < 0 or a < 0 else merged(a, b) for a, b in pairwise(tokens)]  # what a token and the next would make
        places: defaultdict[int, list[int]] = defaultdict(list)
        for at, rank in enumerate(joint):
            if rank >= 0:
                places[rank].append(at)
        joint += [-1, -1]  # the last is the neighbour before the first token
        queue = list(places)
        heapq.heapify(queue)
        while queue:
            rank = heapq.heappop(queue)
            waiting = -1  # a word in which this merge made a lower-ranked one possible: that one comes first
            for at in sorted(places.pop(rank, ())):
                if joint[at] != rank:
                    continue
                if word_at[at] == waiting:
                    if rank not in places:
                        heapq.heappush(queue, rank)
                    places[rank].append(at)
                    continue
                gone = after[at]
                tokens[at], tokens[gone], joint[gone] = rank, -1, -1
                after[at] = following = after[gone]
                before[following], left = at, before[at]
                new = joint[at] = -1 if (token := tokens[following]) < 0 else merged(rank, token)
                if new >= 0:
                    if new not in places:
                        heapq.heappush(queue, new)
                    places[new].append(at)
                    if new < rank:
                        waiting = word_at[at]
                if left >= 0 and (token := tokens[left]) >= 0:
                    new = joint[left] = merged(token, rank)
                    if new >= 0:
                        if new not in places:
                            heapq.heappush(queue, new)
                        places[new].append(left)
                        if new < rank:
                            waiting = word_at[at]
        left_over, owner = np.array(tokens, np.int64), np.array(word_at, np.int64)
        kept = left_over >= 0
        left_over, owner = left_over[kept].astype("<u4"), owner[kept]
        bounds = np.flatnonzero(np.diff(owner, prepend=-1, append=-1)) if len(owner) else []
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            found[owner[start]] = left_over[start:end].tobytes()
        return found


@cache
def vocabulary(path: str) -> tuple[WordTable, list[bytes]]:
    """A word table over a rank file (base64 token and rank on each line), and the bytes of each id."""
    with open(path, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    pieces, cut = WordTable(MergeReplay(ranks).encode), regex.compile(PIECES).findall
    return WordTable(lambda words: pieces.lookup([cut(word) for word in words])), tokens


def rank_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_texts(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text, in the order of the rows.

    ``docs`` needs doc_id and text; other columns are not read. Null and empty
    texts have no ids. ``ranks`` is the path of a rank file on every machine,
    by default ``byte_bpe_multi_50k.tiktoken`` in TOKENIZER_DIR. Special
    tokens' names in a text are text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(rank_file(ranks))[0]
        for batch in text_slices(batches, "text"):
            coded = words.lookup([WORDS.findall(t or "") for t in batch.column("text").to_pylist()])
            offsets = np.cumsum([0, *(len(x) // 4 for x in coded)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(coded), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for; ``encoded`` has doc_id and ids. Null ids give null."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = vocabulary(rank_file(ranks))[1].__getitem__
        for batch in batches:
            texts = (None if ids is None else b"".join(map(token, ids.values.to_numpy())) for ids in batch.column("ids"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, decoded binary")
