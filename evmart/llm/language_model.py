"""Score texts with a smoothed bigram model, as a weighted automaton with failure arcs.

The start state knows single words. Every word of the training texts has a
state of its own, with an arc for each word seen after it. A text is read from
left to right. Each word takes the arc of the present state; if there is none,
the failure arc leads back to the start state, whose arc is then taken. Either
way the word's own state comes next, and the weights' logarithms add up. After
any state, the chances of all seen words and of as many unseen ones sum to 1.

The automaton grows with the corpus and is never in one place. Documents are
dealt into blocks; each block gets the part of the automaton that its texts
can reach, and reads them with that. A block asks for its n-grams in a fixed
order and is told their totals in the same, both closely packed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evmart.llm.common import shuffle_partitions, text_slices

#: Ends every text and comes before its first word; no word holds a blank.
END = b" "
SCORES = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def tokens(text: str | None) -> list[bytes]:
    """Words without ASCII white space and upper case, and the end of the text."""
    return [*(text or "").encode().lower().split(), END]


def word_key(word: bytes) -> int:
    """64 bits that stand for a word; among a billion words, two share them with a chance of about 3 %."""
    return xxhash.xxh64_intdigest(word)


@dataclass
class Model:
    """What all blocks share: totals over the training texts, and the weights that follow from counts."""

    total: int  # tokens
    distinct: int
    once: int  # words that occur once
    prior: float = 500.0  # occurrences that a state's arcs are smoothed with

    def start(self, counts: np.ndarray) -> np.ndarray:
        """Chances of words in the start state.

        Every seen word gives up a part of one occurrence. Unseen words share
        that as if there were one more of them than seen ones.
        """
        discount = (self.once + 1) / (self.distinct + 2)
        unseen = max(self.distinct, 1) * discount / (self.distinct + 1)
        return np.where(counts > 0, counts - discount, unseen) / max(self.total, 1)

    def failure(self, state_counts: np.ndarray) -> np.ndarray:
        """Weight of a state's failure arc; the start state, which unseen words also have, needs none."""
        return self.prior / (state_counts + self.prior)

    def chances(self, state_counts: np.ndarray, pair_counts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Chances of words after the states that they are read in: by an arc where the pair was seen, else by failure."""
        failed = self.failure(state_counts) * self.start(counts)
        arc = pair_counts / (state_counts + self.prior) + failed
        return np.where(pair_counts > 0, arc, failed)


@dataclass
class Block:
    """The n-grams of a block's texts, and how often its training texts hold each."""

    lengths: np.ndarray  # tokens of each text
    word: np.ndarray  # index into ``keys`` for every token
    keys: np.ndarray
    counts: np.ndarray
    before: np.ndarray  # for every token, the word that comes before it
    pair: np.ndarray  # index into ``pair_keys`` for every token
    pair_keys: np.ndarray
    pair_counts: np.ndarray

    @staticmethod
    def of(group: pa.Table) -> Block:
        index: dict[bytes, int] = {}
        parts = []
        for text in group.column("text"):
            words = tokens(text.as_py())
            for word in words:
                if word not in index:
                    index[word] = len(index)
            parts.append(np.fromiter(map(index.__getitem__, words), np.int32, len(words)))
        keys = np.fromiter(map(word_key, index), np.uint64, len(index))
        lengths, word = np.array([len(p) for p in parts]), np.concatenate(parts)
        learnt = np.repeat(~group.column("held_out").to_numpy(), lengths)
        counts = np.bincount(word[learnt], minlength=len(keys))
        before = np.roll(word, 1)
        before[np.cumsum(lengths) - lengths] = index[END]
        codes, pair = np.unique(before.astype(np.int64) * len(keys) + word, return_inverse=True)
        first, second = keys[codes // len(keys)], keys[codes % len(keys)]
        pair_keys = (first * np.uint64(0x9E3779B97F4A7C15) ^ (second >> np.uint64(29))) + second * np.uint64(0xBF58476D1CE4E5B9)
        return Block(lengths, word, keys, counts, before, pair, pair_keys, np.bincount(pair[learnt], minlength=len(codes)))

    def order(self, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The keys of words and pairs by part, then by size; their places in the block; and where each part begins."""
        keys = np.concatenate([self.keys, self.pair_keys])
        part = keys % np.uint64(parts)
        order = np.lexsort((keys, part))
        return keys[order], order, np.flatnonzero(np.diff(part[order].astype(np.int64), prepend=-1))


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, all first bytes before all second ones and so on, compressed."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(pa.CompressedInputStream(pa.BufferReader(data), "zstd").read(), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).ravel()


def sum_up(group: pa.Table) -> pa.Table:
    """Add up what all blocks hold of each key in a part; each block gets the totals in the order of its keys."""
    asked = [np.cumsum(unpacked(steps).view(np.uint64)) for steps in group.column("steps").to_pylist()]
    keys, n = np.concatenate(asked), np.concatenate([unpacked(n) for n in group.column("n").to_pylist()])
    order = np.argsort(keys)
    starts = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
    total = np.empty_like(n)
    total[order] = np.repeat(np.add.reduceat(n[order], starts), np.diff(starts, append=len(n)))
    totals = [packed(own) for own in np.split(total, np.cumsum([len(own) for own in asked])[:-1])]
    return pa.table({"part": group.column("part"), "block": group.column("block"), "totals": pa.array(totals, pa.binary())})


def learn_words(docs: DataFrame) -> Model:
    """Count the words of all training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            keys = pa.array(np.fromiter(map(word_key, found), np.uint64, len(found)).view(np.int64))
            return pa.RecordBatch.from_arrays([keys, pa.array(found.values(), pa.int64())], ["key", "n"])

        for batch in text_slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                found.update(tokens(text))
            if len(found) > 500_000:
                yield flush()
                found.clear()
        yield flush()

    counts = docs.where("NOT held_out").select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    totals = counts.agg(F.sum("n").alias("total"), F.count("*").alias("distinct"), F.count_if(F.col("n") == 1).alias("once")).first()
    return Model(totals["total"] or 0, totals["distinct"], totals["once"])


def score_texts(docs: DataFrame, block_bytes: int = 16_000_000) -> DataFrame:
    """Learn a model from the texts of ``docs`` that aren't held out, and score all of them.

    ``docs`` needs doc_id, text and held_out (boolean); other columns are not
    read. A null text counts as empty: it has one token, its end. Repeated
    rows are texts of their own.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under single words with
    add-one smoothing) and score (under the model).
    """
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    model = learn_words(docs)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(shuffle_partitions(docs.sparkSession), math.ceil(size / block_bytes))
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int"))

    def request(group: pa.Table) -> pa.Table:
        block = Block.of(group)
        keys, order, starts = block.order(count)
        n = np.concatenate([block.counts, block.pair_counts])[order]
        own, ns = np.split(keys, starts[1:]), np.split(n, starts[1:])
        return pa.table({
            "part": pa.array((keys[starts] % np.uint64(count)).astype(np.int32)),
            "block": pa.array(np.full(len(starts), group.column("block")[0].as_py(), np.int32)),
            "steps": pa.array([packed(np.diff(x, prepend=np.uint64(0))) for x in own], pa.binary()),
            "n": pa.array([packed(x) for x in ns], pa.binary()),
        })

    asked = blocks.groupBy("block").applyInArrow(request, "part int, block int, steps binary, n binary")
    totals = asked.groupBy("part").applyInArrow(sum_up, "part int, block int, totals binary")

    def read(group: pa.Table, told: pa.Table) -> pa.Table:
        block = Block.of(group)
        _, order, _ = block.order(count)
        total = np.empty(len(order), np.int64)
        total[order] = np.concatenate([unpacked(own) for own in told.sort_by("part").column("totals").to_pylist()])
        counts, pair_counts = np.split(total, [len(block.keys)])
        chance = model.chances(counts[block.before], pair_counts[block.pair], counts[block.word])
        starts = np.cumsum(block.lengths) - block.lengths
        base = np.log10((counts + 1) / (model.total + model.distinct + 1))[block.word]

        def by_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, starts)

        return pa.table({
            "doc_id": group.column("doc_id"), "held_out": group.column("held_out"), "n_tokens": block.lengths.astype(np.int64),
            "n_known": by_text((counts > 0)[block.word].astype(np.int64)), "train_tokens": np.full(len(starts), model.total),
            "base_score": by_text(base), "score": by_text(np.log10(chance)),
        })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(read, f"doc_id {kind}, {SCORES}")
