"""Group spelling variants: words that differ from a far more frequent one by a single letter.

Words are arranged in a trie by how often they hold each of successive groups
of letters. Words one edit apart agree in these counts but for at most one
group with one letter more and one with one letter less. A search goes down
the trie depth first with a budget of one surplus and one deficit, and compares
letters only where a branch has few words left.

The top of the trie says which task a word belongs to. A word is also sent to
the few other branches that its budget can reach.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evmart.llm.common import text_slices
from evmart.session import stored

#: One byte for each character: ASCII letters in lower case, letters from À to ÿ, and a blank for all else.
LETTERS = bytes(b if b >= 0xC0 or chr(b).isascii() and chr(b).isalpha() else 32 for b in range(256)).lower()
#: Groups of letters, in the order in which the trie counts them. All others are the last group.
GROUPS = ["e", "n", "t", "i", "a", "o", "r", "s", "h", "l", "d", "u", "c", "gb", "mpv"]
GROUP_OF = np.full(256, len(GROUPS), np.int64)
for _number, _letters in enumerate(GROUPS):
    GROUP_OF[list(_letters.encode())] = _number
#: Counts above this one are taken as this one.
MOST = 255
#: Most comparisons of letters that a branch of the trie is left with.
LEAF = 512
#: Letters that are compared in arrays; longer words are compared one by one.
WIDTH = 40


def words_of(text: str | None) -> list[bytes]:
    """Runs of Latin letters, ASCII ones in lower case, in Latin-1."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """(word, n) of all words in ``docs`` that are long and frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            words = pa.array([word.decode("latin-1") for word in found], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in text_slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                found.update(word for word in words_of(text) if len(word) >= least_letters)
            if len(found) > 300_000:
                yield flush()
                found.clear()
        yield flush()

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least_count)


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How many letters of each group every word has."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    row = np.repeat(np.arange(len(words)), lengths)
    group = GROUP_OF[np.frombuffer(b"".join(words), np.uint8)]
    size = len(GROUPS) + 1
    return np.minimum(np.bincount(row * size + group, minlength=len(words) * size).reshape(-1, size), MOST)


def reachable(counts: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The branches that words may visit: which word, its branch, and whether that is its own.

    Of two words one edit apart, the one that lacks a letter of an earlier
    group visits the other. A visit therefore spends the surplus first.
    """
    place = (MOST + 1) ** np.arange(levels)[::-1]
    own = counts[:, :levels] @ place
    moves = [0, *place, *(place[i] - place[j] for i in range(levels) for j in range(i + 1, levels))]
    possible = [np.ones(len(counts), bool), *(counts[:, i] < MOST for i in range(levels))]
    possible += [(counts[:, i] < MOST) & (counts[:, j] > 0) for i in range(levels) for j in range(i + 1, levels)]
    word = [np.flatnonzero(can) for can in possible]
    branch = [own[rows] + move for rows, move in zip(word, moves, strict=True)]
    is_own = np.arange(sum(map(len, word))) < len(counts)
    return np.concatenate(word), np.concatenate(branch), is_own


def one_edit_apart(left: bytes, right: bytes) -> bool:
    """Whether one letter inserted, deleted or replaced makes one word the other."""
    short, long = sorted((left, right), key=len)
    if len(long) - len(short) > 1 or short == long:
        return False
    same = next((i for i, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    return short[same + (len(short) == len(long)) :] == long[same + 1 :]


class Words:
    """Words of a branch as arrays: their letter counts and their first letters."""

    def __init__(self, words: list[bytes]):
        self.words, self.counts = words, letter_counts(words)
        self.length = np.fromiter(map(len, words), np.int64, len(words))
        self.letters = np.array(words, dtype=f"S{WIDTH + 1}").view(np.uint8).reshape(-1, WIDTH + 1)


def verified(queries: Words, query: np.ndarray, trie: Words, word: np.ndarray) -> np.ndarray:
    """Which of the pairs are one edit apart."""
    a, b = queries.length[query], trie.length[word]
    near = np.abs(a - b) <= 1
    long = near & (np.maximum(a, b) > WIDTH)
    near[long] = [one_edit_apart(queries.words[q], trie.words[w]) for q, w in zip(query[long], word[long], strict=True)]
    check = np.flatnonzero(near & ~long)
    a, b, x, y = a[check], b[check], queries.letters[query[check]], trie.letters[word[check]]
    differ = x != y
    replaced = (a == b) & (differ.sum(1) == 1)
    swap = a > b
    x[swap], y[swap] = y[swap], x[swap]
    same = np.argmax(differ, axis=1)  # letters up to the first difference
    shifted = (x[:, :-1] != y[:, 1:]) & (np.arange(WIDTH) >= same[:, None])
    near[check] = replaced | (a != b) & ~shifted.any(1)
    return near


def near_words(trie: Words, queries: Words) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a word of the trie that are one edit apart."""
    order = np.lexsort(trie.counts.T[::-1])
    counts = trie.counts[order]
    found = [(np.empty(0, np.int64),) * 2]
    waiting, waiting_size = [], 0

    def compare() -> None:
        query, word = (np.concatenate(x) for x in zip(*waiting, strict=True))
        near = verified(queries, query, trie, word)
        found.append((query[near], word[near]))

    # A branch is a range of words that agree in their first ``level`` counts, with the queries that can still
    # reach it and what these have spent: 0 nothing, 1 the surplus, 2 the deficit too.
    stack = [(0, 0, len(order), np.arange(len(queries.words)), np.zeros(len(queries.words), np.int8))]
    while stack:
        level, start, end, query, spent = stack.pop()
        if not len(query):
            continue
        if level == counts.shape[1] or len(query) * (end - start) <= LEAF:
            waiting.append((np.repeat(query, end - start), np.tile(order[start:end], len(query))))
            waiting_size += len(query) * (end - start)
            if waiting_size > 200_000:
                compare()
                waiting, waiting_size = [], 0
            continue
        here = counts[start:end, level]
        borders = np.flatnonzero(np.diff(here, prepend=-1, append=-1))
        own = queries.counts[query, level]
        for i, j in zip(borders[:-1], borders[1:], strict=True):
            surplus = here[i] - own
            stays = (surplus == 0) | (surplus == 1) & (spent == 0) | (surplus == -1) & (spent == 1)
            stack.append((level + 1, start + i, start + j, query[stays], spent[stays] + np.abs(surplus[stays]).astype(np.int8)))
    if waiting:
        compare()
    query, word = (np.concatenate(x) for x in zip(*found, strict=True))
    return query, word


def near_pairs(words: DataFrame, branch_words: int = 4000, tile_words: int = 4000) -> DataFrame:
    """(word, n, near, near_n) of all pairs of ``words`` one edit apart, each pair once."""
    levels = min(7, max(1, round(math.log(max(words.count() / branch_words, 1), 3.5))))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = [word.encode("latin-1") for word in batch.column("word").to_pylist()]
            if letters:
                word, branch, own = reachable(letter_counts(letters), levels)
                columns = [batch.column("word").take(pa.array(word)), batch.column("n").take(pa.array(word)), pa.array(branch), pa.array(own)]
                yield pa.RecordBatch.from_arrays(columns, ["word", "n", "branch", "own"])

    def search(group: pa.Table) -> pa.Table:
        columns = {name: group.column(name).combine_chunks() for name in ("word", "n", "own")}
        letters = [word.encode("latin-1") for word in columns["word"].to_pylist()]
        own = np.flatnonzero(columns["own"].to_numpy(zero_copy_only=False))
        query, word = near_words(Words([letters[i] for i in own]), Words(letters))
        word = own[word]
        # Where few words are left their counts aren't looked at, so some pairs meet from both sides.
        more = letter_counts(letters)
        more = more[word] - more[query]
        first = more[np.arange(len(more)), np.argmax(more != 0, axis=1)]
        before = np.array([letters[q] < letters[w] for q, w in zip(query, word, strict=True)], bool)
        once = (first > 0) | (first == 0) & before
        query, word = (pa.array(x[once]) for x in (query, word))
        found = [columns["word"].take(query), columns["n"].take(query), columns["word"].take(word), columns["n"].take(word)]
        return pa.table(found, ["word", "n", "near", "near_n"])

    visits = words.mapInArrow(visit, "word string, n long, branch long, own boolean")
    visits = stored(visits)
    # A branch with many words is searched in several parts; visitors go to each. The number of parts is a stored table,
    # whose size Spark knows, so that words are dealt by branch and part in one step.
    tiles = stored(visits.where("own").groupBy("branch").agg(F.ceil(F.count("*") / tile_words).cast("int").alias("tiles")))
    own_tile = F.array(F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int"))
    own = visits.where("own").join(tiles, "branch").withColumn("tile", F.explode(own_tile))
    every = F.sequence(F.lit(0), F.col("tiles") - 1)
    others = F.when(F.col("own"), F.array_except(every, own_tile)).otherwise(every)
    visitors = visits.join(tiles, "branch").withColumn("tile", F.explode(others)).withColumn("own", F.lit(False))
    return own.unionByName(visitors).groupBy("branch", "tile").applyInArrow(search, "word string, n long, near string, near_n long")


def spelling_variants(docs: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Name for each word the one it is a variant of, and the root that such steps lead to.

    ``docs`` needs text; other columns are not read. Words are runs of ASCII
    letters (in lower case) and of characters from À to ÿ, with at least
    ``least_letters`` letters and ``least_count`` occurrences in all texts.
    Two are near if one edit of a letter turns one into the other. A word's
    form is its most frequent near word (ties: the first in code-point order)
    if that occurs at least ``times`` as often. Null, empty and wordless texts
    add nothing; repeated rows count each time; an empty table gives no rows.

    Returns word, form, root (the word itself without a form), n, n_near and form_n.
    """
    words = stored(word_counts(docs, least_letters, least_count))
    pairs = stored(near_pairs(words))
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    near = stored(best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n")))
    found = stored(words.join(near, "word", "left").withColumn("varies", F.coalesce(F.col("near_n") >= times * F.col("n"), F.lit(False))))
    forms = found.where("varies").select("word", F.col("near").alias("root"))
    roots = stored(forms)
    while True:  # each round doubles the steps taken; a step multiplies n, so there are few
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = longer.drop("moved")
        if longer.where("moved").isEmpty():
            break
    form = F.when(F.col("varies"), F.col("near")).alias("form")
    form_n = F.when(F.col("varies"), F.col("near_n")).alias("form_n")
    return found.join(roots, "word", "left").select("word", form, F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form_n)
