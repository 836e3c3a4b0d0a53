"""Ranked search, source mixing and spelling variants on rows that the tests make up, against plain versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from evmart.llm.mixing import mix_sources, permuted
from evmart.llm.ranked_search import best_of_lists, rank_documents
from evmart.llm.spelling import one_edit_apart, spelling_variants

draw = random.Random(7)
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


def ranked_plainly(docs, queries, k):
    held = [(doc_id, Counter(TERM.findall(lower(text or "")))) for doc_id, text in docs]
    held = [(doc_id, own) for doc_id, own in held if own]
    count, total = len(held), sum(sum(own.values()) for _, own in held)
    found = set()
    for item_id, text in queries:
        scores = []
        for doc_id, own in held:
            damping, score = 25 + 75 * sum(own.values()) * count // total, 0
            for term in TERM.findall(lower(text or "")):
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * sum(term in o for _, o in held) + 1)))
                score += weight * (10**9 * own[term] // (1000 * own[term] + 8 * damping))
            if score:
                scores.append((-score, doc_id is None, doc_id))
        found |= {(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_search_ranks_as_by_scoring_every_document(spark):
    words = ["Über", "the", "of", "naïve", "x1", "don't", "字", "a_b", "rare", "Zoë"]
    texts = [" ".join(draw.choices(words[: draw.randint(1, 10)], k=draw.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "...", "the " * 30_000, *["the same rare text"] * 40]
    docs = [(i if i != 7 else None, text) for i, text in enumerate(texts)]
    queries = [(1, "the rare of of"), (2, "X1 naïve zoë"), (3, None), (4, "absent"), (5, "same text the rare"), (5, "same text the rare"), (None, "字 a b")]
    frame = spark.createDataFrame([(*row, 1, 2) for row in docs], "doc_id long, text string, score int, length int").repartition(3)
    asked = spark.createDataFrame([(*row, 3) for row in queries], "item_id long, text string, rank int")
    expected = ranked_plainly(docs, set(queries), 10)
    assert {tuple(row) for row in rank_documents(frame, asked, block_rows=64).collect()} == expected
    assert {tuple(row) for row in rank_documents(frame, asked, pass_bytes=20).collect()} == expected
    assert rank_documents(frame.where("false"), asked).isEmpty() and rank_documents(frame, asked.where("false")).isEmpty()


def test_lists_are_read_until_the_best_sums_are_exact():
    numbers = np.random.default_rng(1)
    for _ in range(200):
        size, lists, total = int(numbers.integers(1, 3000)), [], np.zeros(3000, np.int64)
        for _ in range(numbers.integers(1, 6)):
            found = numbers.permutation(size)[: numbers.integers(0, size + 1)]
            impacts = np.sort(numbers.integers(1, 50, len(found)))[::-1]
            lists.append((found, impacts))
            total[found] += impacts
        best, sums = best_of_lists(lists, size, 10, 0)
        cutoff = max(1, np.sort(total[:size])[-10] if size >= 10 else 0)
        assert best.tolist() == np.flatnonzero(total[:size] >= cutoff).tolist() and (sums == total[best]).all()


def test_sources_come_near_their_targets(spark):
    sizes = {"a": 9000, "b": 400, "B": 3000, "é": 2500, None: 2000}
    rows = [(i, " ".join(["w"] * n) + "\x1c \n", source, 5) for i, (source, n) in enumerate((s, n) for s, total in sizes.items() for n in [total // 10] * 10)]
    rows += [(900, None, "a", 5), (901, " \t", "only blank", 5), (902, "x y", "a", 5), (902, "x y", "a", 5), (None, "x", None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")
    mix = mix_sources(docs, [3, 1, 2], block_words=16, shard_blocks=50)
    found = mix.taken().toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 2 * found["size"]).all()
    words = defaultdict(int)
    for _, text, source, _ in rows:
        words[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    weights = dict(zip(sorted(words, key=lambda s: (s is None, s)), [3, 1, 2, 3, 1, 2], strict=True))
    targets, full = {}, set()
    while True:  # share what is left among the sources that can still give
        left = 1.5 * sum(words.values()) - sum(2 * words[s] for s in full)
        targets = {s: 2 * words[s] if s in full else left * weights[s] / sum(w for t, w in weights.items() if t not in full) for s in words}
        above = {s for s in words if targets[s] > 2 * words[s]}
        if not above:
            break
        full |= above
    by_source = found.groupby("source_size").agg({"target": "first", "taken": "sum"})
    assert by_source["target"].to_dict() == pytest.approx({words[s]: t for s, t in targets.items()})
    assert ((by_source["taken"] - by_source["target"]).abs() <= 32).all()
    assert len(mix.pieces.select("shard").distinct().collect()) > 10
    again = mix_sources(docs.repartition(5), [3, 1, 2], block_words=16, shard_blocks=50)
    key = ["doc_id", "size", "source_size", "target", "taken"]
    assert sorted(map(str, again.taken().select(key).collect())) == sorted(map(str, mix.taken().select(key).collect()))
    assert mix_sources(docs.where("false"), [1]).taken().isEmpty()


def test_permutations_name_every_index_once(spark):
    sizes = [1, 2, 3, 5, 16, 17, 1000]
    rows = spark.createDataFrame([(n,) for n in sizes], "n long").withColumn("i", F.explode(F.expr("sequence(0L, n - 1)")))
    found = rows.select("n", permuted(F.col("i"), F.col("n"), F.lit(3)).alias("to")).toPandas()
    assert all(sorted(found["to"][found["n"] == n]) == list(range(n)) for n in sizes)


def test_words_are_variants_of_far_more_frequent_ones(spark):
    letters = "etaoinszé÷"
    words = {"".join(draw.choices(letters, k=draw.randint(7, 9))) for _ in range(60)}
    for word in list(words) * 6:
        at = draw.randrange(len(word))
        words.add(word[:at] + draw.choice(["", *letters]) + word[at + draw.randrange(2) :])
    words |= {"z" * 60, "z" * 61, "z" * 59 + "y", "o" * 300, "o" * 301, "short"}
    counts = {word: int(10 ** draw.uniform(0, 2.6)) for word in words}
    counts |= {"steptwotwo": 3, "steptwotw": 40, "steptwotwe": 500}  # a variant of a variant
    texts = [None, "", "...", *(f"1{word.replace('z', 'Z')}." * n for word, n in counts.items()), "Éétaoin" * 3]
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, n int")
    kept = {word: n for word, n in counts.items() if n >= 2 and len(word) >= 7}
    near = {word: [other for other in kept if one_edit_apart(word, other)] for word in kept}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-kept[other], other), default=None)
        form[word] = best if best and kept[best] >= 10 * kept[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(w, form[w], root(w), n, len(near[w]), kept.get(form[w])) for w, n in kept.items()}
    assert sum(f is not None for f in form.values()) > 20 and any(form[f] for f in form.values() if f)
    assert {tuple(row) for row in spelling_variants(docs).collect()} == expected
    assert spelling_variants(docs.where("false")).isEmpty()


def test_one_edit_apart():
    def plainly(a, b):
        edits = {a[:i] + c + a[j:] for i in range(len(a) + 1) for j in (i, i + 1) for c in ("", *"abc")}
        return a != b and b in edits

    texts = ["".join(draw.choices("abc", k=draw.randrange(6))) for _ in range(150)]
    assert all(one_edit_apart(a, b) == plainly(a, b) for a in texts for b in texts)
