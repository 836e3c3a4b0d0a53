"""Text operations on small rows that the tests make up, odd ones included, against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_equal_texts, drop_near_copies
from evmart.llm.byte_bpe import PIECES, decode_ids, encode_texts, rank_file, vocabulary
from evmart.llm.exact_dedup import exact_duplicates
from evmart.llm.language_model import Model, score_texts, tokens
from evmart.llm.packing import Layout, pack_documents
from evmart.llm.quality import fit, learn_quality
from evmart.llm.sharding import shard_records
from evmart.llm.simhash import fingerprint, fingerprint_components, shared_halves, simhash_groups
from evmart.llm.words import WordTable, lower_words, word_tokenizer
from evmart.session import stored

draw = random.Random(5)
LONG = " ".join(draw.choice(["Über", "the", "of.", "naïve,", "x1", "don't"]) for _ in range(9000))
TEXTS = [None, "", " \t\n", "a b c", "A  b\nc", "a b c ", "abc", LONG, LONG.replace(" ", "  "), LONG + "!", "the the the the", "x\x1cy\x85z", "字 ß"]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with null, empty, repeated and very long texts, and columns named like those the operations make."""
    rows = [(i, text, "row", 1, 2) for i, text in enumerate(TEXTS * 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, row int, ids int")


def same_row_count(frame, docs):
    return frame.count() == docs.count()


def test_every_token_lies_in_one_place(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = pack_documents(docs, capacity=256).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = [*tokenizer.encode(TEXTS[doc_id % len(TEXTS)] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == ids
        assert (own["start"] == own["length"].cumsum() - own["length"]).all()
    by_sequence = pieces.sort_values("offset").groupby("sequence_id")
    assert all((own["offset"] == own["length"].cumsum() - own["length"]).all() for _, own in by_sequence)
    used = by_sequence["length"].sum()
    assert all(n == 256 or n & (n - 1) == 0 for n in used)


def test_layouts_hold_any_histogram():
    for _ in range(200):
        histogram = {draw.randrange(16): draw.randint(1, 30) for _ in range(draw.randint(1, 10))}
        layout, taken = Layout(16, histogram), set()
        for length, count in histogram.items():
            for rank in range(count):
                for _, size, sequence, offset in layout.pieces(16 * draw.randrange(2) + length, rank):
                    cells = {(sequence, offset + i) for i in range(size)}
                    assert not cells & taken and offset + size <= 16
                    taken |= cells


def test_words_encode_like_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    parts = [*"aAbZ'st.,;!0 9éÉ»́\x1c\x85ΣİI\n\t字<>|", "<|endoftext|>", "'ll", "...", "$$,", "×", "é&"]
    for _ in range(2000):
        text = "".join(draw.choices(parts, k=draw.randrange(14)))
        ids = np.frombuffer(word_tokenizer(path).lookup([lower_words(text)])[0], "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_long_words_are_not_remembered():
    coded = WordTable(lambda words: [word[:3] for word in words], limit=100)
    assert coded.lookup([[b"ab", b"y" * 1000], [b"y" * 1000]]) == [b"abyyy", b"yyy"] and set(coded.known) == {b"ab"}


def test_shards_are_gapless_and_a_new_one_only_takes(spark, docs):
    many = docs.unionByName(spark.range(100, 4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text")), allowMissingColumns=True)
    found = shard_records(many, [1.0, 1.0, 2.0]).toPandas()
    assert len(found) == many.count()
    assert all(sorted(own["slot"]) == list(range(len(own))) for _, own in found.groupby("shard"))
    assert set(found["grown_shard"][found["grown_shard"] != found["shard"]]) == {3}
    assert 0.45 < (found["shard"] == 2).mean() < 0.55


def test_equal_texts_are_one_group(docs):
    found = exact_duplicates(docs, block_size=64).toPandas().set_index("doc_id")
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", TEXTS[i % len(TEXTS)] or "") for i in found.index}
    for i, text in plain.items():
        group = [j for j in plain if plain[j] == text]
        best = min(group, key=lambda j: (-len(TEXTS[j % len(TEXTS)] or ""), j))
        row = found.loc[i]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (best, len(group), i == best)
        assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("stage", [drop_equal_texts, drop_near_copies])
def test_one_row_of_each_group_of_copies_stays(spark, stage):
    text, other = "one and the same text in several rows", "something else that only two rows without an id hold"
    rows = [(1, text), (1, text), (2, text), (3, None), (3, None), (None, other), (None, other)]
    rows = [(*row, "own", 7) for row in rows]
    left = stage(spark, spark.createDataFrame(rows, "doc_id long, text string, row string, _row int"), "").collect()
    assert sorted((tuple(row) for row in left), key=str) == [(1, text, "own", 7), (3, None, "own", 7), (None, other, "own", 7)]


def test_byte_pairs_match_the_library_and_decode(docs):
    import tiktoken

    words, tokens = vocabulary(rank_file(None))
    ranks = {token: rank for rank, token in enumerate(tokens) if token}
    library = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    for row in decode_ids(encode_texts(docs)).collect():
        text = TEXTS[row["doc_id"] % len(TEXTS)] or ""
        assert row["ids"] == library.encode_ordinary(text) and bytes(row["decoded"]) == text.encode()


def test_keys_of_fingerprints_are_not_broadcast(spark):
    found = stored(spark.createDataFrame([(1, 1), (2, 2)], "fingerprint long, component long"))
    shared = shared_halves(found, 1)
    assert "Broadcast" not in shared._jdf.queryExecution().executedPlan().toString()
    assert {(r["fingerprint"], r["_largest"]) for r in shared.collect()} == {(1, 2), (2, 2)}


def test_fingerprints_link_within_three_bits(spark, docs):
    found = simhash_groups(docs).toPandas().set_index("doc_id")
    assert found["fingerprint"].to_dict() == {i: fingerprint(TEXTS[i % len(TEXTS)], 3) for i in found.index}
    base = [draw.getrandbits(64) for _ in range(30)]
    values = {b ^ sum(1 << bit for bit in draw.sample(range(64), draw.randrange(8))) for b in base for _ in range(8)}
    # Half a fingerprint that most share: a large group, and strangers three or four bits away from some of its members.
    values |= {i << 40 | 0x5A5A5A5A for i in range(256)} | {(i | extra) << 40 | 0x5A5A5A5A for i in (7, 99) for extra in (0x700, 0x7800, 0x380000)}
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    got = {r[0]: r[1] for r in fingerprint_components(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3).collect()}
    groups = {v: {v} for v in signed}
    for a in signed:
        for b in signed:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3 and groups[a] is not groups[b]:
                joined = groups[a] | groups[b]
                groups |= dict.fromkeys(joined, joined)
    assert {v: min(group) for v, group in groups.items()} == got


def test_quality_is_learnt(spark, docs):
    good = [" ".join(draw.choices("one two three four five six seven".split(), k=40)) for _ in range(150)]
    rows = [(i, text if i % 3 else text.upper().replace(" ", "!! "), int(i % 3 > 0)) for i, text in enumerate(good)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = learn_quality(frame.drop("quality"), frame.where("doc_id < 100"))
    assert all((model.score(text) >= 0.5) == quality for i, text, quality in rows if i >= 100)
    assert 0 <= model.score(None) <= 1 and fit([]).score("a") == pytest.approx(0.5, abs=0.2)
    assert same_row_count(docs.select(model.column(F.col("text"))), docs)


def test_texts_like_the_training_texts_are_likelier(spark, docs):
    found = score_texts(docs.withColumn("held_out", F.col("doc_id") >= len(TEXTS))).toPandas().set_index("doc_id").sort_index()
    assert len(found) == 2 * len(TEXTS) and (found["score"] <= 0).all()
    assert (found["n_known"] == found["n_tokens"]).all()
    assert found.loc[0, "n_tokens"] == 1 and found.loc[3, "train_tokens"] == found.loc[: len(TEXTS) - 1, "n_tokens"].sum()
    assert found.loc[7, "score"] > found.loc[7, "base_score"]


def test_rare_words_have_context_in_a_large_corpus(spark):
    """Scores equal those of a plain model that keeps every pair of words."""
    common = [" ".join(draw.choices("one two three four".split(), k=400)) for _ in range(100)]
    texts = [*common, "rare bird", "rare bird sings", None, "rare bird", "unseen bird", "rare one"]
    learnt = len(texts) - 3
    words = [tokens(text) for text in texts]
    single = Counter(word for own in words[:learnt] for word in own)
    pairs = Counter(pair for own in words[:learnt] for pair in zip([b" ", *own], own))
    total, once = sum(single.values()), sum(n == 1 for n in single.values())
    discount = (once + 1) / (len(single) + 2)

    def chance(before, word):
        alone = (single[word] - discount if single[word] else len(single) * discount / (len(single) + 1)) / total
        return (pairs[before, word] + Model.prior * alone) / (single[before] + Model.prior)

    frame = spark.createDataFrame([(i, text, i >= learnt) for i, text in enumerate(texts)], "doc_id long, text string, held_out boolean")
    found = {r["doc_id"]: r["score"] for r in score_texts(frame).collect()}
    assert total > 40_000
    assert found == pytest.approx({i: sum(math.log10(chance(*pair)) for pair in zip([b" ", *own], own)) for i, own in enumerate(words)})


def test_chances_after_a_state_sum_to_one():
    followers = {"a": Counter(a=3, b=1), "b": Counter(c=2, a=1), "c": Counter(a=1, b=1), "once": Counter()}
    words = Counter(a=5, b=2, c=2, once=1)
    model = Model(total=10, distinct=4, once=1)
    counts = np.array([*words.values(), *[0] * 5])  # and one more unseen word than seen ones
    assert model.start(counts).sum() == pytest.approx(1)
    for word, after in followers.items():
        pairs = np.array([*(after[other] for other in words), *[0] * 5])
        seen = sum(after.values())
        assert model.chances(np.full(9, seen), pairs, counts).sum() == pytest.approx(1), word


def test_gibberish_is_less_likely_than_text(spark):
    common = "the quick brown fox jumps over a lazy dog and then it sleeps".split()
    texts = [" ".join((common[draw.randrange(12) :] + common * 5)[:60]) for _ in range(60)]  # in one order
    made_up = [" ".join("".join(draw.choices("qxzjkv", k=9)) for _ in range(60)) for _ in range(5)]  # no words at all
    rows = [(i, text, i >= 50) for i, text in enumerate([*texts, *made_up])]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).toPandas().set_index("doc_id").sort_index()
    assert found.loc[60:, "score"].max() < found.loc[50:59, "score"].min()
    assert (found.loc[50:59, "score"] > found.loc[50:59, "base_score"]).all()


def test_empty_tables_give_no_rows(docs):
    none = docs.where("false")
    for operation in (pack_documents, exact_duplicates, simhash_groups, encode_texts, lambda d: shard_records(d, [1.0])):
        assert operation(none).isEmpty()
    assert score_texts(none.withColumn("held_out", F.lit(False))).isEmpty()
