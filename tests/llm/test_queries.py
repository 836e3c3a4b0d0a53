"""What the operations return for the tables of a folder: rules for held-out rows, thresholds and digests."""

from __future__ import annotations

import hashlib
import os
import zlib
from base64 import b64decode

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from evmart.llm import queries as Q
from evmart.llm.byte_bpe import PIECES
from evmart.llm.quality import FactorisationMachine
from evmart.llm.sharding import rendezvous_shard

TEXTS = ["A text of some words", None, "", "a text  of some words", "Another, longer text: naïve words follow each other here"] * 6


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """A folder with small made-up documents and labels."""
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    return root


def test_held_out_rows_and_thresholds(spark, folder):
    quality, likelihood = (f(spark, folder).toPandas().set_index("doc_id") for f in (Q.document_quality, Q.document_likelihood))
    for i in range(len(TEXTS)):
        drawn = zlib.crc32(str(i).encode())
        assert quality.loc[i, "held_out"] == (drawn % 5 == 0) and likelihood.loc[i, "held_out"] == (drawn % 7 == 2)
    assert (quality["predicted"] == (quality["score"] >= 0.3)).all() and quality["score"].between(0, 1).all()


def test_digests_are_those_of_plain_text_and_ids(spark, folder):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
    library = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    for row in Q.encode_corpus(spark, folder).collect():
        text = TEXTS[row["doc_id"]] or ""
        ids = library.encode_ordinary(text)
        expected = (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
        assert tuple(row)[1:] == expected
    groups = {row["doc_id"]: (row["fingerprint"], row["component_id"]) for row in Q.near_duplicate_documents(spark, folder).collect()}
    assert groups[1] == groups[2] == ("0" * 16, 1) and groups[3] == groups[0] and all(len(f) == 16 for f, _ in groups.values())
    packed = Q.pack_corpus(spark, folder).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert len(packed) == len(TEXTS) and all(row["n"] == row["all"] for row in packed)


def test_pairwise_terms_are_those_of_all_pairs():
    draw = np.random.default_rng(2)
    model = FactorisationMachine(0.3, draw.normal(size=(50, 5)))
    for size in (0, 1, 7):
        index, value = draw.permutation(50)[:size], draw.normal(size=size)
        rows = model.weights[index]
        plain = 0.3 + sum(rows[i, 0] * value[i] for i in range(size))
        plain += sum(rows[i, 1:] @ rows[j, 1:] * value[i] * value[j] for i in range(size) for j in range(i))
        assert model.margin(index, value)[0] == pytest.approx(plain)


def test_a_shard_wins_a_key_if_it_beats_every_other_one(spark):
    weights, none = [1.0, 2.0, 0.5, 1.0], 1e-300

    def duel(i: int, j: int) -> list[float]:
        return [w if k in (i, j) else none for k, w in enumerate(weights)]

    pairs = {f"p{i}{j}": rendezvous_shard(F.col("id"), duel(i, j)) for i in range(4) for j in range(i)}
    found = spark.range(500).withColumns({"all": rendezvous_shard(F.col("id"), weights), **pairs}).toPandas()
    for row in found.itertuples():
        assert all(getattr(row, f"p{max(row.all, k)}{min(row.all, k)}") == row.all for k in range(4) if k != row.all)
