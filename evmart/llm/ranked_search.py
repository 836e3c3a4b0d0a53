"""Rank all documents for each of a set of queries, from lists sorted by impact.

Documents are read in blocks. In a block every query term has a list of the
documents that hold it, those where it counts most first. A query reads its
lists in step. What it has read of a document is the lower end of the
document's score; the upper end adds what the unread rest of each list could
still give. Reading goes on until every document that could be among the best
has one exact score (no random access: lists are only read in order).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evmart.llm.common import text_slices
from evmart.session import stored

#: ASCII letters in lower case, digits and all bytes of other characters; the rest separates terms.
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Entries that a query reads of each list before it looks at its bounds for the first time.
FIRST_READ = 256


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LETTERS).split()


@dataclass
class Statistics:
    """What scores depend on beside the document: totals over all documents with a term, and each term's weight."""

    documents: int
    terms: int
    weights: np.ndarray

    @staticmethod
    def weight(documents: int, holding: int) -> int:
        return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))

    def impacts(self, term: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What ``times`` occurrences of a term add to the score of a document of ``length`` terms."""
        damping = 25 + 75 * length * self.documents // self.terms
        return self.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * damping))


def best_of_lists(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents with one of the ``k`` highest sums over impact-sorted lists, ties included, and their sums.

    Each list is (documents, impacts). Sums below ``floor`` don't matter.
    """
    # Sums stay far below 2**53, so floating-point numbers hold them exactly.
    low, unread = np.zeros(documents), np.ones((len(lists), documents))
    depth, target = 0, FIRST_READ
    while True:
        rest = np.zeros(len(lists))  # the most that a document not yet met in a list can get from it
        for i, (found, impacts) in enumerate(lists):
            seen = found[depth:target]
            low[seen] += impacts[depth:target]
            unread[i, seen] = 0
            if target < len(found):
                rest[i] = impacts[target]
        high = low + rest @ unread
        cutoff = max(floor, 1, np.partition(low, -k)[-k] if documents >= k else 0)
        open_to = high >= cutoff
        if not rest.any() or (low[open_to] == high[open_to]).all():
            best = np.flatnonzero(low >= cutoff)
            return best, low[best].astype(np.int64)
        depth, target = target, target * 4


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, pass_bytes: int = 4_000_000, block_rows: int = 16_384) -> DataFrame:
    """The ``k`` best documents for every query, with exact integer scores.

    ``docs`` needs doc_id and text, ``queries`` item_id and text; other columns
    are not read. Null and empty texts hold no term: such documents are never
    found and such queries find nothing, nor does any query in an empty table.
    Repeated rows of ``docs`` are documents of their own; equal queries are one.
    Whole texts count, however long. Equal scores go by doc_id, null last.

    The documents are read once for every ``pass_bytes`` of query text.
    Returns item_id, rank (from 1), doc_id and score.
    """
    queries = queries.select("item_id", "text").where("text IS NOT NULL").distinct()
    passes = math.ceil((queries.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / pass_bytes)
    found = None
    for number in range(passes):
        chosen = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        ranked = _rank_for(docs, [(row["item_id"], row["text"]) for row in chosen.collect()], queries.schema["item_id"].dataType.simpleString(), k, block_rows)
        found = ranked if found is None else found.unionByName(ranked)
    return found


def _rank_for(docs: DataFrame, queries: list[tuple], item_kind: str, k: int, block_rows: int) -> DataFrame:
    """``rank_documents`` for queries whose terms fit into memory."""
    asked = [Counter(terms(text)) for _, text in queries]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*asked)))}
    wanted = [[(vocabulary[term], times) for term, times in own.items()] for own in asked]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For every document how many terms it has, which it shares with the queries, and how often."""
        for batch in text_slices(batches, "text"):
            lengths, held, times = [], [], []
            for text in batch.column("text").to_pylist():
                words = terms(text)
                own = Counter(filter(None.__ne__, map(vocabulary.get, words)))
                lengths.append(len(words))
                held.append(np.fromiter(own.keys(), np.int32, len(own)))
                times.append(np.fromiter(own.values(), np.int32, len(own)))
            ends = np.cumsum([0, *map(len, held)], dtype=np.int32)
            columns = [pa.ListArray.from_arrays(ends, np.concatenate(x)) for x in (held, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), *columns], ["doc_id", "length", "terms", "times"])

    postings = docs.select("doc_id", "text").mapInArrow(index, f"doc_id {kind}, length long, terms array<int>, times array<int>")
    postings = stored(postings.where("length > 0"))
    documents, total = postings.agg(F.count("*"), F.sum("length")).first()
    weights = np.full(len(vocabulary), Statistics.weight(documents, 0))
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[row["term"]] = Statistics.weight(documents, row["count"])
    statistics = Statistics(documents, total or 1, weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of all that a task reads, a block at a time."""
        best: list[list[tuple]] = [[] for _ in wanted]
        for block in blocks(batches, block_rows):
            ids, lengths = block.column("doc_id").combine_chunks(), block.column("length").to_numpy()
            order = np.empty(len(ids), np.int64)  # places in the order of doc_id
            order[pc.sort_indices(ids, null_placement="at_end")] = np.arange(len(ids))
            held = block.column("terms").combine_chunks()
            doc = np.repeat(np.arange(len(ids)), held.value_lengths())
            term = held.flatten().to_numpy()
            impact = statistics.impacts(term, block.column("times").combine_chunks().flatten().to_numpy().astype(np.int64), lengths[doc])
            by_impact = np.lexsort((-impact, term))
            doc, impact = doc[by_impact], impact[by_impact]
            borders = np.searchsorted(term[by_impact], np.arange(len(vocabulary) + 1))
            for i, own in enumerate(wanted):
                lists = [(doc[borders[t] : borders[t + 1]], impact[borders[t] : borders[t + 1]] * n) for t, n in own if statistics.weights[t]]
                floor = best[i][-1][0] if len(best[i]) == k else 0
                rows, scores = best_of_lists(lists, len(ids), k, floor)
                first = np.lexsort((order[rows], -scores))[:k]
                new = zip(scores[first].tolist(), ids.take(pa.array(rows[first])).to_pylist(), strict=True)
                best[i] = sorted([*best[i], *new], key=lambda pair: (-pair[0], pair[1] is None, pair[1]))[:k]
        rows = [(i, doc_id, score) for i, own in enumerate(best) for score, doc_id in own]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        kinds = [pa.int32(), doc_type, pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["query", "doc_id", "score"])

    from pyspark.sql.pandas.types import to_arrow_type

    doc_type = to_arrow_type(docs.schema["doc_id"].dataType)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    top = postings.mapInArrow(search, f"query int, doc_id {kind}, score long").withColumn("rank", rank).where(F.col("rank") <= k)
    items = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(queries)], f"query int, item_id {item_kind}")
    return top.join(items, "query").select("item_id", "rank", "doc_id", "score")


def blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Put Arrow batches together into tables of at least ``rows`` rows; the last may be shorter."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)
