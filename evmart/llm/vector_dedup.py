"""Link near-duplicate vectors through an inverted file with product quantisation.

Each vector is listed under its nearest coarse centroid, with a code for the
rest of it: the nearest codeword in each subspace. A query visits the lists
that a link could reach, looks up its distance to every code there in a small
table, and compares in full only what may be near enough.

A link that crosses the border between two lists has one end within half its
length of the border. It is enough that this end visits the other's list: the
link is then counted for both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evmart.operators.graph import connected_components
from evmart.session import stored

#: Most rows of a list, and most queries, that one comparison takes.
TILE = 1024
#: Pairs of vectors that are compared in full at a time.
PAIRS = 50_000


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres * centres).sum(1) - 2 * points @ centres.T, axis=1)


def k_means(points: np.ndarray, count: int, draw: np.random.Generator, rounds: int = 12) -> np.ndarray:
    centres = points[draw.choice(len(points), min(count, len(points)), replace=False)].copy()
    for _ in range(rounds):
        member = nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, member, points)
        sizes = np.bincount(member, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


@dataclass
class Index:
    """Coarse centroids and the codewords of each subspace, fitted on a bounded sample of unit vectors."""

    centres: np.ndarray
    words: list[np.ndarray]
    reach: float  # the greatest distance of two linked unit vectors

    @staticmethod
    def fit(sample: np.ndarray, lists: int, threshold: float, subspaces: int = 8) -> Index:
        draw = np.random.default_rng(11)
        centres = k_means(sample, lists, draw)
        rest = sample - centres[nearest(sample, centres)]
        words = [k_means(part, 64, draw) for part in np.array_split(rest, min(subspaces, sample.shape[1]), axis=1)]
        return Index(centres, words, float(np.sqrt(2 - 2 * threshold)) + 1e-9)

    def code(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals, and how far each code's point is from what it stands for."""
        parts = np.array_split(rest, len(self.words), axis=1)
        codes = np.stack([nearest(part, words) for part, words in zip(parts, self.words, strict=True)], axis=1)
        lost = sum(((part - words[c]) ** 2).sum(1) for part, words, c in zip(parts, self.words, codes.T, strict=True))
        return codes, np.sqrt(lost)

    def visits(self, points: np.ndarray, own: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether each point visits a list: its own, or one whose border is near enough.

        Half the greatest length of a link misses none. With many dimensions
        two standard deviations of a link of random direction are less; a link
        is missed if its ends are both farther from the border, that is if it
        crosses it four standard deviations more directly than the mean.
        """
        a, b = self.centres[own], self.centres[other]
        return ((points - (a + b) / 2) * (a - b)).sum(1) <= self.near * np.sqrt(((a - b) ** 2).sum(1))

    @property
    def near(self) -> float:
        return self.reach * min(0.5, 2 / np.sqrt(self.centres.shape[1]))

    def probes(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The list of each point, and pairs of a point and a list that it visits."""
        norms = (self.centres * self.centres).sum(1)
        squares = norms - 2 * points @ self.centres.T
        own = np.argmin(squares, axis=1)
        # Products of matrices leave out most lists; only close cases are worked out in full.
        apart = np.sqrt(np.maximum(norms + norms[own][:, None] - 2 * self.centres[own] @ self.centres.T, 0))
        border = squares - squares[np.arange(len(points)), own][:, None]
        point, other = np.nonzero(border <= 2 * apart * self.near + 1e-6)
        visited = self.visits(points[point], own[point], other)
        return own, point[visited], other[visited]

    def candidates(self, queries: np.ndarray, centre: int, codes: np.ndarray, lost: np.ndarray) -> np.ndarray:
        """Which of a list's vectors may link with which queries; by the triangle inequality none that does is missed."""
        rest = np.array_split(queries - self.centres[centre], len(self.words), axis=1)
        squares = np.zeros((len(queries), len(codes)), np.float32)
        for part, words, code in zip(rest, self.words, codes.T, strict=True):
            table = (part * part).sum(1)[:, None] - 2 * part @ words.T + (words * words).sum(1)
            squares += table.astype(np.float32)[:, code]
        return squares <= ((self.reach + lost) ** 2 + 1e-4).astype(np.float32)


def stars(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes the least node that it is connected with."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def fit_indexes(distinct: DataFrame, threshold: float, sample_rows: int, list_rows: int) -> dict[int, Index]:
    """An index for each length of vectors, fitted on at most ``sample_rows`` of them, chosen by a hash."""
    rank = F.row_number().over(Window.partitionBy("size").orderBy(F.xxhash64("embedding"), "embedding"))
    sampled = distinct.withColumn("rank", rank).where(F.col("rank") <= sample_rows).select("size", "embedding").toPandas()
    counts = {row["size"]: row["count"] for row in distinct.groupBy("size").count().collect()}
    indexes = {}
    for size, chosen in sampled.groupby("size")["embedding"]:
        sample = np.stack(chosen)
        sample /= np.linalg.norm(sample, axis=1)[:, None]
        lists = min(-(-counts[size] // list_rows), max(1, len(sample) // 8))
        indexes[int(size)] = Index.fit(sample, lists, threshold)
    return indexes


def vector_links(vectors: DataFrame, threshold: float = 0.95, sample_rows: int = 20_000, list_rows: int = 500) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``, and group what is linked through any chain.

    ``vectors`` needs vec_id and embedding; other columns are not read. Vectors
    link with others of their length. Each length has an index of its own,
    fitted on at most ``sample_rows`` vectors, with a list for every
    ``list_rows`` rows and for at least eight sampled ones; raise the sample
    with the data. Equal vectors are compared once and counted as often as
    they occur; rows that share a vec_id are still rows of their own. Vectors that are null,
    empty, zero, or hold null or non-finite components link with nothing. An
    empty table gives no rows.

    Returns a row for every row: vec_id, n_links and component_id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    valid = vectors.where(usable).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    distinct = valid.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    distinct = stored(distinct.select("*", F.size("embedding").alias("size"), F.monotonically_increasing_id().alias("node")))
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    indexes = fit_indexes(distinct, threshold, sample_rows, list_rows)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """List every vector, and send it to the other lists that it visits."""
        for batch in batches:
            for start in range(0, len(batch), 512):
                for size, rows in batch.iloc[start : start + 512].groupby("size"):
                    points = np.stack(rows["embedding"])
                    points /= np.linalg.norm(points, axis=1)[:, None]
                    own, point, other = indexes[size].probes(points)
                    row = np.concatenate([np.arange(len(rows)), point])
                    listed = np.arange(len(row)) < len(rows)
                    yield rows.iloc[row][["size", "node", "copies"]].assign(own=own[row], list=np.concatenate([own, other]), listed=listed, point=list(points[row]))

    placed = stored(distinct.mapInPandas(assign, "size int, node long, copies long, own int, list int, listed boolean, point array<double>"))
    key = ["size", "list"]
    tiles = placed.groupBy(*key).agg(*[F.ceil(F.count_if(F.col("listed") == side) / TILE).cast("int").alias(name) for name, side in (("rows", True), ("queries", False))])

    def tile(count: str) -> Column:
        return F.array(F.pmod(F.xxhash64("node"), F.col(count)).cast("int"))

    def every(count: str) -> Column:
        return F.sequence(F.lit(0), F.col(count) - 1)

    dealt = placed.join(tiles.where("queries > 0"), key)
    dealt = dealt.withColumn("row_tile", F.explode(F.when(F.col("listed"), tile("rows")).otherwise(every("rows"))))
    dealt = dealt.withColumn("query_tile", F.explode(F.when(F.col("listed"), every("queries")).otherwise(tile("queries"))))

    def compare(group: pa.Table) -> pa.Table:
        """Links between a part of a list and its visitors: how many each end has here, and the least node it is linked with."""
        frame = group.drop_columns("point").to_pandas()
        index, centre = indexes[int(frame["size"].iloc[0])], int(frame["list"].iloc[0])
        points = group.column("point").combine_chunks().flatten().to_numpy().reshape(len(frame), -1)
        listed = frame["listed"].to_numpy()
        rows, queries = np.flatnonzero(listed), np.flatnonzero(~listed)
        codes, lost = index.code(points[rows] - index.centres[centre])
        query, row = np.nonzero(index.candidates(points[queries], centre, codes, lost))
        query, row = queries[query], rows[row]
        own, copies = frame["own"].to_numpy(), frame["copies"].to_numpy()
        nodes, place = np.unique(frame["node"], return_inverse=True)
        links = [(query[:0], row[:0])]
        for start in range(0, len(query), PAIRS):
            q, r = query[start : start + PAIRS], row[start : start + PAIRS]
            near = (np.einsum("ij,ij->i", points[q], points[r]) >= threshold) & (place[q] != place[r])
            q, r = q[near], r[near]
            # Where each end visits the other's list, only the lower one's visit counts.
            once = (place[q] < place[r]) | ~index.visits(points[r], own[r], own[q])
            links.append((q[once], r[once]))
        query, row = (np.concatenate(x) for x in zip(*links, strict=True))
        found = np.zeros(len(nodes), np.int64)
        np.add.at(found, place[query], copies[row])
        np.add.at(found, place[row], copies[query])
        least = nodes[stars(place[query], place[row], len(nodes))]
        return pa.table({"node": nodes[found > 0], "found": found[found > 0], "least": least[found > 0]})

    compared = stored(dealt.groupBy(*key, "row_tile", "query_tile").applyInArrow(compare, "node long, found long, least long"))
    components = connected_components(compared, "node", "least")
    counts = compared.groupBy("node").agg(F.sum("found").alias("found"))
    groups = distinct.join(counts, "node", "left").join(components, "node", "left")
    groups = stored(groups.select("embedding", "first", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = stored(groups.join(smallest, "component").select("embedding", "n_links", "component_id"))
    return valid.join(labels, "embedding").select("vec_id", "n_links", "component_id").unionByName(alone)
