"""Pack tokenised documents into training sequences of a fixed length.

Shortest-pack-first over the length histogram: lengths are placed longest
first, each into the packs that are least full. The work is on counts per
length, so its cost depends on the sequence length and not on the number of
documents. Documents then find their place by their rank among those of equal
length.

Packs that stay partly empty would have to be padded. The emptiest packs are
therefore taken apart, and their documents are cut to fill the gaps of all
others. What is left, less than one sequence, fills sequences whose lengths
are powers of two. Nothing is padded.
"""

from __future__ import annotations

import heapq
import os
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evmart.llm.common import number_within, text_slices
from evmart.llm.words import lower_words, word_tokenizer
from evmart.session import stored

PIECES = "doc_id {id}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Sequences that one document fills alone are numbered apart from the shared ones: this many per document.
WHOLE_PER_DOCUMENT = 1 << 20


def pack_lengths(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths that share a sequence, and how many sequences have each pattern."""
    open_packs: list[tuple[int, int, tuple[int, ...], int]] = []  # used, tie-break, pattern, count
    made = 0
    for length in sorted(histogram, reverse=True):
        left, grown = histogram[length], []
        while left and open_packs and open_packs[0][0] + length <= capacity:
            used, _, pattern, count = heapq.heappop(open_packs)
            taken = min(left, count)
            left, made = left - taken, made + 1
            grown.append((used + length, made, (*pattern, length), taken))
            if taken < count:
                made += 1
                heapq.heappush(open_packs, (used, made, pattern, count - taken))
            if not open_packs or open_packs[0][0] + length > capacity:
                for pack in grown:
                    heapq.heappush(open_packs, pack)
                grown = []
        if left:
            made += 1
            grown.append((length, made, (length,), left))
        for pack in grown:
            heapq.heappush(open_packs, pack)
    return [(pattern, count) for _, _, pattern, count in sorted(open_packs, reverse=True)]


@dataclass
class Layout:
    """Where the documents of each length go, by rank: whole into a pack, or cut into the gaps of packs.

    Its size follows the number of patterns, which the sequence length bounds.
    """

    capacity: int
    histogram: dict[int, int]
    #: By length, for runs of ranks: first rank, whether the run is cut, first sequence or place in the stream, offset.
    runs: dict[int, list[tuple[int, bool, int, int]]] = field(default_factory=dict)
    #: Runs of gaps: place in the stream, gap size, first sequence, offset in the sequence.
    gaps: list[tuple[int, int, int, int]] = field(default_factory=list)
    first_number: dict[int, int] = field(default_factory=dict)
    sequences: int = 0

    def __post_init__(self) -> None:
        number = 0
        for length in sorted(self.histogram):
            self.first_number[length] = number
            number += self.histogram[length]
        lengths = {n: c for n, c in self.histogram.items() if n}
        full, rest = divmod(sum(n * c for n, c in lengths.items()), self.capacity)
        ranks = dict.fromkeys(lengths, 0)
        stream = cut = 0
        for pattern, count in pack_lengths(lengths, self.capacity):  # fullest first
            whole = min(count, full - self.sequences)
            offset = 0
            for length in pattern if whole else ():
                self.runs.setdefault(length, []).append((ranks[length], False, self.sequences, offset))
                ranks[length] += whole
                offset += length
            if whole and offset < self.capacity:
                self.gaps.append((stream, self.capacity - offset, self.sequences, offset))
                stream += whole * (self.capacity - offset)
            self.sequences += whole
            for length in pattern if whole < count else ():
                self.runs.setdefault(length, []).append((ranks[length], True, cut, 0))
                ranks[length] += count - whole
                cut += (count - whole) * length
        while rest:
            size = 1 << (rest.bit_length() - 1)
            self.gaps.append((stream, size, self.sequences, 0))
            stream, rest, self.sequences = stream + size, rest - size, self.sequences + 1
        assert stream == cut, "the gaps must hold exactly what is cut"

    def pieces(self, tokens: int, rank: int) -> Iterator[tuple[int, int, int, int]]:
        """(start, length, sequence, offset) of each piece of a document.

        ``rank`` counts the documents with the same length beyond whole sequences.
        """
        whole, length = divmod(tokens, self.capacity)
        own = self.sequences + (self.first_number[length] + rank) * WHOLE_PER_DOCUMENT
        for i in range(whole):
            yield i * self.capacity, self.capacity, own + i, 0
        if not length:
            return
        start = whole * self.capacity
        runs = self.runs[length]
        first, is_cut, where, offset = runs[bisect_right(runs, rank, key=lambda r: r[0]) - 1]
        if not is_cut:
            yield start, length, where + rank - first, offset
            return
        place = where + (rank - first) * length
        while length:
            begins, size, sequence, offset = self.gaps[bisect_right(self.gaps, place, key=lambda g: g[0]) - 1]
            index, inside = divmod(place - begins, size)
            taken = min(length, size - inside)
            yield start, taken, sequence + index, offset + inside
            start, place, length = start + taken, place + taken, length - taken


def token_table(docs: DataFrame, tokenizer_path: str | None, end_id: int) -> DataFrame:
    """(row, doc_id, tokens, ids): every document's token ids and then ``end_id``, two bytes an id where they fit."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        for batch in text_slices(batches, "text"):
            texts = [lower_words(t) for t in batch.column("text").to_pylist()]
            ids = [np.frombuffer(x, "<u4") for x in words.lookup(texts)]
            ids = [np.append(x, np.uint32(end_id)) for x in ids]
            packed = [(x.astype("<u2") if x.max() < 1 << 16 else x).tobytes() for x in ids]
            columns = [batch.column("row"), batch.column("doc_id"), pa.array(map(len, ids), pa.int64()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "tokens", "ids"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(rows.mapInArrow(encode, f"row long, doc_id {kind}, tokens long, ids binary"))


def pack_documents(docs: DataFrame, capacity: int = 4096, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Lay all documents' tokens into sequences of ``capacity`` tokens, without padding.

    ``docs`` needs doc_id and text; other columns are not read. A null or
    empty text is a document of the end token alone. Repeated rows are
    documents of their own. ``tokenizer_path`` is a tokenizer file that
    lower-cases and keeps tokens within words, by default ``word_bpe_49k.json`` in TOKENIZER_DIR.

    Returns one row per piece: doc_id, start (the document's tokens before
    it), length, ids (unsigned 32-bit, little-endian), doc_tokens,
    sequence_id, and offset in the sequence. An empty table gives no rows.
    """
    tokens = token_table(docs, tokenizer_path, end_id)
    lengths = tokens.select("row", (F.col("tokens") % capacity).cast("int").alias("length"))
    # At most one row for each length below the capacity.
    layout = Layout(capacity, {n: c for n, c in lengths.groupBy("length").count().collect()})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "ids"):
            out: list[tuple] = []
            columns = (batch.column(name).to_pylist() for name in ("doc_id", "tokens", "ids", "rank"))
            for doc_id, count, packed, rank in zip(*columns, strict=True):
                ids = np.frombuffer(packed, f"<u{len(packed) // count}").astype("<u4")
                for start, length, sequence, offset in layout.pieces(count, rank):
                    out.append((doc_id, start, length, ids[start : start + length].tobytes(), count, sequence, offset))
            kinds = [batch.schema.field("doc_id").type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            values = zip(*out, strict=True) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names)

    ranked = number_within(lengths, "length", ["row"], "rank").select("row", "rank")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return tokens.join(ranked, "row").drop("row").mapInArrow(place, PIECES.format(id=kind))
