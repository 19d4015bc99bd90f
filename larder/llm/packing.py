"""Packing of documents into training sequences, related documents together.

Documents are dealt to shards of bounded size by the rarest word that they share with another document, so that related
ones meet however large the table is. Each shard has its own BM25 inverted index. A seed document fills its sequences; the room left in its last one goes to the unused documents that the index returns for
the seed, best first. The one that no longer fits is cut there, and what is left of it is the next seed. The ids left at
a shard's end become sequences whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import words
from larder.llm.tables import read_corpus, saved, ship_package
from larder.llm.tokens import Encoder, spread

LENGTH = 1024
SHARD_BYTES = 4 << 20
QUERY_TERMS = 12
CELLS = 1 << 20  #: of the table that tells rare words from common ones
NO_WORD = np.iinfo(np.int64).max
VOCABULARY = "byte_bpe_50k.tiktoken"
END = 0
K1, B = 1.2, 0.75

SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint")


def _word_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts have a word of each cell."""
    total = np.zeros(CELLS, np.int64)
    for batch in batches:
        for _, _, w in words.read(batch.column(0)):
            cell = np.unique(w.text * CELLS + _cells(w.key)) % CELLS
            total += np.bincount(cell, minlength=CELLS)
    cell = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"cell": cell.astype(np.int32), "n": total[cell]})


def _cells(key: np.ndarray) -> np.ndarray:
    return (words.mix(key) % np.uint64(CELLS)).astype(np.int64)


def rarest_shared(w: words.Words, texts_with: np.ndarray) -> np.ndarray:
    """For each text, a number for its rarest word that other texts have as well; rarer words have smaller numbers."""
    held = texts_with[_cells(w.key)]
    rank = np.where(held > 1, held << 32 | (w.key >> np.uint64(33)).astype(np.int64), NO_WORD)
    topic = np.full(len(w.counts), NO_WORD)
    some = np.flatnonzero(w.counts)
    if len(some):
        topic[some] = np.minimum.reduceat(rank, w.first[some])
    return topic


def by_topic(docs: DataFrame) -> DataFrame:
    """Documents ordered by their rarest shared word. Only doc_id and text are kept."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    counts = docs.select("text").mapInArrow(_word_cells, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    texts_with = np.zeros(CELLS, np.int64)
    texts_with[counts["cell"].to_numpy()] = counts["n"].to_numpy()
    sent = docs.sparkSession.sparkContext.broadcast(texts_with)

    def topics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [rarest_shared(w, sent.value) for _, _, w in words.read(batch.column(1))]
            yield batch.append_column("topic", pa.array(np.concatenate([np.zeros(0, np.int64), *found])))

    # Written first: the range shuffle reads its input twice.
    order = ["topic", "doc_id", "size"]
    rows = saved(docs.mapInArrow(topics, "doc_id bigint, text string, topic bigint")).withColumn("size", F.octet_length("text"))
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")


class Neighbours:
    """A BM25 inverted index over the documents of a shard."""

    def __init__(self, w: words.Words):
        n = len(w.counts)
        _, term = np.unique(w.key, return_inverse=True)
        pair, count = np.unique(w.text * (len(w.key) + 1) + term, return_counts=True)
        doc, term = np.divmod(pair, len(w.key) + 1)
        held = np.bincount(term)
        shared = held[term] > 1  # a term of one document finds no other
        doc, term, count = doc[shared], term[shared], count[shared]
        idf = np.log(1 + (n - held + 0.5) / (held + 0.5))
        score = idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * w.counts[doc] / max(1e-9, w.counts.mean())))
        # Each document asks for its rarest terms.
        order = np.lexsort((term, held[term], doc))
        place = np.arange(len(order)) - np.searchsorted(doc, doc[order])
        asked = order[place < QUERY_TERMS]
        self.asked, self.asked_from = term[asked], np.searchsorted(doc[asked], np.arange(n + 1))
        order = np.argsort(term, kind="stable")
        self.doc, self.score = doc[order], score[order]
        self.begin = np.searchsorted(term[order], np.arange(len(held) + 1))

    def of(self, doc: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share terms with ``doc``, best first."""
        terms = self.asked[self.asked_from[doc] : self.asked_from[doc + 1]]
        spots = [slice(self.begin[t], self.begin[t + 1]) for t in terms]
        if not spots:
            return np.zeros(0, np.int64)
        found, back = np.unique(np.concatenate([self.doc[s] for s in spots]), return_inverse=True)
        total = np.bincount(back, np.concatenate([self.score[s] for s in spots]))
        free = unused[found]
        return found[free][np.argsort(-total[free], kind="stable")]


def chain(tokens: np.ndarray, index: Neighbours) -> np.ndarray:
    """The order in which documents of these lengths follow each other in the sequences."""
    unused, order, filled, seed = np.ones(len(tokens), bool), [], 0, -1
    for start in range(len(tokens)):
        if not unused[start]:
            continue
        seed = start
        while seed >= 0:
            if unused[seed]:
                unused[seed] = False
                order.append(seed)
                filled += tokens[seed]
            room, last, seed = -filled % LENGTH, seed, -1
            for doc in index.of(last, unused) if room else ():
                unused[doc] = False
                order.append(doc)
                filled += tokens[doc]
                room -= tokens[doc]
                if room <= 0:
                    seed = int(doc) if room else -1  # what is left of it begins the next sequence
                    break
    return np.array(order, np.int64)


def _pack(doc_id: pa.Array, w: words.Words, encoder: Encoder, sequence: int) -> tuple[pa.RecordBatch, int]:
    ids, at = encoder.encode(w.data, w.bounds, w)
    size = np.diff(at) + 1
    order = chain(size, Neighbours(w))
    total = int(size.sum())
    ends = np.arange(LENGTH, total + 1, LENGTH)
    for k in range(LENGTH.bit_length() - 2, -1, -1):
        if total % LENGTH >> k & 1:
            ends = np.append(ends, (ends[-1] if len(ends) else 0) + 2**k)
    doc_start = np.cumsum(size[order]) - size[order]
    cut = np.union1d(np.append(doc_start, total), np.append(0, ends))
    begin, length = cut[:-1], np.diff(cut)
    place = np.searchsorted(doc_start, begin, "right") - 1
    doc, start = order[place], begin - doc_start[place]
    into = np.searchsorted(ends, begin, "right")
    stream = np.zeros(total, "<u4")
    stream[spread(doc_start, size[order] - 1)] = ids[spread(at[order], size[order] - 1)]
    sums = [zlib.crc32(stream[a:b]) for a, b in zip(cut[:-1], cut[1:])]
    columns = [start, length, np.array(sums, np.int64), size[doc], sequence + into, begin - np.append(0, ends)[into]]
    batch = pa.RecordBatch.from_arrays(
        [doc_id.take(pa.array(doc)), *(pa.array(x.astype(np.int64)) for x in columns)], names=[x.split()[0] for x in SCHEMA.split(", ")]
    )
    return batch, sequence + len(ends)


def pack_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Cut all documents into the pieces of sequences of at most 1024 ids.

    A document is the ids of its text by the vocabulary ``ranks`` and then id 0; a null or empty text is that id alone.
    Each row is a piece: its document, the document's ids before it, its length and checksum, the document's ids in all,
    and its sequence and offset there. Sequences shorter than 1024 have a power of two as length. Repeated rows and null
    ids are documents of their own; other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = Encoder.of(ranks), TaskContext.get().partitionId() << 32
        for batch in batches:
            for low, high, data, bounds in words.slices(batch.column(1), SHARD_BYTES):
                packed, sequence = _pack(batch.column(0)[low:high], words.find(data, bounds), encoder, sequence)
                yield packed

    ship_package(docs.sparkSession)
    return by_topic(docs).mapInArrow(pack, SCHEMA)


def vocabulary(folder: str | None = None) -> bytes:
    """The rank file of the vocabulary, read from ``folder`` or the one that TOKENIZER_DIR names, and sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences, a row for each piece."""
    return pack_documents(read_corpus(spark, root, "documents"), vocabulary())
