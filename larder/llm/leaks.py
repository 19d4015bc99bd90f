"""Benchmark decontamination: find training documents that contain test items.

Test items form a BM25 inverted index, and every passage of every document is a query. Scores are shares of what the item
scores against itself. Postings are grouped in blocks of items with each term's greatest score there, and as in block-max
WAND a block is scored only if its maxima can reach the threshold; a bound over all items first rules out most passages.
Every item above the threshold is then verified: enough of its question's runs of words and of its answer's words must
occur in the passage.

Items of fewer than ``LEAST_WORDS`` words are left out: a text such as "Yes" stands in clean documents too. Word weights and
the mean length come from all items, however many indexes they are spread over, and the items in one index are of similar
length, as this decides how long the passages are. What counts as a leak therefore doesn't depend on the other items' number
or length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import words
from larder.llm.tables import read_corpus, saved, ship_package
from larder.llm.words import Words

THRESHOLD = 0.6
OVERLAP = 0.5
RUN = 5
LEAST_WORDS = 8
#: Passages are two strides long, and an item is sought with the least stride that is no shorter than it.
STRIDES = 4 ** np.arange(3, 16)
INDEX_ITEMS, INDEX_BYTES = 20_000, 16 << 20
BLOCK = 16
K1, B = 1.2, 0.75


class Index(NamedTuple):
    """Terms are sorted word hashes; a term's blocks, and a block's postings, lie one after another."""

    stride: int  #: passages are two strides long, so one holds any item whole
    terms: np.ndarray
    greatest: np.ndarray  #: of each term, over all items
    blocks_from: np.ndarray
    block: np.ndarray
    block_greatest: np.ndarray
    postings_from: np.ndarray
    item: np.ndarray
    score: np.ndarray
    item_id: pa.ChunkedArray
    question: list[tuple[int, np.ndarray]]  #: length and hashes of its runs of words
    answer_words: list[np.ndarray]


class Corpus(NamedTuple):
    """What the scores need to know of all items: their number, their mean length, and how many of them hold each word."""

    items: int
    mean: float
    terms: np.ndarray
    held: np.ndarray


def item_words(texts: pa.ChunkedArray) -> list[np.ndarray]:
    """The hashes of each item's words."""
    return [w.key[a:b] for chunk in texts.chunks for _, _, w in words.read(chunk, lower=True) for a, b in zip(w.first[:-1], w.first[1:])]


def build_index(items: pa.Table, corpus: Corpus, stride: int) -> Index:
    """Index a table of item_id and text; the last quarter of an item's words, at least one, counts as its answer."""
    split = item_words(items["text"])
    length = np.array([len(keys) for keys in split])
    terms, term = np.unique(np.concatenate(split), return_inverse=True)
    pair, count = np.unique(term * len(split) + np.repeat(np.arange(len(split)), length), return_counts=True)
    term, item = np.divmod(pair, len(split))
    held = corpus.held[np.searchsorted(corpus.terms, terms)]
    idf = np.log(1 + (corpus.items - held + 0.5) / (held + 0.5))
    score = idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * length[item] / corpus.mean))
    score /= np.bincount(item, score)[item]
    new = np.flatnonzero(np.append(True, np.diff(term * (len(split) // BLOCK + 1) + item // BLOCK) != 0))
    answers = [max(1, len(keys) // 4) for keys in split]
    return Index(
        stride, terms, np.maximum.reduceat(score, np.searchsorted(term, np.arange(len(terms)))),
        np.searchsorted(term[new], np.arange(len(terms) + 1)), item[new] // BLOCK, np.maximum.reduceat(score, new), np.append(new, len(term)),
        item, score, items["item_id"], [_question(keys[: len(keys) - a]) for keys, a in zip(split, answers)],
        [np.unique(keys[len(keys) - a :]) for keys, a in zip(split, answers)],
    )


def _runs(keys: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of ``n`` words."""
    h = np.zeros(max(0, len(keys) - n + 1), np.uint64)
    for j in range(n):
        h = words.mix(h + keys[j : len(h) + j])
    return h


def _question(keys: np.ndarray) -> tuple[int, np.ndarray]:
    n = min(RUN, len(keys))
    return n, np.unique(_runs(keys, n))


def _spread(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the ranges from begin to end, and the range of each."""
    size = end - begin
    of = np.repeat(np.arange(len(size)), size)
    return np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size) + begin[of], of


def _matches(w: Words, index: Index) -> Iterator[tuple[int, int, float, float, float]]:
    """Text, item, score, question overlap and answer overlap of the verified items of each passage."""
    place = np.minimum(np.searchsorted(index.terms, w.key), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[place] == w.key)
    if not len(known):
        return
    # Strides are numbered through all texts; a passage is a stride and the next one of the same text.
    strides = -(-w.counts // index.stride)
    first = np.append(0, np.cumsum(strides))
    text = w.text[known]
    stride = first[text] + (known - w.first[text]) // index.stride
    pair = np.unique(stride * len(index.terms) + place[known])
    stride, term = np.divmod(pair, len(index.terms))
    bound = np.append(np.bincount(stride, index.greatest[term], first[-1]), 0)
    last = np.zeros(first[-1] + 1, bool)
    last[first[1:][strides > 0] - 1] = True
    bound = bound[:-1] + np.where(last[:-1], 0, bound[1:])
    passage = np.flatnonzero(bound >= THRESHOLD)
    if not len(passage):
        return
    begin, end = np.searchsorted(stride, passage), np.searchsorted(stride, passage + 2 - last[passage])
    at, of = _spread(begin, end)
    pair = np.unique(of * len(index.terms) + term[at])
    of, held = np.divmod(pair, len(index.terms))

    blocks = int(index.block.max()) + 1
    entry, source = _spread(index.blocks_from[held], index.blocks_from[held + 1])
    cell = of[source] * blocks + index.block[entry]
    cells, back = np.unique(cell, return_inverse=True)
    able = np.bincount(back, index.block_greatest[entry]) >= THRESHOLD
    entry, back = entry[able[back]], back[able[back]]
    posting, source = _spread(index.postings_from[entry], index.postings_from[entry + 1])
    score = np.bincount(back[source] * BLOCK + index.item[posting] % BLOCK, index.score[posting], len(cells) * BLOCK)
    for hit in np.flatnonzero(score >= THRESHOLD):
        of, block = divmod(int(cells[hit // BLOCK]), blocks)
        item, here = block * BLOCK + int(hit % BLOCK), passage[of]
        text = int(np.searchsorted(first, here, "right")) - 1
        low = w.first[text] + (here - first[text]) * index.stride
        keys = w.key[low : min(low + 2 * index.stride, w.first[text + 1])]
        n, runs = index.question[item]
        asked, answered = np.isin(runs, _runs(keys, n)).mean(), np.isin(index.answer_words[item], keys).mean()
        yield text, item, float(score[hit]), float(asked), float(answered)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's words, once each."""
    for batch in batches:
        for _, _, w in words.read(batch.column(0), lower=True):
            pairs = np.unique(np.stack([w.text.astype(np.uint64), w.key]), axis=1)
            yield pa.RecordBatch.from_pydict({"term": pairs[1].view(np.int64)})


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [w.counts for _, _, w in words.read(batch.column(1), lower=True)]
        yield batch.append_column("words", pa.array(np.concatenate([np.zeros(0, np.int64), *counts])))


def _indexes(benchmark: DataFrame) -> Iterator[Index]:
    """Indexes of all items, each of similar lengths and of a bounded number and size."""
    ship_package(benchmark.sparkSession)
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text IS NOT NULL")
    items = items.mapInArrow(_lengths, "item_id bigint, text string, words bigint").where(F.col("words") >= LEAST_WORDS)
    longer = F.filter(F.lit(STRIDES.tolist()), lambda s: s >= F.col("words"))
    items = saved(items.withColumn("stride", F.array_min(longer)))
    held = items.select("text").mapInArrow(_terms, "term bigint").groupBy("term").agg(F.count("*").alias("held"))
    rows, mean = items.agg(F.count("*"), F.avg("words")).first()
    sizes = items.groupBy("stride").agg(F.count("*").alias("items"), F.sum(F.octet_length("text")).alias("bytes")).orderBy("stride").collect()
    for size in sizes:
        shards = max(-(-size.items // INDEX_ITEMS), -(-size.bytes // INDEX_BYTES))
        for shard in range(shards):
            part = items.where((F.col("stride") == size.stride) & (F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard)).orderBy("item_id", "text")
            terms = part.select("text").mapInArrow(_terms, "term bigint").distinct().join(held, "term").toArrow()
            table = part.toArrow()
            if table.num_rows:
                term = terms["term"].to_numpy().view(np.uint64)
                order = np.argsort(term)
                yield build_index(table, Corpus(rows, float(mean), term[order], terms["held"].to_numpy()[order]), size.stride)


def _verified(w: Words, index: Index) -> dict[tuple[int, int], tuple[float, float, float]]:
    """The best score of each text and item whose question and answer both overlap."""
    best: dict[tuple[int, int], tuple[float, float, float]] = {}
    for text, item, *scores in _matches(w, index):
        if min(scores[1:]) >= OVERLAP:
            best[text, item] = max(best.get((text, item), (0.0, 0.0, 0.0)), tuple(scores))
    return best


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, with the BM25 score and both overlaps.

    Every document meets every item: an index that would exceed its bounds is cut into shards, and the documents are
    read once for each. Null and empty texts contain nothing, items of fewer than 8 words aren't sought, and an item without
    an id is reported without one. Repeated documents and items are each reported. Other columns are ignored.
    """
    schema = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = rows.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark):

        def search(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for low, _, w in words.read(batch.column(1), lower=True):
                    best = _verified(w, index)
                    if best:
                        columns = [batch.column(0).take(pa.array([low + t for t, _ in best])), index.item_id.take(pa.array([i for _, i in best])).combine_chunks()]
                        columns += [pa.array(x) for x in zip(*best.values())]
                        yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in schema.split(", ")])

        found = found.union(rows.mapInArrow(search, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    for index in _indexes(benchmark):

        def clean(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                for low, _, w in words.read(batch["text"], lower=True):
                    keep[[low + t for t, _ in _verified(w, index)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_leaks(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))
