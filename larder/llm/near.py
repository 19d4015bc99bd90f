"""Near-duplicate documents by ProbMinHash.

A document is its runs of five words, weighted by 1 + ln(count). Every run sends out a Poisson process of arrivals, whose
rate is its weight; each arrival falls into one of a signature's registers, and a register keeps the run that arrives
first. Later arrivals than the last register's first can't matter, so a long document ends most processes at once. Two
registers agree with the probability Jaccard similarity of the documents.

Bands of registers propose pairs, and pairs are verified on all their runs of words. Exact copies count as one document
until the end. Within a band's bucket, documents are first compared with two pivots. Where that leaves a bucket's documents
in several classes, they are compared by the rarest of their runs: similar documents must share one of those. Here too they
meet a pivot first, and only documents that are still in different classes then are paired. Where their rarest common run
stands among the runs of both tells how many they can have in common at most. That rules out nearly all pairs of variants
that each changed a text too much in places of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import words
from larder.llm.graph import components
from larder.llm.tables import read_corpus, saved, ship_package
from larder.llm.words import Words

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4
REGISTERS = BANDS * ROWS
CELLS = 1 << 21  #: of the table that tells common runs from rare ones

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
_COUNT_BITS = _U(8)


def shingles(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each text's distinct runs of five words; a shorter text is one run."""
    at, key = w.windows(SHINGLE)
    text = w.text[at]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(w.counts == n)
        if len(short):
            at, whole = w.windows(n)
            of = w.text[at]
            chosen = np.isin(of, short)
            text, key = np.append(text, of[chosen]), np.append(key, words.mix(whole[chosen] + _U(n)))
    own = key ^ words.mix(text.astype(_U))
    order = np.argsort(own)
    own = own[order]
    new = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.zeros(0, int)
    return text[order[new]], key[order[new]], np.diff(np.append(new, len(own)))


def signatures(text: np.ndarray, key: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """ProbMinHash signatures, one row of registers for each text; 0 for a text without runs."""
    signature = np.zeros(texts * REGISTERS, _U)
    total = np.bincount(text, weight, texts)
    limit = REGISTERS * (np.log(REGISTERS) + 4) / np.maximum(total, 1e-9)
    open_texts = total > 0
    while open_texts.any():
        first = np.full(texts * REGISTERS, np.inf)
        chosen = open_texts[text]
        t, k, w = text[chosen], key[chosen], weight[chosen]
        time, seed = np.zeros(len(t)), k
        while len(t):
            seed = words.mix(seed + _STEP)
            time = time - np.log(((seed >> _U(11)).astype(np.float64) + 1) / 2**53) / w
            early = time <= limit[t]
            t, k, w, time, seed = t[early], k[early], w[early], time[early], seed[early]
            register = t * REGISTERS + (words.mix(seed ^ _STEP) % _U(REGISTERS)).astype(np.int64)
            np.minimum.at(first, register, time)
            wins = first[register] == time
            signature[register[wins]] = k[wins]
        open_texts &= np.isinf(first.reshape(texts, REGISTERS)).any(1)
        limit *= 3
    return signature.reshape(texts, REGISTERS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature."""
    rows = signature.reshape(len(signature), BANDS, ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=_U), rows.shape[:2]).copy()
    for r in range(ROWS):
        key = words.mix(key * _STEP + rows[..., r])
    return key.view(np.int64)


def _fingerprints(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of each text's whole sequence of words."""
    place = (np.arange(len(w.key)) - w.first[w.text] + 1).astype(_U)
    sums = (np.append(_U(0), np.cumsum(words.mix(w.key + place * _U(odd)), dtype=_U)) for odd in (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
    return tuple((s[w.first[1:]] - s[w.first[:-1]]).view(np.int64) for s in sums)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, w in words.read(batch.column(1)):
            text, key, count = shingles(w)
            bands = band_keys(signatures(text, key, 1 + np.log(count), high - low))
            one, two = _fingerprints(w)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0)[low:high], "one": one, "two": two,
                "bands": pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel()), BANDS).cast(pa.list_(pa.int64())),
            }).filter(pa.array(w.counts > 0))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's sorted runs: hash, with the count in the last bits."""
    for batch in batches:
        for low, high, w in words.read(batch.column(1)):
            text, key, count = shingles(w)
            packed = key >> _COUNT_BITS << _COUNT_BITS | np.minimum(count, 255).astype(_U)
            packed = packed[np.lexsort((packed, text))]
            ends = np.cumsum(np.bincount(text, minlength=high - low))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0)[low:high],
                "runs": pa.array([packed[a:b].tobytes() for a, b in zip(np.append(0, ends), ends)], pa.binary()),
            })


def probability_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Chance that two documents, given as packed runs, agree in a register."""
    mask = (_U(1) << _COUNT_BITS) - _U(1)
    _, left, right = np.intersect1d(a >> _COUNT_BITS, b >> _COUNT_BITS, assume_unique=True, return_indices=True)
    if not len(left):
        return 0.0
    x, y = (1 + np.log((v & mask).astype(float)) for v in (a, b))
    only_x, only_y = x.sum() - x[left].sum(), y.sum() - y[right].sum()
    x, y = x[left], y[right]
    ratio = x / y
    order = np.argsort(ratio, kind="stable")
    x, y, ratio = x[order], y[order], ratio[order]
    at = np.searchsorted(ratio, ratio)  # runs from here on weigh at least as much more in x
    more_x = only_x + x.sum() - np.append(0, np.cumsum(x))[at]
    more_y = only_y + np.append(0, np.cumsum(y))[at]
    return float((1 / (more_x / x + more_y / y)).sum())


def _similar(threshold: float):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["a_runs"], batch["b_runs"])
            alike = [probability_jaccard(*(np.frombuffer(x.as_buffer(), _U) for x in pair)) >= threshold for pair in pairs]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return of


def _cells(key: np.ndarray) -> np.ndarray:
    return (words.mix(key) % _U(CELLS)).astype(np.int64)


def _run_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of the documents' runs fall into each cell."""
    total = np.zeros(CELLS, np.int64)
    for batch in batches:
        for runs in batch.column("runs"):
            np.add.at(total, _cells(np.frombuffer(runs.as_buffer(), _U) >> _COUNT_BITS), 1)
    cell = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"cell": cell.astype(np.int32), "n": total[cell]})


def rare_runs(packed: np.ndarray, common: np.ndarray, threshold: float) -> tuple[np.ndarray, ...]:
    """A document's rarest runs, with the columns that ``rare_entries`` describes: run, before, rest, size and least.

    ``common`` counts documents by cell. If two documents are similar and have the shares x and y before their rarest
    common run, then 1 / (1 - x) + 1 / (1 - y) <= 1 + 1 / threshold, so neither share is above 1 - threshold. Runs that no
    other document has are left out.
    """
    key = packed >> _COUNT_BITS
    weight = 1 + np.log((packed & ((_U(1) << _COUNT_BITS) - _U(1))).astype(float))
    held = common[_cells(key)]
    order = np.lexsort((key, held))
    before = (np.cumsum(weight[order]) - weight[order]) / weight.sum()
    chosen = np.flatnonzero((before <= 1 - threshold + 1e-9) & (held[order] > 1))
    size, least = np.full(len(chosen), len(key)), np.repeat(np.sort(weight)[:1] / weight.sum(), len(chosen))
    return key[order][chosen], before[chosen], len(key) - chosen, size, least


def _rare(common: Broadcast, threshold: float):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [rare_runs(np.frombuffer(runs.as_buffer(), _U), common.value, threshold) for runs in batch.column("runs")]
            if found:
                doc = pa.array(np.repeat(np.arange(len(found)), [len(key) for key, *_ in found]))
                run, before, rest, size, least = (np.concatenate(column) for column in zip(*found))
                yield pa.RecordBatch.from_pydict({
                    "run": run.view(np.int64), "doc_id": batch.column("doc_id").take(doc), "root": batch.column("root").take(doc),
                    "before": before, "rest": rest, "size": size, "least": least,
                })

    return of


def rare_entries(runs: DataFrame, threshold: float) -> DataFrame:
    """Each document's rarest runs: run, doc_id, root (its class so far), and where the run stands among the document's runs.

    That is before, the share of its weight in rarer runs; rest, the number of its runs that are not rarer; size, the
    number of all its runs; and least, the share of its weight in its lightest run. ``runs`` has doc_id, root and runs.
    Runs with documents of one class only are left out.
    """
    counts = runs.mapInArrow(_run_cells, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(CELLS, np.int64)
    common[counts["cell"].to_numpy()] = counts["n"].to_numpy()
    columns = "run bigint, doc_id bigint, root bigint, before double, rest bigint, size bigint, least double"
    entries = runs.mapInArrow(_rare(runs.sparkSession.sparkContext.broadcast(common), threshold), columns)
    return saved(still_apart(saved(entries)))


def still_apart(entries: DataFrame) -> DataFrame:
    """Entries of the runs that several classes share."""
    several = entries.groupBy("run").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("run")
    return entries.join(several, "run", "left_semi")


def _may_be_similar(x: str, y: str, threshold: float) -> F.Column:
    """Whether two documents can be similar if this is their rarest common run.

    Neither has its rarer runs in common with the other, nor more runs than the other has from here on.
    """
    own = lambda a, b: F.greatest(F.col(f"{a}.before"), (F.col(f"{a}.size") - F.col(f"{b}.rest")) * F.col(f"{a}.least"))
    return 1 / (1 - own(x, y)) + 1 / (1 - own(y, x)) <= 1 + 1 / threshold + 1e-6


def rare_pivot_pairs(entries: DataFrame, threshold: float) -> DataFrame:
    """Each run's documents against the one with least of its own before the run: the best link between variants of a text."""
    pivots = entries.groupBy("run").agg(F.min(F.struct("before", "doc_id", "root", "rest", "size", "least")).alias("y"))
    pivots = pivots.select(F.col("run").alias("of"), "y.*").alias("y")
    met = entries.alias("x").join(pivots, (F.col("x.run") == F.col("y.of")) & (F.col("x.root") != F.col("y.root")))
    return _ordered(met.where(_may_be_similar("x", "y", threshold)))


def rare_pairs(entries: DataFrame, threshold: float) -> DataFrame:
    """All pairs of documents from different classes that share a rare run, among them all that are similar."""
    # Of two similar documents, one has the run at least this early.
    early = entries.where(F.col("before") <= 1 - 2 * threshold / (1 + threshold) + 1e-9)
    met = early.alias("x").join(entries.alias("y"), (F.col("x.run") == F.col("y.run")) & (F.col("x.root") != F.col("y.root")) & _may_be_similar("x", "y", threshold))
    return _ordered(met)


def _ordered(met: DataFrame) -> DataFrame:
    return met.select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Every document with its class of near-duplicates: doc_id and class_id, the smallest doc_id of the class.

    Documents whose runs of five words have a probability Jaccard similarity of at least ``similarity`` are linked, and
    linked documents share a class. Texts with the same words are copies whatever their white space. A document without
    words, or similar to no other, is its own class; a null id has a null class. Rows that share a doc_id each come back once,
    with the smallest of their classes. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    known = docs.where("doc_id IS NOT NULL")
    summaries = saved(known.mapInArrow(_summaries, "doc_id bigint, one bigint, two bigint, bands array<bigint>"))
    firsts = summaries.groupBy("one", "two").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"))
    met = saved(meetings(firsts.select(F.col("first").alias("doc_id"), F.explode("bands").alias("bucket"))))
    pairs = saved(pivot_pairs(met))

    # Texts and runs are as large as the near-duplicates among the documents, so these joins shuffle both sides.
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().hint("merge")
    runs = saved(known.join(needed, "doc_id", "left_semi").mapInArrow(_runs, "doc_id bigint, runs binary"))
    side = lambda name: runs.select(F.col("doc_id").alias(name), F.col("runs").alias(f"{name}_runs")).hint("merge")

    def linked(pairs: DataFrame) -> DataFrame:
        alike = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "a_runs", "b_runs")
        return alike.mapInArrow(_similar(similarity), "a bigint, b bigint")

    classes = components(linked(pairs))
    merged = lambda more: components(classes.select(F.col("node").alias("a"), F.col("root").alias("b")).union(linked(more)))
    entries = rare_entries(saved(runs.join(saved(unsettled(met, classes)).hint("merge"), "doc_id")), similarity)
    # Variants of one text mostly meet in their pivots, and then needn't be paired with one another.
    classes = merged(saved(rare_pivot_pairs(entries, similarity)))
    now = entries.drop("root").join(classes, F.col("doc_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "doc_id")).drop("node")
    classes = merged(saved(rare_pairs(saved(still_apart(now)), similarity)))

    member = summaries.join(firsts.drop("bands"), ["one", "two"]).select("doc_id", "first")
    member = member.join(classes, F.col("first") == F.col("node"), "left").select(F.col("doc_id").alias("copy"), F.coalesce("root", "first").alias("class_id"))
    member = member.where("copy <> class_id").groupBy("copy").agg(F.min("class_id").alias("class_id"))
    return docs.select("doc_id").join(member, F.col("doc_id") == F.col("copy"), "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )


def meetings(entries: DataFrame) -> DataFrame:
    """Documents that share a bucket, with its size and its two pivots: the smallest document, and one that a hash chooses."""
    chosen = F.min(F.struct(F.xxhash64("doc_id", "bucket").alias("rank"), "doc_id"))["doc_id"]
    pivots = entries.groupBy("bucket").agg(F.min("doc_id").alias("least"), chosen.alias("chosen"), F.count("*").alias("size")).where("size > 1")
    return entries.join(pivots, "bucket")


def pivot_pairs(met: DataFrame) -> DataFrame:
    """Each bucket's documents against its two pivots.

    Similar documents share several buckets, whose chosen pivots differ, so a document meets many others of its kind,
    and the pairs still grow with the entries and not with the square of a bucket.
    """
    met = met.select("doc_id", F.explode(F.array_distinct(F.array("least", "chosen"))).alias("pivot"))
    return met.where("doc_id <> pivot").select(F.greatest("doc_id", "pivot").alias("a"), F.least("doc_id", "pivot").alias("b")).distinct()


def unsettled(met: DataFrame, classes: DataFrame) -> DataFrame:
    """Documents, with their class so far as root, of the buckets where documents of different classes may not have met."""
    met = met.where("size > 2").join(classes, F.col("doc_id") == F.col("node"), "left").select("bucket", "doc_id", F.coalesce("root", "doc_id").alias("root"))
    several = met.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("bucket")
    return met.join(several, "bucket", "left_semi").select("doc_id", "root").distinct()


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near-duplicates."""
    return near_duplicates(read_corpus(spark, root, "documents"))
