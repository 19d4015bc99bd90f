"""Removal of passages that repeat across documents.

A passage is ``window`` consecutive words. Any passage of an earlier document covers one of its non-overlapping blocks
of half that length, so those blocks are the index, and every rolling window of block length probes it. Around the hits,
whole passages are compared by hash, and each run of matching passages is a maximal exact repeat.

Documents are dealt into groups of bounded text. Groups send each distinct block or passage once to the bucket that owns
its hash range, however often it occurs, so a passage held by a third of all documents costs one entry a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from larder.llm import words
from larder.llm.tables import ids, in_groups, read_corpus

WINDOW = 13

_U = np.uint64
_SHORT = _U(18)  # blocks are only a filter, so 46 bits of their hash do
_SENT = pa.schema([("bucket", pa.int32()), ("home", pa.int32()), ("keys", pa.binary())])


def _cut(keys: np.ndarray, buckets: int, bits: int) -> np.ndarray:
    """Where the hash range of each bucket begins in sorted keys of ``bits`` bits."""
    edges = np.array([(b << bits) // buckets for b in range(buckets)], _U)
    return np.append(np.searchsorted(keys, edges), len(keys))


def _blocks(block: int, buckets: int):
    """Distinct rolling blocks of a group; bit 1: two documents have it, bit 0: it is one of a document's own blocks."""

    def of(docs: pa.Table) -> pa.Table:
        found = []
        for batch in docs.select(["text"]).to_batches():
            for _, _, w in words.read(batch.column(0)):
                at, key = w.windows(block)
                text = w.text[at]
                aligned = (at - w.first[text]) % block == 0
                order = np.argsort(key, kind="stable")
                key, text, aligned = key[order], text[order], aligned[order]
                new = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, int)
                if len(new):
                    several = np.maximum.reduceat(text, new) != np.minimum.reduceat(text, new)
                    found.append(key[new] >> _SHORT << _U(2) | several.astype(_U) << _U(1) | np.logical_or.reduceat(aligned, new).astype(_U))
        keys = np.sort(np.concatenate(found)) if found else np.zeros(0, _U)
        if len(keys):
            new = np.flatnonzero(np.append(True, keys[1:] >> _U(2) != keys[:-1] >> _U(2)))
            again = np.diff(np.append(new, len(keys))) > 1
            keys = np.bitwise_or.reduceat(keys, new) | again.astype(_U) << _U(1)
        cut = _cut(keys, buckets, 48)
        home = docs["home"][0].as_py()
        rows = [(b, home, words.pack(keys[cut[b] : cut[b + 1]])) for b in range(buckets) if cut[b] < cut[b + 1]]
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), _SENT.types)] if rows else [pa.array([], t) for t in _SENT.types], schema=_SENT)

    return of


def _shared_blocks(sent: pa.Table) -> pa.Table:
    """Per group, its blocks that are indexed by some document and held by another."""
    parts = [words.unpack(x) for x in sent["keys"].to_pylist()]
    keys = np.concatenate(parts)
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.flatnonzero(np.append(True, ordered[1:] >> _U(2) != ordered[:-1] >> _U(2)))
    held = np.diff(np.append(new, len(keys)))
    flags = np.bitwise_or.reduceat(ordered, new) & _U(3)
    hit = np.empty(len(keys), bool)
    hit[order] = np.repeat((flags & _U(1) > 0) & ((held > 1) | (flags & _U(2) > 0)), held)
    ends = np.cumsum([len(x) for x in parts])
    packed = [words.pack(x[hit[e - len(x) : e]] >> _U(2)) for x, e in zip(parts, ends)]
    return pa.table({"home": sent["home"], "keys": pa.array(packed, pa.binary())})


def _passages(window: int, block: int, buckets: int):
    """Passages of a group that contain a shared block, each with the first document that has it."""

    def of(docs: pa.Table, told: pa.Table) -> pa.Table:
        shared = np.sort(np.concatenate([np.zeros(0, _U), *(words.unpack(x) for x in told["keys"].to_pylist())]))
        keys, firsts = [np.zeros(0, _U)], [np.zeros(0, np.int64)]
        for batch in docs.select(["text", "doc_id"]).to_batches() if len(shared) else []:
            doc = ids(batch.column(1))
            for low, _, w in words.read(batch.column(0)):
                at, key = w.windows(block)
                hits = np.zeros(len(w.key) + window + 1, np.int32)
                hits[at[_among(key >> _SHORT, shared)]] = 1
                hits = np.cumsum(hits)
                at, key = w.windows(window)
                near = hits[at + window - block] > np.where(at > 0, hits[at - 1], 0)
                keys.append(key[near])
                firsts.append(doc[low + w.text[at[near]]])
        key, first = np.concatenate(keys), np.concatenate(firsts)
        order = np.lexsort((first, key))
        key, first = key[order], first[order]
        new = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, int)
        last = first[np.append(new[1:], len(key)) - 1] if len(key) else first
        key, first = key[new], first[new]
        cut = _cut(key, buckets, 64)
        some = [b for b in range(buckets) if cut[b] < cut[b + 1]]
        home = docs["home"][0].as_py() if len(docs) else 0
        part = lambda x: pa.array([x[cut[b] : cut[b + 1]].tobytes() for b in some], pa.binary())
        return pa.table({
            "bucket": pa.array(some, pa.int32()), "home": pa.array([home] * len(some), pa.int32()),
            "keys": pa.array([words.pack(key[cut[b] : cut[b + 1]]) for b in some], pa.binary()),
            "first": part(first), "several": part(last > first),
        })

    return of


def _first_documents(sent: pa.Table) -> pa.Table:
    """Per group, the passages that a document earlier than one of its own has, with the first such document."""
    parts = [words.unpack(x) for x in sent["keys"].to_pylist()]
    key = np.concatenate(parts)
    own = np.frombuffer(b"".join(sent["first"].to_pylist()), np.int64)
    several = np.frombuffer(b"".join(sent["several"].to_pylist()), bool)
    order = np.argsort(key, kind="stable")
    new = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1]))
    first = np.empty_like(own)
    first[order] = np.repeat(np.minimum.reduceat(own[order], new), np.diff(np.append(new, len(key))))
    useful = several | (first < own)
    ends = np.cumsum([len(x) for x in parts])
    spans = [slice(e - len(x), e) for x, e in zip(parts, ends)]
    return pa.table({
        "home": sent["home"],
        "keys": pa.array([words.pack(key[s][useful[s]]) for s in spans], pa.binary()),
        "first": pa.array([first[s][useful[s]].tobytes() for s in spans], pa.binary()),
    })


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _without(window: int):
    """The documents of a group with the words outside repeated passages."""

    def of(docs: pa.Table, told: pa.Table) -> pa.Table:
        key = np.concatenate([np.zeros(0, _U), *(words.unpack(x) for x in told["keys"].to_pylist())])
        first = np.frombuffer(b"".join(told["first"].to_pylist()), np.int64)
        order = np.argsort(key)
        key, first = key[order], first[order]
        counts, removed, texts = [], [], []
        for batch in docs.select(["text", "doc_id"]).to_batches():
            doc = ids(batch.column(1))
            for low, high, w in words.read(batch.column(0)):
                gone = np.zeros(len(w.key) + 1, np.int32)
                if len(key):
                    at, passage = w.windows(window)
                    place = np.minimum(np.searchsorted(key, passage), len(key) - 1)
                    at = at[(key[place] == passage) & (first[place] < doc[low + w.text[at]])]
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + window, -1)
                keep = np.cumsum(gone)[:-1] == 0
                texts += kept_texts(w, keep)
                counts.append(w.counts)
                removed.append(np.diff(np.append(0, np.cumsum(~keep))[w.first]))
        return pa.table({
            "doc_id": docs["doc_id"].cast(pa.int64()), "n_words": np.concatenate(counts).astype(np.int64),
            "n_removed": np.concatenate(removed).astype(np.int64), "kept": pa.array(texts, pa.binary()),
        })

    return of


def kept_texts(w: words.Words, keep: np.ndarray) -> list[bytes]:
    """Each text's kept words, joined by one space."""
    after = np.minimum(w.end + 1, w.bounds[1:][w.text])  # with the space that follows, if any
    marks = np.zeros(len(w.data) + 1, np.int8)
    np.add.at(marks, w.start[keep], 1)
    np.add.at(marks, after[keep], -1)
    chosen = np.cumsum(marks[:-1], dtype=np.int8).astype(bool)
    data = w.data[chosen]
    data[words.SPACE[data]] = 32
    ends = np.append(0, np.cumsum(chosen))[w.bounds]
    return [data[a:b].tobytes().rstrip(b" ") for a, b in zip(ends[:-1], ends[1:])]


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents without the words that an earlier document (smaller ``doc_id``) has in the same passage.

    Every word covered by a run of ``window`` words that also occurs in an earlier document goes. Returns doc_id,
    n_words, n_removed and kept (UTF-8 bytes of the other words, joined by one space). A null or empty text has no
    words; a null doc_id counts as later than any other; other columns of ``docs`` are ignored.
    """
    rows, homes = in_groups(docs)
    block = (window + 1) // 2
    sent = rows.groupBy("home").applyInArrow(_blocks(block, homes), "bucket int, home int, keys binary")
    shared = sent.groupBy("bucket").applyInArrow(_shared_blocks, "home int, keys binary")
    passages = rows.groupBy("home").cogroup(shared.groupBy("home")).applyInArrow(
        _passages(window, block, homes), "bucket int, home int, keys binary, first binary, several binary"
    )
    firsts = passages.groupBy("bucket").applyInArrow(_first_documents, "home int, keys binary, first binary")
    return rows.groupBy("home").cogroup(firsts.groupBy("home")).applyInArrow(
        _without(window), "doc_id bigint, n_words bigint, n_removed bigint, kept binary"
    )


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word count, words removed as repeated passages, and the SHA-256 of what is left."""
    kept = remove_repeated_passages(read_corpus(spark, root, "documents"))
    return kept.selectExpr("doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256")
