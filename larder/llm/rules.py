"""Rules that reject low-quality documents, run as a short-circuit cascade.

Each rule looks only at the documents that the rules before it passed. A sample shows what each rule costs and how many
documents it rejects; the rules then run in order of rejections per second. The order changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import words
from larder.llm.tables import read_corpus, ship_package
from larder.llm.words import Words

SAMPLE_ROWS = 2000
REPEAT_WINDOW = 8

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CODES = np.arange(256)
_UPPER, _SMALL = (_CODES >= 65) & (_CODES <= 90), (_CODES >= 97) & (_CODES <= 122)
_LATER_BYTE = (_CODES >= 128) & (_CODES < 192)  # second and later bytes of a code point

Rule = Callable[[Words], np.ndarray]


def per_text(w: Words, flags: np.ndarray) -> np.ndarray:
    """How many of each text's bytes have the flag."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), w.bounds))


def word_chars(w: Words) -> np.ndarray:
    """Code points in words."""
    return np.diff(np.append(0, np.cumsum(w.end - w.start))[w.first]) - per_text(w, _LATER_BYTE[w.data])


def n_symbols(w: Words) -> np.ndarray:
    return per_text(w, _SYMBOL[w.data])


def _repeats(key: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once in their text, and which of these aren't the first."""
    own = key ^ words.mix(text.astype(np.uint64))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    later, several = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:][same]] = True
    several[order[1:][same]] = several[order[:-1][same]] = True
    return several, later


def n_dup_lines(w: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of the text."""
    breaks = np.flatnonzero(w.data == 10)
    start = np.union1d(w.bounds[:-1], breaks + 1)
    end = np.minimum(np.append(start[1:], len(w.data)), len(w.data))
    end = end - ((end > start) & (w.data[np.maximum(end, 1) - 1] == 10) if len(w.data) else 0)
    held = np.searchsorted(w.start, start)
    full = held < np.searchsorted(w.start, end)
    start, end, held = start[full], end[full], held[full]
    text = w.text[held]
    _, later = _repeats(words.span_keys(w.data, start, end), text)
    return np.bincount(text[later], minlength=len(w.counts))


def n_repeat_words(w: Words, window: int = REPEAT_WINDOW) -> np.ndarray:
    """Words covered by runs of ``window`` words that the text has twice or more, the first included."""
    at, key = w.windows(window)
    several, _ = _repeats(key, w.text[at])
    marks = np.zeros(len(w.key) + 1, np.int32)
    marks[at[several]] += 1
    marks[at[several] + window] -= 1
    covered = np.cumsum(marks[:-1]) > 0
    return np.diff(np.append(0, np.cumsum(covered))[w.first])


def base_failed(n_words: np.ndarray, n_repeated: np.ndarray) -> np.ndarray:
    return (n_words < 20) | (100 * n_repeated > 30 * n_words)


def short_or_repetitive(w: Words) -> np.ndarray:
    """Under 20 words, or over 30 % of the words in repeated runs."""
    return base_failed(w.counts, n_repeat_words(w))


def symbol_heavy(w: Words) -> np.ndarray:
    """More than one markup symbol for every five words."""
    return 5 * n_symbols(w) > w.counts


def shouting(w: Words) -> np.ndarray:
    """More than half of the Latin letters are capitals."""
    return per_text(w, _UPPER[w.data]) > per_text(w, _SMALL[w.data])


def repeated_lines(w: Words) -> np.ndarray:
    """More than half of the lines repeat an earlier one."""
    return 2 * n_dup_lines(w) > per_text(w, w.data == 10) + 1


def odd_word_length(w: Words) -> np.ndarray:
    """Words of fewer than 2 or more than 30 characters on average."""
    chars = word_chars(w)
    return (chars < 2 * w.counts) | (chars > 30 * w.counts)


RULES: tuple[Rule, ...] = (short_or_repetitive, symbol_heavy, shouting, repeated_lines, odd_word_length)


def only(w: Words, chosen: np.ndarray) -> Words:
    """The same words, of the chosen texts alone."""
    if chosen.all():
        return w
    size, of_word = np.diff(w.bounds), chosen[w.text]
    moved = np.cumsum(np.where(chosen, 0, size))[w.text[of_word]]
    return Words(
        w.data[np.repeat(chosen, size)], np.append(0, np.cumsum(size[chosen])), w.start[of_word] - moved,
        w.end[of_word] - moved, np.append(0, np.cumsum(w.counts[chosen])), w.key[of_word],
    )


def passes(w: Words, rules: Sequence[Rule], start: np.ndarray | None = None) -> np.ndarray:
    """Texts that every rule passes, of those in ``start``; a rejected text meets no further rule."""
    alive = np.ones(len(w.counts), bool) if start is None else start.copy()
    w = only(w, alive)
    for rule in rules:
        if not len(w.counts):
            break
        good = ~rule(w)
        alive[np.flatnonzero(alive)[~good]] = False
        w = only(w, good)
    return alive


def ordered(docs: DataFrame, rules: Sequence[Rule] = RULES, rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by documents rejected per second, measured on a sample of about ``rows`` documents, where they lie."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, w in words.read(batch.column(0)):
                for k, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected = int(rule(w).sum())
                    yield pa.RecordBatch.from_pydict({"rule": [k], "rejected": [rejected], "seconds": [time.perf_counter() - began]})

    ship_package(docs.sparkSession)
    sample = docs.select("text").sample(min(1.0, rows / max(docs.count(), 1)), seed=7)
    found = sample.mapInArrow(measure, "rule bigint, rejected bigint, seconds double").groupBy("rule").agg(
        (F.sum("rejected") / F.sum("seconds")).alias("worth")
    )
    worth = {r.rule: r.worth or 0.0 for r in found.collect()}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: -worth.get(k, 0.0))]


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that every rule passes, with all their columns; null and empty texts are too short and go."""
    chosen = ordered(docs, rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [passes(w, chosen) for _, _, w in words.read(batch["text"])]
            if good:
                yield batch.filter(pa.array(np.concatenate(good)))

    return docs.mapInArrow(judge, docs.schema)


def rule_statistics(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every document's counts behind the basic rule, whether it failed that rule, and whether all rules keep it.

    Null and empty texts have no words and fail; documents with a null id are judged like any other.
    """
    chosen = ordered(docs, [r for r in rules if r is not short_or_repetitive])
    schema = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
              "n_repeat_words bigint, base_failed boolean, kept boolean")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, w in words.read(batch.column(1)):
                repeated = n_repeat_words(w)
                failed = base_failed(w.counts, repeated)
                numbers = [w.counts, word_chars(w), n_symbols(w), n_dup_lines(w), repeated]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:high].cast(pa.int64()), *(pa.array(x.astype(np.int64)) for x in numbers),
                     pa.array(failed), pa.array(passes(w, chosen, ~failed))],
                    names=[x.split()[0] for x in schema.split(", ")],
                )

    return docs.select("doc_id", "text").mapInArrow(judge, schema)


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    return rule_statistics(read_corpus(spark, root, "documents"))
