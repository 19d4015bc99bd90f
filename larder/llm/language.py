"""A hierarchical Pitman-Yor language model of words, the words before them, and their spelling.

Every preceding word is a restaurant: a customer is a token that follows it, and a dish is that token's word. A new table
gets its word from the parent that all of these share, the restaurant of words over the whole training corpus, where each
word has one table. New tables there get their words from a spelling model: an old word by its spelling, or a word never
seen, which is one outcome whatever its letters, as in the smoothed word counts that the model is compared with. In the
spelling model, every two-byte context is a restaurant whose parent is the restaurant of its last byte; these share one
root over all bytes. Seating is sampled by Gibbs in several independent chains, and their predictive probabilities are
averaged.

Corpus counts are exact and over all training documents. Documents are dealt into groups of bounded text; each group asks
for its distinct words once, then for its distinct pairs of words. A restaurant with many customers is split into rooms by
the hash of the next word, so no task has to hold all that follows a frequent word; each room's new tables take only words
of that room, and the probabilities of all rooms still sum to 1. The spelling restaurants have at most 2**24 counts,
whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import words
from larder.llm.tables import in_groups, read_corpus, saved
from larder.llm.tokens import spread
from larder.llm.words import Words

FOLDS = 5
CHAINS, SWEEPS = 4, 6
DISCOUNT, STRENGTH = (0.5, 0.6, 0.7), (1.0, 1.0, 1.0)  #: of the root, one-byte and two-byte restaurants
PAIR_CHAINS, PAIR_SWEEPS, PAIR_STRENGTH = 4, 4, 1.0  #: of the restaurants of preceding words
ROOM_CUSTOMERS = 1 << 20  #: about the most customers in one room

_U = np.uint64
_END = _U(0x1F3D5B79A2C4E680)  # key of the token that ends a text
_STOP = 32
_TOTALS, _SPELLING = -1, -2  # groups that get corpus totals and spelling counts
_ROOM_BITS = 12
_NEXT_BITS = _U(28)  # of a pair's key, for its second word
_SENT = "bucket int, home int, keys binary, counts binary"
_PAIRS = "bucket int, home int, keys binary, counts binary, parents binary"


def _contexts(w: Words, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spelling cells (two bytes before, byte) of the chosen words, each closed by a stop, and where each word begins."""
    size = w.end[word] - w.start[word] + 1
    begin = np.cumsum(size) - size
    text = np.full(size.sum() + 2, _STOP, np.int32)
    inside = spread(begin, size - 1)
    text[inside + 2] = w.data[spread(w.start[word], size - 1)]
    before, last, byte = text[:-2].copy(), text[1:-1], text[2:]
    later = begin[1:]
    before[later + 1] = _STOP  # the stop of the word before stands twice
    before[later] = _STOP
    return before << 16 | last << 8 | byte, begin


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, back = np.unique(np.concatenate([np.zeros(0, _U), *keys]), return_inverse=True)
    return distinct, np.bincount(back, np.concatenate([np.zeros(0), *counts]), len(distinct)).astype(np.int64)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    names, kinds = zip(*(x.split() for x in schema.split(", ")))
    types = [pa.int32() if k == "int" else pa.binary() for k in kinds]
    return pa.table({n: pa.array(x, t) for n, x, t in zip(names, zip(*rows) if rows else [[]] * len(names), types)})


def _cut(keys: np.ndarray, buckets: int) -> list[tuple[int, int, int]]:
    """The buckets that own some of the sorted keys, each with where its keys begin and end."""
    cut = np.append(np.searchsorted(keys, np.array([(b << 64) // buckets for b in range(buckets)], _U)), len(keys))
    return [(b, x, y) for b, (x, y) in enumerate(zip(cut, cut[1:])) if y > x]


def _send_counts(buckets: int):
    """The distinct words of a group with their training counts, and the spelling of the training words."""

    def of(docs: pa.Table) -> pa.Table:
        keys, counts, cells, cell_counts = [np.array([_END])], [np.array([docs["held_out"].to_numpy().size - np.sum(docs["held_out"].to_numpy())])], [], []
        for batch in docs.select(["text", "held_out"]).to_batches():
            held = batch.column(1).to_numpy(zero_copy_only=False)
            for low, high, w in words.read(batch.column(0), lower=True):
                train = ~held[low:high][w.text]
                distinct, one, back = np.unique(w.key, return_index=True, return_inverse=True)
                count = np.bincount(back, train, len(distinct))
                keys.append(distinct)
                counts.append(count)
                cell, count = np.unique(_contexts(w, one[count > 0])[0], return_counts=True)
                cells += [cell.astype(_U), np.array([_STOP << 16 | _STOP << 8 | _STOP], _U)]
                cell_counts += [count, np.ones(1)]
        home, rows = docs["home"][0].as_py(), []
        key, count = _merged(keys, counts)
        rows += [(b, home, words.pack(key[x:y]), count[x:y].astype(np.uint32).tobytes()) for b, x, y in _cut(key, buckets)]
        cell, count = _merged(cells, cell_counts)
        parts = max(4, buckets // 16)
        for part in range(parts):
            own = cell % _U(parts) == part
            rows.append((-1 - part, home, words.pack(cell[own]), count[own].astype(np.uint32).tobytes()))
        return _table(rows, _SENT)

    return of


def _add_counts(sent: pa.Table) -> pa.Table:
    """Corpus counts of what each group sent, in its order; and what the bucket adds to the totals or the spelling."""
    bucket = sent["bucket"][0].as_py()
    keys = [words.unpack(x) for x in sent["keys"].to_pylist()]
    distinct, back = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(back, np.frombuffer(b"".join(sent["counts"].to_pylist()), np.uint32)).astype(np.int64)
    if bucket < 0:
        rows = [(bucket, _SPELLING, words.pack(distinct), total.tobytes())]
    else:
        ends = np.cumsum([len(x) for x in keys])
        rows = [(bucket, home, b"", total[back[e - len(x) : e]].tobytes()) for home, x, e in zip(sent["home"].to_pylist(), keys, ends)]
        sums = [np.sum(total > 0), total.sum(), np.sum(total == 1), np.sum(total == 2)]
        room, back = np.unique(distinct >> _U(64 - _ROOM_BITS), return_inverse=True)
        in_rooms = np.concatenate([room.astype(np.int64), np.bincount(back, total), np.bincount(back, total > 0)]).astype(np.int64)
        rows.append((bucket, _TOTALS, in_rooms.tobytes(), np.array(sums, np.int64).tobytes()))
    return _table(rows, _SENT)


def seat(rng: np.random.Generator, customers: np.ndarray, new_table: np.ndarray, discount: float) -> np.ndarray:
    """Tables of dishes after their customers sit down one after another.

    ``new_table`` is the weight of a new table for the dish, against the customers less a discount a table at its old
    ones. From the 16th customer on, an eighth of those seated so far come at once.
    """
    order = np.argsort(-customers, kind="stable")
    ordered, weight = customers[order], new_table[order]
    tables, seated = (ordered > 0).astype(np.float64), 1
    while (n := int(np.searchsorted(-ordered, -seated, "left"))) > 0:
        step = max(1, seated // 8) if seated >= 16 else 1
        chance = weight[:n] / (weight[:n] + seated - discount * tables[:n])
        tables[:n] += rng.binomial(np.minimum(step, ordered[:n] - seated).astype(np.int64), np.clip(chance, 0, 1))
        seated += step
    result = np.empty_like(tables)
    result[order] = tables
    return result


def spelling_chain(cell: np.ndarray, count: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """One Gibbs chain; the probability of each cell, and of new bytes by context: float32 arrays, the second 2**24 / 256 + 2**16."""
    rng = np.random.default_rng(seed)
    context, pair, last, byte = cell >> 8, cell & 0xFFFF, cell >> 8 & 0xFF, cell & 0xFF
    d0, d1, d2 = DISCOUNT
    s0, s1, s2 = STRENGTH
    size = np.bincount(context, count, 1 << 16)
    tables, middle = np.ones(len(cell)), np.zeros(1 << 16)
    p1 = np.full((256, 256), 1 / 256)
    for _ in range(SWEEPS):
        held = np.bincount(context, tables, 1 << 16)
        tables = seat(rng, count, (s2 + d2 * held[context]) * p1[last, byte], d2)
        sent = np.bincount(pair, tables, 1 << 16)
        root = np.bincount(np.arange(1 << 16) & 0xFF, np.maximum(middle, sent > 0), 256)
        p0 = (np.maximum(root - d0, 0) + (s0 + d0 * np.sum(root > 0)) / 256) / (s0 + root.sum())
        held = np.maximum(middle, sent > 0).reshape(256, 256).sum(1)
        middle = seat(rng, sent, ((s1 + d1 * held)[:, None] * p0).ravel(), d1)
        seats, used = sent.reshape(256, 256), middle.reshape(256, 256)
        p1 = (seats - d1 * used + (s1 + d1 * used.sum(1, keepdims=True)) * p0) / (s1 + seats.sum(1, keepdims=True))
    fresh = (s2 + d2 * np.bincount(context, tables, 1 << 16)) / (s2 + size)
    known = (count - d2 * tables) / (s2 + size[context]) + fresh[context] * p1[last, byte]
    return known.astype(np.float32), np.concatenate([fresh, p1.ravel()]).astype(np.float32)


def spelling_table(cell: np.ndarray, chains: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Log10 probability of every cell, averaged over the chains' probabilities."""
    table = np.zeros((256, 256, 256), np.float32)
    for known, rest in chains:
        one = rest[: 1 << 16].reshape(256, 256, 1) * rest[1 << 16 :].reshape(1, 256, 256)
        one.reshape(-1)[cell] = known
        table += one
    return np.log10(table / np.float32(len(chains)), out=table).reshape(-1)


class WordTotals(NamedTuple):
    """What the restaurant of all words needs besides a word's own count."""

    types: int
    tokens: int
    once: int
    twice: int
    rooms: np.ndarray  #: tokens and types by the first bits of the word's hash

    @property
    def discount(self) -> float:
        return self.once / (self.once + 2 * self.twice) if self.once and self.twice else 0.5

    @property
    def fresh(self) -> float:
        """The probability of a new table."""
        return (1 + self.discount * self.types) / (1 + self.tokens)

    def known(self, count: np.ndarray) -> np.ndarray:
        """The probability of a word at its old table."""
        return np.maximum(count - self.discount, 0) / (1 + self.tokens)

    def room(self, word: np.ndarray, customers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For words after a word with so many customers: the room, the number of rooms, and the room's share of all words."""
        mass = (self.rooms[0] - self.discount * self.rooms[1]) / (1 + self.tokens) + self.fresh / (1 << _ROOM_BITS)
        sums = np.append(0, np.cumsum(mass))
        bits = np.clip(np.ceil(np.log2(np.maximum(customers, 1) / ROOM_CUSTOMERS)), 0, _ROOM_BITS).astype(np.int64)
        room = (word >> _U(1) >> (63 - bits).astype(_U)).astype(np.int64)
        step = _ROOM_BITS - bits
        return room, 1 << bits, (sums[room + 1 << step] - sums[room << step]) / sums[-1]


def pair_keys(before: np.ndarray, word: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Keys of pairs; those of one room of one restaurant begin alike."""
    restaurant = words.mix(before + room.astype(_U) * _U(0x9E3779B97F4A7C15))
    return restaurant >> _NEXT_BITS << _NEXT_BITS | words.mix(word) >> _U(64) - _NEXT_BITS


def _before(token: np.ndarray) -> np.ndarray:
    """What precedes each token; before a text stands the end of another."""
    return np.append(_END, token[:-1])


def _tokens(w: Words) -> np.ndarray:
    """Keys of the words of all texts, with an end after each text."""
    token = np.full(len(w.key) + len(w.counts), _END)
    token[np.arange(len(w.key)) + w.text] = w.key
    return token


def _counts(told: pa.Table, buckets: range, column: str, kind: type) -> np.ndarray:
    """What these buckets told a group, in the order of its keys."""
    found = sorted((b, x) for b, x in zip(told["bucket"].to_pylist(), told[column].to_pylist()) if b in buckets)
    return np.frombuffer(b"".join(x for _, x in found), kind)


def _send_pairs(totals: WordTotals, buckets: int):
    """The distinct pairs of words of a group with their training counts, and the second word's share of its room."""

    def of(docs: pa.Table, told: pa.Table) -> pa.Table:
        tokens, trained = [], []
        for batch in docs.select(["text", "held_out"]).to_batches():
            held = batch.column(1).to_numpy(zero_copy_only=False)
            for low, high, w in words.read(batch.column(0), lower=True):
                tokens.append(_tokens(w))
                trained.append(np.repeat(~held[low:high], w.counts + 1))
        token, trained = np.concatenate(tokens), np.concatenate(trained)
        count = _counts(told, range(buckets), "counts", np.int64)[np.unique(np.append(token, _END), return_inverse=True)[1]][:-1]
        before = _before(token)
        customers = np.append(count[token == _END][0], count[:-1])
        room, _, share = totals.room(token, customers)
        key, one, back = np.unique(pair_keys(before, token, room), return_index=True, return_inverse=True)
        own = np.bincount(back, trained, len(key)).astype(np.uint32)
        parent = (totals.known(count[one]) + totals.fresh / (1 + totals.types)) / share[one]
        parent = (parent.astype(np.float32).view(np.uint32) >> 16).astype(np.uint16)  # two bytes do for seating
        home = docs["home"][0].as_py()
        return _table([(b, home, words.pack(key[x:y]), own[x:y].tobytes(), parent[x:y].tobytes()) for b, x, y in _cut(key, buckets)], _PAIRS)

    return of


def seat_pairs(key: np.ndarray, count: np.ndarray, parent: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Seat whole restaurants, given their pairs in order of ``key``: customers less discounts of each pair, and what new tables weigh.

    A pair's probability is the first plus the second times its parent's, over the restaurant's customers and strength.
    Both are averages over the chains. Pairs that occur once have one table in every seating.
    """
    once, twice = np.sum(count == 1), np.sum(count == 2)
    discount = float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.98))
    new = np.flatnonzero(np.append(True, key[1:] >> _NEXT_BITS != key[:-1] >> _NEXT_BITS))
    size = np.diff(np.append(new, len(key)))
    several = np.flatnonzero(count > 1)
    restaurant = np.repeat(np.arange(len(new)), size)[several]
    old, fresh = np.zeros(len(key)), np.zeros(len(new))
    for chain in range(PAIR_CHAINS):
        rng, tables = np.random.default_rng([seed, chain]), (count > 0).astype(np.float64)
        for _ in range(PAIR_SWEEPS if len(several) else 0):
            held = np.add.reduceat(tables, new)
            tables[several] = seat(rng, count[several], (PAIR_STRENGTH + discount * held[restaurant]) * parent[several], discount)
        old += (count - discount * tables) / PAIR_CHAINS
        fresh += (PAIR_STRENGTH + discount * np.add.reduceat(tables, new)) / PAIR_CHAINS
    return old.astype(np.float32), np.repeat(fresh, size).astype(np.float32)


def _add_pairs(buckets: int):
    """Per group, the seating of the pairs it sent, in its order; told as from a bucket after those of the words."""

    def of(sent: pa.Table) -> pa.Table:
        keys = [words.unpack(x) for x in sent["keys"].to_pylist()]
        key, one, back = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        count = np.bincount(back, np.frombuffer(b"".join(sent["counts"].to_pylist()), np.uint32))
        parent = np.frombuffer(b"".join(sent["parents"].to_pylist()), np.uint16)[one]
        bucket = sent["bucket"][0].as_py()
        old, fresh = seat_pairs(key, count, (parent.astype(np.uint32) << 16).view(np.float32), bucket)
        ends = np.cumsum([len(x) for x in keys])
        spans = [back[e - len(x) : e] for x, e in zip(keys, ends)]
        return _table([(buckets + bucket, home, old[x].tobytes(), fresh[x].tobytes()) for home, x in zip(sent["home"].to_pylist(), spans)], _SENT)

    return of


_tables: dict[str, np.ndarray] = {}


def _scores(totals: WordTotals, buckets: int, cell: np.ndarray, chains: list[tuple[np.ndarray, np.ndarray]], model: str):
    types, tokens, once = totals.types, totals.tokens, totals.once
    unseen = min(0.95, (once + 1) / (1 + totals.discount * types + 1))  # of new tables, those with a word never seen (Good-Turing)

    def of(docs: pa.Table, told: pa.Table) -> pa.Table:
        if model not in _tables:
            _tables.clear()
            _tables[model] = spelling_table(cell, chains)
        table = _tables[model]
        keys, spelled, sizes = [], [], []
        for batch in docs.select(["text"]).to_batches():
            for _, _, w in words.read(batch.column(0), lower=True):
                cells, begin = _contexts(w, np.arange(len(w.key)))
                token = _tokens(w)
                letters = np.full(len(token), table[_STOP << 16 | _STOP << 8 | _STOP], np.float64)
                letters[np.arange(len(w.key)) + w.text] = np.add.reduceat(table[cells], begin) if len(begin) else 0
                keys.append(token)
                spelled.append(letters)
                sizes.append(w.counts + 1)
        token, size, spelled = np.concatenate(keys), np.concatenate(sizes), 10 ** np.concatenate(spelled)
        count = _counts(told, range(buckets), "counts", np.int64)[np.unique(token, return_inverse=True)[1]]
        customers = np.append(count[token == _END][0], count[:-1])
        room, rooms, share = totals.room(token, customers)
        back = np.unique(pair_keys(_before(token), token, room), return_inverse=True)[1]
        old, fresh = (_counts(told, range(buckets, 2 * buckets), x, np.float32).astype(np.float64)[back] for x in ("keys", "counts"))
        after = lambda parent: np.log10((old + fresh * parent / share) / (customers + rooms * PAIR_STRENGTH) + 1e-300)
        known = totals.known(count)
        score = after(np.where(count > 0, known + totals.fresh * (1 - unseen) * spelled, totals.fresh * unseen))
        base = np.log10((count + 0.5) / (tokens + 0.5 * (types + 1)))
        begin = np.cumsum(size) - size
        return pa.table({
            "doc_id": docs["doc_id"].cast(pa.int64()), "held_out": docs["held_out"], "n_tokens": size.astype(np.int64),
            "n_known": np.add.reduceat((count > 0).astype(np.int64), begin), "train_tokens": np.full(len(size), tokens),
            "base_score": np.add.reduceat(base, begin), "score": np.add.reduceat(score, begin),
            "spelled_score": np.add.reduceat(after(known + totals.fresh * spelled), begin),
        })

    return of


def held_out() -> F.Column:
    """A fifth of the documents, by a checksum of their ids, that the model doesn't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 1, F.lit(False))


def score_language(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text by the model and by smoothed word counts, both learned from the training fold.

    ``score`` counts every unseen word as the same outcome; ``spelled_score`` spells it out, so texts with different
    shares of unseen words compare. Tokens are lower-cased words and an end. A null or empty text is an end alone. Documents with a null id are learned
    from; repeated rows count as often as they occur; other columns are ignored.
    """
    rows, homes = in_groups(docs, held_out().alias("held_out"))
    sent = rows.groupBy("home").applyInArrow(_send_counts(homes), _SENT)
    told = saved(sent.groupBy("bucket").applyInArrow(_add_counts, _SENT))
    sums, in_rooms = np.zeros(4, np.int64), np.zeros((2, 1 << _ROOM_BITS))
    for r in told.where(F.col("home") == _TOTALS).select("keys", "counts").collect():
        sums += np.frombuffer(r["counts"], np.int64)
        room, *held = np.frombuffer(r["keys"], np.int64).reshape(3, -1)
        in_rooms[:, room] += held
    totals = WordTotals(*(int(x) for x in sums), in_rooms)
    spelled = told.where(F.col("home") == _SPELLING).orderBy("bucket").collect()
    cell = np.concatenate([np.zeros(0, np.int64), *(words.unpack(r["keys"]).astype(np.int64) for r in spelled)])
    count = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(r["counts"], np.int64) for r in spelled)])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed in batch.column(0).to_pylist():
                known, rest = spelling_chain(cell, count, seed)
                yield pa.RecordBatch.from_pydict({"seed": [seed], "known": [known.tobytes()], "rest": [rest.tobytes()]})

    seeds = docs.sparkSession.range(CHAINS, numPartitions=CHAINS)
    found = sorted(seeds.mapInArrow(chain, "seed bigint, known binary, rest binary").collect())
    chains = [(np.frombuffer(r.known, np.float32), np.frombuffer(r.rest, np.float32)) for r in found]
    model = told.inputFiles()[0] if len(cell) else ""
    told = told.where("home >= 0")
    pairs = rows.groupBy("home").cogroup(told.groupBy("home")).applyInArrow(_send_pairs(totals, homes), _PAIRS)
    seated = pairs.groupBy("bucket").applyInArrow(_add_pairs(homes), _SENT)
    return rows.groupBy("home").cogroup(told.union(seated).groupBy("home")).applyInArrow(
        _scores(totals, homes, cell, chains, model),
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, spelled_score double",
    )


def language_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability, learned from four fifths of the documents."""
    return score_language(read_corpus(spark, root, "documents"))
