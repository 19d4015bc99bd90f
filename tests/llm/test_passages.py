"""Removal of repeated passages against a brute-force version."""

import random
import re

from larder.llm.passages import remove_repeated_passages


def brute(rows, window):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(split):
        for p in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][p : p + window]), i)
    out = {}
    for i, w in split.items():
        gone = set()
        for p in range(len(w) - window + 1):
            if first[tuple(w[p : p + window])] < i:
                gone.update(range(p, p + window))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_matches_brute_force_with_odd_rows(spark):
    rng = random.Random(3)
    shared = [" ".join(rng.choice("abcdé") for _ in range(rng.randint(5, 40))) for _ in range(6)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, "a " * 40), (5, "a " * 60)]
    for i in range(6, 90):
        parts = [rng.choice(shared) if rng.random() < 0.5 else " ".join(f"w{rng.randint(0, 50)}" for _ in range(rng.randint(0, 30)))
                 for _ in range(rng.randint(1, 5))]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(parts)))
    rows += [(90 + i, rows[20][1]) for i in range(4)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id bigint, text string, home bigint, keys string")
    for window in (4, 13):
        got = {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept).decode()) for r in remove_repeated_passages(docs, window).collect()}
        assert got == brute(rows, window)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
