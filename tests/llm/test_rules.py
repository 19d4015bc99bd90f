"""Quality rules against a brute-force version."""

import random
import re

from larder.llm import rules


def brute(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    dup = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    runs = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
    covered = {k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(i, i + 8)}
    failed = len(w) < 20 or 100 * len(covered) > 30 * len(w)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered), failed


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", "\n\n", "a", "x\nx\n x\nx", "one two " * 30, "UP " * 25, "é# " * 30, "end\n"]
    for _ in range(60):
        lines = [" ".join(rng.choice(["ab", "cdé", "e|f", "gh", "日本"]) for _ in range(rng.randint(0, 12))) for _ in range(rng.randint(1, 12))]
        texts.append("\n".join(rng.choice([lines, lines + lines[:3]])))
    texts.append(" ".join(f"word{i}" for i in range(50)))
    return texts


def test_statistics_match_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r.doc_id: r for r in rules.rule_statistics(docs).collect()}
    for i, t in enumerate(texts):
        assert tuple(rows[i])[1:7] == brute(t), t
        assert not (rows[i].base_failed and rows[i].kept)
    assert rows[len(texts) - 1].kept and not rows[6].kept


def test_filter_agrees_in_any_order_and_keeps_columns(spark):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(made_up_texts())], "doc_id int, text string, kept string")
    expected = {r.doc_id for r in rules.rule_statistics(docs).where("kept").collect()}
    for order in (rules.RULES, rules.RULES[::-1]):
        kept = rules.keep_good(docs, order)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == expected
    assert rules.keep_good(docs.limit(0)).count() == 0
