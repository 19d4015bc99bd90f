"""Personal data against a brute-force version. All addresses and numbers are made up for the tests."""

import hashlib
import random
import re

from larder.llm.personal import find_personal_data, personal_data_job, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
        "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15,
    }[kind]


def brute(text):
    found = [(m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return [f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found)]


def made_up_texts():
    rng = random.Random(9)
    bits = ["a.b@c-d.example.com", "x@y.z_q@r.s", "10.0.0.1", "1.2.3.4.5.6.7.8", "300.1.1.1", "0010.1.1.255", "4111 1111 1111 1111", "4111-1111-1111-1112",
            "+1 (017) 555-7713", "+44 20 7946 0958 ", "+1", "é😀", " ", ".", "@", "12", "-", "79927398713", "000000000000", "word", "+", "00000000000000000000", "\n"]
    texts = [None, "", "a" * 2000, "1" * 2000, "1 " * 2000, "+1" * 2000]
    return texts + ["".join(rng.choice(bits) for _ in range(rng.randint(1, 14))) for _ in range(400)]


def test_base_spans_match_brute_force(spark, tmp_path):
    texts = made_up_texts()
    spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, spans string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in personal_data_job(spark, str(tmp_path)).collect()}
    for i, t in enumerate(texts):
        want = brute(t)
        got = [s for s in rows[i].spans.split(",") if s.split(":")[0] in PATTERNS]
        assert got == want, t and t[:200]
        assert rows[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [rows[i][f"n_{k}"] for k in PATTERNS] == [sum(s.startswith(k) for s in want) for k in PATTERNS]


def test_checksums_and_context_decide_added_kinds(spark):
    docs = spark.createDataFrame([
        (1, "pay to GB82 WEST 1234 5698 7654 32 now"), (2, "pay to GB83 WEST 1234 5698 7654 32 now"),
        (3, "my SSN is 123-45-6789."), (4, "part 123-45-6789."),
        (5, "123-45-6789 (SSN)"), (6, "123-45-6789" + " and" * 10 + " SSN"),
    ], "doc_id bigint, text string")
    assert {r.doc_id: [s["rank"] for s in r.spans] for r in find_personal_data(docs).collect()} == {1: [4], 2: [], 3: [5], 4: [], 5: [5], 6: []}


def test_redaction(spark):
    docs = spark.createDataFrame([(1, "é a@b.cd, +1 (017) 555-7713 10.0.0.1!", 5), (2, None, 6), (3, "plain", None)], "doc_id bigint, text string, spans int")
    out = redact(docs)
    assert out.columns == docs.columns
    assert [r.text for r in out.orderBy("doc_id").collect()] == ["é <EMAIL>, <JOINED_PHONE> <IP>!", None, "plain"]


def test_long_runs_take_time_in_proportion(spark):
    texts = ["a" * 10**6, "1" * 10**6, "1 " * 10**6, "+1" * 10**6, "a." * 10**6]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert sum(len(r.spans) for r in find_personal_data(docs).collect()) == 0


def test_many_matches_take_time_in_proportion(spark):
    count = 100_000
    text = "10.0.0.1 é " * count + "SSN " + "123-45-6789 " * count  # made-up addresses and numbers
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    spans = find_personal_data(docs).first().spans
    assert [tuple(s) for s in spans[count - 1 : count + 3]] == [
        (11 * (count - 1), 1, 11 * (count - 1) + 8), *((11 * count + 4 + 12 * i, 5, 11 * count + 15 + 12 * i) for i in range(3)),
    ]
    assert len(spans) == count + 4  # the label reaches 40 characters
    assert redact(docs).first().text == "<IP> é " * count + "SSN " + "<SOCIAL_SECURITY> " * 4 + "123-45-6789 " * (count - 4)


def test_overlapping_spans_become_one_replacement(spark):
    docs = spark.createDataFrame([(1, "x" * 600 + " +44 1.2.3.4 20 7946 09 a@b.cd" + "é" * 600)], "doc_id bigint, text string")  # made up
    assert redact(docs).first().text == "x" * 600 + " <PHONE> <EMAIL>" + "é" * 600
