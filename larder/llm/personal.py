"""Personal data in texts: patterns propose, checksums and nearby words decide.

Only built-in column functions run on rows. Positions count code points, and ends are exclusive. Patterns find the
leftmost matches that don't overlap others of their kind; possessive repeats and the lookbehinds at their starts keep
their time in proportion to the text, however long its runs of letters or digits.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import read_corpus

ACCEPTED = 0.8
CONTEXT_CHARS = 40
BLOCK_CHARS = 256


class Kind(NamedTuple):
    """``value`` is the matched text in ``valid``; a match counts from a score of ACCEPTED."""

    name: str
    pattern: str
    valid: str
    score: float = 1.0
    near: str = ""  #: words before or after a match that add ``bonus`` to its score
    bonus: float = 0.0


_DIGITS = "regexp_replace(value, '[^0-9]', '')"
#: From the right, every second digit is doubled, and the digits of all results must sum to a multiple of 10.
_LUHN = f"aggregate(transform(split(reverse({_DIGITS}), ''), (d, i) -> int(d) * (1 + i % 2)), 0L, (a, d) -> a + d div 10 + d % 10) % 10 = 0"
#: The first four characters go last, letters become 10 to 35, and the number's remainder by 97 must be 1.
_MOD_97 = ("aggregate(split(substring(replace(value, ' ', ''), 5) || substring(replace(value, ' ', ''), 1, 4), ''), 0L, "
           "(a, c) -> CASE WHEN c BETWEEN '0' AND '9' THEN (a * 10 + int(c)) % 97 ELSE (a * 100 + ascii(c) - 55) % 97 END) = 1")

KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", r"NOT exists(split(value, '[.]'), p -> NOT p RLIKE '^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$')"),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])", _LUHN),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 9 AND 15"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", _MOD_97, 0.9),
    Kind("social_security", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "true", 0.4, r"(?i)\b(?:ssn|social security)\b", 0.5),
    # Cards and phones that run into other digits, which makes the basic patterns take in too many digits.
    Kind("joined_card", r"(?<![0-9])(?:(?<=[0-9][ -])[0-9]{13,19}(?![0-9])|[0-9]{13,19}(?=[ -][0-9]))", _LUHN, 0.9),
    Kind("joined_phone", r"\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?[ -][0-9]{3}[ -]?[0-9]{4}(?=(?:[ ().-]{1,4}[0-9]|[0-9.]){5})", "true", 0.9),
)
BASE_KINDS = 4


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _running(values: str, joined: str) -> str:
    """SQL for running results over an array, where ``joined`` joins element ``{x}`` with an earlier one, ``{y}``.

    The reach of each element doubles with every step, so a million elements take twenty passes. Appending to an array
    in one pass would copy it for every element.
    """
    return (f"aggregate(sequence(0, 30), {values}, (a, k) -> CASE WHEN shiftleft(1, k) >= size(a) THEN a ELSE "
            f"transform(a, (x, i) -> CASE WHEN i < shiftleft(1, k) THEN x ELSE {joined.format(x='x', y='get(a, i - shiftleft(1, k))')} END) END)")


def _blocks(text: str) -> str:
    """SQL for a text cut into blocks, so that ``_part`` need not count characters from the text's start."""
    return f"regexp_extract_all({text}, r'(?s).{{1,{BLOCK_CHARS}}}', 0)"


def _part(blocks: str, start: str, end: str) -> str:
    """SQL for the characters from ``start`` to ``end`` of a text in blocks."""
    first = f"({start}) div {BLOCK_CHARS}"
    held = f"slice({blocks}, int({first}) + 1, int(({end}) div {BLOCK_CHARS} - {first}) + 1)"
    return f"substring(array_join({held}, ''), ({start}) % {BLOCK_CHARS} + 1, ({end}) - ({start}))"


def _found(kind: Kind, rank: int, text: str) -> str:
    """SQL for the accepted spans of one kind: struct(start, rank, end)."""
    pattern = "r'" + kind.pattern + "'"
    matches = f"""filter(zip_with(regexp_extract_all({text}, {pattern}, 0), split({text}, {pattern}, -1),
        (m, gap) -> named_struct('value', m, 'size', length(gap) + length(m))), m -> m.value IS NOT NULL)"""
    ends = _running("transform(matches, m -> m.size)", "{x} + {y}")
    spans = _let("matches", matches, f"zip_with(matches, {ends}, (m, e) -> named_struct('start', e - length(m.value), 'value', m.value, 'end', e))")
    score = f"{kind.score}D"
    if kind.near:
        before = _part("blocks", f"greatest(0, m.start - {CONTEXT_CHARS})", "m.start")
        after = _part("blocks", "m.end", f"m.end + {CONTEXT_CHARS}")
        score += f" + CASE WHEN {before} RLIKE r'{kind.near}' OR {after} RLIKE r'{kind.near}' THEN {kind.bonus}D ELSE 0D END"
    valid = kind.valid.replace("value", "m.value")
    accepted = f"""transform(filter({spans}, m -> {valid} AND {score} >= {ACCEPTED}D),
        m -> named_struct('start', m.start, 'rank', {rank}, 'end', m.end))"""
    if kind.near:
        accepted = _let("blocks", _blocks(text), accepted)
    return f"CASE WHEN {text} RLIKE {pattern} THEN {accepted} ELSE cast(array() AS array<struct<start:int,rank:int,end:int>>) END"


def personal_spans(text: str) -> Column:
    """All spans of a text column, by start and then kind: array of struct(start, rank in KINDS, end)."""
    return F.array_sort(F.expr(f"concat({', '.join(_found(k, i, text) for i, k in enumerate(KINDS))})"))


def redact(docs: DataFrame) -> DataFrame:
    """The same rows with every span of personal data in ``text`` replaced by its kind, such as ``<EMAIL>``.

    Overlapping spans become one replacement, named for the first. Null and empty texts stay as they are.
    """
    names = ", ".join(f"'<{k.name.upper()}>'" for k in KINDS)
    done = "coalesce(get(ends, i - 1), 0)"  # where the spans before this one end
    replaced = f"transform(__spans, (m, i) -> CASE WHEN m.start >= {done} THEN {_part('blocks', done, 'm.start')} || get(array({names}), m.rank) END)"
    rest = _part("blocks", "array_max(ends)", "length(text)")
    merged = _let("ends", _running("transform(__spans, m -> m.end)", "greatest({x}, {y})"),
                  _let("blocks", _blocks("text"), f"array_join({replaced}, '') || {rest}"))
    marked = docs.withColumn("__spans", personal_spans("coalesce(text, '')"))
    return marked.withColumn("text", F.when(F.size("__spans") > 0, F.expr(merged)).otherwise(F.col("text"))).drop("__spans")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every document's spans of personal data, ``spans`` as struct(start, rank in KINDS, end); none for a null text."""
    return docs.select("doc_id", personal_spans("coalesce(text, '')").alias("spans"))


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the number of spans of each basic kind, a checksum of these spans, and all spans as text."""
    found = find_personal_data(read_corpus(spark, root, "documents"))
    names = F.array(*(F.lit(k.name) for k in KINDS))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda m: F.concat_ws(":", F.get(names, m["rank"]), m["start"].cast("string"), m["end"].cast("string"))), ","
    )
    count = lambda rank: F.size(F.filter("spans", lambda m: m["rank"] == rank)).cast("bigint")
    return found.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), *(count(i).alias(f"n_{k.name}") for i, k in enumerate(KINDS[:BASE_KINDS])),
        F.sha2(listed(F.filter("spans", lambda m: m["rank"] < BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
