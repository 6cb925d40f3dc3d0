"""Find personal data in texts: patterns propose, checksums and number ranges confirm, nearby words add weight.

All work is done by SQL functions within each row, without a shuffle. Patterns never give characters back once taken,
and begin only where a run of their characters does, so each reads a text once, however long its runs are.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.columns import let

#: Spans are kept from this score on.
LEAST_SCORE = 0.5
#: What nearby words add to a score, and how many characters before and after a span are searched for them.
CONTEXT_SCORE, BEFORE, AFTER = 0.4, 40, 15
BLOCK = 64


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _each_at_most_255(value: Column) -> Column:
    return F.forall(F.split(value, "[.]"), lambda part: F.regexp_like(part, F.lit("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))


def _card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _iban(value: Column) -> Column:
    """The first four characters moved to the end and letters read as 10 to 35, the number leaves 1 when divided by 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def step(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.length(plain).between(15, 34) & (F.aggregate(F.regexp_extract_all(moved, F.lit("."), F.lit(0)), F.lit(0), step) == 1)


class Kind(NamedTuple):
    """How one kind of data is found; ``score`` is what a confirmed match has without any words nearby."""

    pattern: str
    score: float
    confirmed: Callable[[Column], Column]
    context: str


CALLS = "phone|mobile|cell|call|fax|tel[.: ]|telefon|téléphone|teléfono|whatsapp|handy"
#: In order of rank, where two begin at one place.
KINDS = {
    "email": Kind(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, lambda v: F.lit(True), "mail"),
    "ip": Kind(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, _each_at_most_255, r"\bip\b|address|host|server"),
    "card": Kind(r"[0-9](?:[ -]?[0-9])++", 0.6, _card, "card|visa|credit|karte|carte|tarjeta"),
    "phone": Kind(r"\+[0-9][ ().0-9-]+[0-9]", 0.6, lambda v: F.length(_digits(v)).between(10, 15), CALLS),
    "iban": Kind(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])", 0.8, _iban, r"iban|bank|konto|account"),
    # Numbers of these two forms are often something else, and count only beside words that tell what they are.
    "local_phone": Kind(r"(?<![0-9.+-])(?<!\+[0-9]{1,3}[ .-]?)(?<![0-9][ -])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ -]?[0-9])", 0.2, lambda v: F.lit(True), CALLS),
    "ssn": Kind(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", 0.2, lambda v: F.lit(True), r"\bssn\b|social security"),
}


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def _totals_before(numbers: Column) -> Column:
    """For each number the sum of all before it. Whole blocks are summed first, so long arrays take no quadratic time."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(numbers) / BLOCK).cast("int")), lambda b: _total(F.slice(numbers, b * BLOCK + 1, BLOCK)))

    def before(i: Column, sums: Column) -> Column:
        block = F.floor(i / BLOCK).cast("int")
        return _total(F.slice(sums, F.lit(1), block)) + _total(F.slice(numbers, block * BLOCK + 1, i % BLOCK))

    return let(blocks, lambda sums: F.transform(numbers, lambda _, i: before(i, sums)))


def _spans(text: Column, rank: int, name: str, kind: Kind) -> Column:
    """The kind's confirmed matches, from left to right and without overlaps, with positions in characters."""

    def placed(values: Column) -> Column:
        # The text between the matches, one piece more than there are matches.
        return let(F.split(text, kind.pattern, -1), lambda gaps: let(
            let(F.transform(values, lambda v, i: F.length(v) + F.length(F.get(gaps, i))), _totals_before), lambda before: F.transform(values, lambda v, i: span(v, i, gaps, before))))

    def span(value: Column, i: Column, gaps: Column, before: Column) -> Column:
        start = F.get(before, i) + F.length(F.get(gaps, i))
        nearby = F.lower(F.concat_ws(" ", F.right(F.get(gaps, i), F.lit(BEFORE)), F.left(F.get(gaps, i + 1), F.lit(AFTER))))
        score = F.lit(kind.score) + F.when(F.regexp_like(nearby, F.lit(kind.context)), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(value)).alias("end"), F.lit(name).alias("kind"), F.least(score, F.lit(1.0)).alias("score"), kind.confirmed(value).alias("confirmed"))

    found = let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda values: F.when(F.size(values) > 0, placed(values)))
    return F.filter(F.coalesce(found, F.array()), lambda s: s["confirmed"] & (s["score"] >= LEAST_SCORE))


def find_personal_data(docs: DataFrame, text_col: str = "text", into: str = "personal_data") -> DataFrame:
    """Add the array ``into`` to every row: ``kind, start, end, score`` of each span of personal data, in order of start.

    Positions count characters from 0, ``end`` excluded. Kinds are the keys of ``KINDS``. Spans of one kind don't overlap,
    those of different kinds may. Null, empty and clean texts get an empty array; a column named like ``into`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.array_sort(F.concat(*(_spans(text, rank, name, kind) for rank, (name, kind) in enumerate(KINDS.items()))))
    return docs.withColumn(into, F.transform(found, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score"))))
