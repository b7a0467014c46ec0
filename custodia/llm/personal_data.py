r"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Everything is a column expression, so scanning needs no Python on the executors and no shuffle.

The patterns are written so that a text is scanned in linear time: repeated parts never give
characters back (``++``), and a search does not restart inside a run that it has just left
(``(?<!...)``, or ``\G`` right after a match).  They find the same spans as the plain forms,
such as ``[0-9]+(\.[0-9]+){3}`` for an IP address.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

BLOCK = 256      # spans per step when positions are summed up
NEAR = 40        # characters before a span in which context words count
ACCEPT = 0.5     # least score of a span that is reported

SPAN = "array<struct<start: bigint, rank: int, end: bigint, kind: string, score: double>>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda s, x: s + x)


def luhn(text: Column) -> Column:
    """Whether the digits of a card number pass Luhn's check."""
    def weight(digits):
        value = lambda i: F.substr(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
        return F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.when(
            i % 2 == 1, value(i)).otherwise(2 * value(i) - F.when(value(i) > 4, 9).otherwise(0)).cast("long"))
    return let(F.regexp_replace(text, "[^0-9]", ""), lambda d: total(weight(d)) % 10 == 0)


def mod_97(text: Column) -> Column:
    """Whether an IBAN leaves 1 when it is read as a number (first four characters last, A = 10)."""
    def rest(code):
        turned = F.concat(F.substr(code, F.lit(5)), F.substr(code, F.lit(1), F.lit(4)))
        value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
        return F.aggregate(F.split(turned, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(
            (r * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97))
    return let(F.replace(text, F.lit(" ")), lambda code: F.length(code).between(15, 34) & (rest(code) == 1))


def digits(text: Column) -> Column:
    return F.length(F.regexp_replace(text, "[^0-9]", ""))


_PART = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.  ``hint`` is a cheap test of a text for it."""
    name: str
    pattern: str
    confirms: Callable[[Column], Column]
    context: str
    hint: str
    score: float = 0.6  # of a confirmed span; context words near it add 0.3


KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), "mail|contact|write", "@"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), "ip|address|server|host", "."),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
         luhn, "card|visa|credit|payment", ""),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: digits(m).between(10, 15), "phone|tel|call|mobile|fax", "+"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         mod_97, "iban|account|bank", ""),
    # Three groups of digits alone prove nothing: context has to speak for it.
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         lambda m: F.lit(True), "ssn|social security", "-", score=0.3),
]
BASE = ["email", "ip", "card", "phone"]


def _positions(text: Column, pattern: str) -> Column:
    """``start, end, value`` of every match, from the lengths of the text's pieces between them."""
    pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, m: F.struct(F.length(gap).cast("long").alias("gap"), m.alias("value")))
    size = lambda p: p["gap"] + F.coalesce(F.length(p["value"]), F.lit(0))

    def in_blocks(found):
        blocks = F.sequence(F.lit(0), F.floor((F.size(found) - 1) / BLOCK).cast("int"))
        part = lambda b: F.slice(found, b * BLOCK + 1, F.lit(BLOCK))
        step = lambda s, p: F.struct((s["at"] + size(p)).alias("at"), F.concat(s["out"], F.array(F.struct(
            (s["at"] + p["gap"]).alias("start"), (s["at"] + size(p)).alias("end"), p["value"].alias("value")))).alias("out"))
        none = F.array().cast("array<struct<start: bigint, end: bigint, value: string>>")
        return let(F.transform(blocks, lambda b: total(F.transform(part(b), size))), lambda sums: F.flatten(F.transform(
            blocks, lambda b: F.aggregate(part(b), F.struct(total(F.slice(sums, F.lit(1), b)).alias("at"), none.alias("out")),
                                          step)["out"])))
    return F.filter(let(pairs, in_blocks), lambda p: p["value"].isNotNull())


def _spans_of(text: Column, kind: Kind, rank: int) -> Column:
    near = lambda p: F.lower(F.substr(text, F.greatest(p["start"] - NEAR + 1, F.lit(1)).cast("int"),
                                      F.least(p["start"], F.lit(NEAR)).cast("int")))
    scored = F.transform(F.filter(_positions(text, kind.pattern), lambda p: kind.confirms(p["value"])), lambda p: F.struct(
        p["start"].alias("start"), F.lit(rank).alias("rank"), p["end"].alias("end"), F.lit(kind.name).alias("kind"),
        (F.lit(kind.score) + F.when(near(p).rlike(rf"\b(?:{kind.context})"), 0.3).otherwise(0.0)).alias("score")))
    possible = text.contains(kind.hint) & text.rlike(kind.pattern) if kind.hint else text.rlike(kind.pattern)
    return F.when(possible, F.filter(scored, lambda s: s["score"] >= ACCEPT)).otherwise(F.array().cast(SPAN))


def personal_data(text: Column) -> Column:
    """The spans of personal data in a text, by start and then by the order of ``KINDS``.

    Each has ``start`` and ``end`` (code points, end exclusive), ``kind`` and ``score``.  Spans
    of different kinds may overlap.  NULL and empty texts have none.
    """
    return F.array_sort(F.concat(*(_spans_of(F.coalesce(text, F.lit("")), kind, rank) for rank, kind in enumerate(KINDS))))


def describe_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, such as ``[EMAIL]``.

    Where spans overlap, the first one's kind stands for all.  Other columns stay as they are.
    """
    text = F.col(f"`{text_col}`")

    def masked(spans):
        start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
        step = lambda s, p: F.struct(F.greatest(s["at"], p["end"]).alias("at"), F.when(p["start"] < s["at"], s["out"]).otherwise(
            F.concat(s["out"], F.substr(text, (s["at"] + 1).cast("int"), (p["start"] - s["at"]).cast("int")),
                     F.lit("["), F.upper(p["kind"]), F.lit("]"))).alias("out"))
        return let(F.aggregate(spans, start, step), lambda s: F.concat(s["out"], F.substr(text, (s["at"] + 1).cast("int"))))
    return docs.withColumn(text_col, let(personal_data(text), lambda spans: F.when(F.size(spans) > 0, masked(spans)).otherwise(text)))
