"""Find personal data and credentials in whole texts with Spark expressions alone.

Regular expressions propose spans, checks confirm them (Luhn for cards, mod 97 for bank accounts,
number ranges, digit counts, variety of characters), and words just before a span raise its score. Spans of the kinds in
``DIRECT`` are certain by their form and check; those of ``SCORED`` need a sufficient score.

The patterns take each run of characters once and never go back into it, so that the time grows with
a text's length and not with its square. ``\\G`` lets a match start where the last one ended.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL = "[A-Za-z0-9._%+-]"
PASSWORD = "password|passwd|passphrase|pwd|passwort|kennwort|contraseña|mot de passe"
SPANS = "array<struct<start: bigint, end: bigint, value: string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)


def _is_address(value: Column) -> Column:
    part = "0*+(?:(?<=0)|[0-9]|[1-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _is_account(value: Column) -> Column:
    """ISO 7064: with the first four characters last and letters as 10 to 35, the rest by 97 is 1."""
    plain = F.translate(value, " ", "")
    order = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(order, ""), F.lit(0), add) == 1


def _is_varied(least: int) -> Callable[[Column], Column]:
    """Letters, digits and at least ``least`` different characters, as in generated keys."""
    return lambda v: (v.rlike("[0-9]") & v.rlike("[A-Za-z]")
                      & (F.size(F.array_distinct(F.split(F.substring(v, 1, 200), ""))) >= least))


def _names_password(lower: Column) -> Column:
    return lower.contains("pass") | lower.contains("pwd") | lower.contains("kennwort") | lower.contains("contraseña")


class Kind(NamedTuple):
    """How to propose and confirm one kind of data; ``hint`` is a cheap test of the whole text."""

    name: str
    pattern: str
    hint: Callable[[Column], Column]
    confirm: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]


DIRECT = (
    Kind("email", rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda t: t.contains("@"), lambda v: F.lit(True), 0.9, ("mail", "contact", "write")),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda t: t.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), _is_address, 0.7, ("ip", "address", "host")),
    Kind("card", "[0-9](?:[ -]?[0-9])++",
         lambda t: t.rlike("[0-9](?:[ -]?[0-9]){15}"), _is_card, 0.9, ("card", "visa", "credit")),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda t: t.contains("+"), lambda v: F.length(_digits(v)).between(8, 15), 0.7, ("phone", "call", "tel")),
)

SCORED = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
                 r"(?![A-Za-z0-9])",
         lambda t: t.rlike("[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}"), _is_account, 0.8, ("iban", "account", "bank")),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda t: t.rlike("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
         lambda v: ~v.rlike("^(?:000|666|9)|-00-|-0000$"), 0.4, ("ssn", "social security")),
    # generated keys: long runs of the characters of hexadecimal, base64 and their variants
    Kind("key", r"(?<![A-Za-z0-9_+/.-])[A-Za-z0-9_+/-]{16,}+={0,2}+",
         lambda t: t.rlike("(?<![A-Za-z0-9_+/.-])[A-Za-z0-9_+/-]{16}"), _is_varied(8), 0.4,
         ("token", "secret", "key", "bearer", "credential", "authorization")),
    # chosen passwords: only what is assigned to the word itself
    Kind("password", rf"""(?i)(?<=(?:{PASSWORD})["']?\s{{0,3}}[:=]\s{{0,3}}["']?)[^\s"',;]{{8,}}+""",
         lambda t: _names_password(F.lower(t)), _is_varied(5), 0.6, ("login", "user", "account")),
)


def _located(text: Column, pattern: str) -> Column:
    """All matches with their places in characters, from the texts between and of the matches."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g).cast("long"))
    steps = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches,
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    empty = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("found"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    return F.aggregate(steps, empty, step, lambda state: state["found"])


def _confirmed(kind: Kind) -> Column:
    found = F.when(kind.hint(F.col("text")), _located(F.col("text"), kind.pattern))
    return F.filter(found, lambda s: kind.confirm(s["value"]))


def find_personal_data(docs: DataFrame, min_score: float = 0.6, near: int = 40, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """All personal data and credentials of every text: the id and ``spans`` (``kind``, ``start``, ``end``, ``score``).

    Places are in characters, ends exclusive; spans are ordered by kind as listed above, then by
    start. A span scores 0.2 more, up to 1, if a context word of its kind stands in the ``near``
    characters before it. A null or empty text has no spans, an empty table gives an
    empty result, and repeated rows are each searched.
    """
    out = docs.select(docs[id_column].alias("id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
    kinds = DIRECT + SCORED
    for kind in kinds:
        out = out.withColumn(kind.name, _confirmed(kind))

    def scored(kind: Kind) -> Column:
        def score(s: Column) -> Column:
            first = F.greatest(s["start"] - near, F.lit(0))
            before = F.lower(F.substring(F.col("text"), (first + 1).cast("int"), (s["start"] - first).cast("int")))
            told = F.lit(False)
            for word in kind.context:
                told = told | before.contains(word)
            value = F.when(told, F.lit(min(1.0, kind.score + 0.2))).otherwise(F.lit(kind.score))
            return F.struct(F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                            value.alias("score"))

        spans = F.transform(kind.name, score)
        if kind in SCORED:
            spans = F.filter(spans, lambda s: s["score"] >= min_score)
        return F.coalesce(spans, F.array().cast("array<struct<kind: string, start: bigint, end: bigint, score: double>>"))

    return out.select(F.col("id").alias(id_column), F.concat(*(scored(k) for k in kinds)).alias("spans"))
