"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Each kind has a pattern and a check. Cards must pass the Luhn sum and bank
accounts (IBAN) the mod-97 sum. Kinds that are ambiguous by shape, such as a
telephone number without a country code, start with a low score and are
reported only when a related word stands shortly before them.

Offsets count code points from 0, ends exclusive. A null text counts as empty
and has no spans. Rows are handled one by one, so repeated rows repeat their
result; other columns of the input stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysight.llm.tables import put_back, set_aside, whole_text

CONTEXT_CHARS = 40
MIN_SCORE = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _small_parts(match: Column) -> Column:
    byte = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return match.rlike(rf"^{byte}(?:\.{byte}){{3}}$")


def _mod_97(match: Column) -> Column:
    """The IBAN sum: the first four characters go last, letters count from 10."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    chars = F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), "")

    def add(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.array_remove(chars, ""), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """What one kind of personal data looks like.

    Possessive quantifiers and the look-behinds at the start keep every search
    linear in the text, also on very long runs of letters or digits.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _small_parts, 0.6, r"\bip\b|address|host|server"),
    # Digits in one group, single spaces or hyphens between them: 12 to 19 in all.
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
         lambda m: F.call_function("luhn_check", _digits(m)), 0.7, "card|visa|master|credit|debit"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(9, 15), 0.8, "phone|call|tel|mobile|fax"),
)
MORE_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         _mod_97, 0.8, "iban|account|bank"),
    Kind("secret", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+(?![A-Za-z0-9_-])",
         lambda m: F.lit(True), 0.2, r"(?:token|secret|password|api[_ -]?key)\W{0,5}$"),
    Kind("local_phone", r"(?<![0-9+(-])(?<![0-9][\x20)])\(?[0-9]{3}\)?[\x20-][0-9]{3}-[0-9]{4}(?![0-9-])",
         lambda m: F.lit(True), 0.3, r"phone|call|\btel|mobile|fax"),
)
ALL_KINDS = BASE_KINDS + MORE_KINDS

_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def _spans_of(text: Column, kind: Kind, rank: int) -> Column:
    """Spans of one kind: the texts between matches give the offsets and the context.

    In the context each match before counts as one character, so a word before a list holds for all of it.
    """
    parts = F.zip_with(
        F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
        lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["pos"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        before = F.right(F.concat(state["before"], part["gap"]), F.lit(CONTEXT_CHARS))
        score = F.lit(kind.score) + F.when(F.lower(before).rlike(kind.context), F.lit(0.4)).otherwise(F.lit(0.0))
        span = F.array(F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
            F.lit(kind.name).alias("kind"), F.least(score, F.lit(1.0)).alias("score"),
        )).cast(_SPAN)
        found = kind.valid(part["match"]) & (score >= MIN_SCORE)
        return F.struct(
            end.alias("pos"), F.concat(before, F.lit("0")).alias("before"),
            F.when(found, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    none = F.array().cast(_SPAN)
    spans = F.aggregate(
        F.filter(parts, lambda p: p["match"].isNotNull()),
        F.struct(F.lit(0).alias("pos"), F.lit("").alias("before"), none.alias("spans")), step, lambda state: state["spans"],
    )
    return F.when(text.rlike(kind.pattern), spans).otherwise(none)


def find_spans(docs: DataFrame, kinds: tuple[Kind, ...] = ALL_KINDS) -> DataFrame:
    """``docs`` with ``pii_spans``: start, rank, end, kind and score, in order of start."""
    text = F.col("_whole")
    found = [_spans_of(text, k, i) for i, k in enumerate(kinds)]
    return docs.withColumn("_whole", whole_text()).withColumn("pii_spans", F.sort_array(F.concat(*found))).drop("_whole")


def redact(docs: DataFrame, kinds: tuple[Kind, ...] = ALL_KINDS) -> DataFrame:
    """``docs`` with every span replaced by its kind, such as ``<EMAIL>``.

    Spans that overlap become one placeholder, named for the first of them.
    Texts without spans stay untouched, null included.
    """
    text = F.col("text")

    def step(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["pos"]
        clear = F.substring(text, state["pos"] + 1, span["start"] - state["pos"])
        placed = F.array(clear, F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">")))
        return F.struct(
            F.greatest(state["pos"], span["end"]).alias("pos"),
            F.when(apart, F.concat(state["out"], placed)).otherwise(state["out"]).alias("out"),
        )

    rebuilt = F.aggregate(
        "pii_spans", F.struct(F.lit(0).alias("pos"), F.array().cast("array<string>").alias("out")), step,
        lambda state: F.concat(F.array_join(state["out"], ""), F.substr(text, state["pos"] + 1)),
    )
    marked = find_spans(set_aside(docs), kinds)
    return put_back(marked.withColumn("text", F.when(F.size("pii_spans") > 0, rebuilt).otherwise(text)), docs.columns)


def span_digest(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
