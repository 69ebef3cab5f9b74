"""Personal data in text: patterns propose spans, checksums confirm them, context words adjust scores.

Everything is a Column expression. A pattern's matches are read twice, as the matches and as the
pieces between them, and the running length of both gives each match its place. The four plain
kinds (email, ip, card, phone) are kept whenever their own check holds; the score only says how
sure the finding is. ``iban`` needs its country's length and a valid remainder by 97. ``national_id`` looks like many other
numbers, so it needs a context word shortly before it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAIN_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.3
LEAST_SCORE = 0.5

_SPANS = "array<struct<start: int, place: int, kind: string, stop: int, score: double>>"
#: Lengths of account numbers (IBAN) by country, without spaces.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_KNOWN = "|".join(c for names in _IBAN_COUNTRIES.values() for c in names.split())
_IBANS = "|".join(f"(?:{names.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, names in _IBAN_COUNTRIES.items())
_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_sum(value: Column) -> Column:
    return F.aggregate(F.split(value, ""), F.lit(0), lambda total, d: total + F.coalesce(F.try_to_number(d, F.lit("9")).cast("int"), F.lit(0)))


def passes_luhn(value: Column) -> Column:
    """12 to 19 digits whose Luhn sum (every second digit from the right doubled) ends in 0."""
    back = F.reverse(_digits(value))
    plain = F.regexp_replace(back, "(.)(.?)", "$1")
    doubled = F.translate(F.regexp_replace(back, "(.)(.?)", "$2"), "0123456789", "0246813579")
    return F.length(back).between(12, 19) & (((_digit_sum(plain) + _digit_sum(doubled)) % 10) == 0)


def passes_mod97(value: Column) -> Column:
    """Letters as 10 to 35, the first four characters moved to the end: the number leaves 1 by 97."""
    code = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substr(code, F.lit(5)), F.left(code, F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        n = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), char) - 1
        return (rest * F.when(n > 9, 100).otherwise(10) + n) % 97

    chars = F.filter(F.split(turned, ""), lambda c: c != "")
    return F.length(code).between(15, 34) & (F.aggregate(chars, F.lit(0), step) == 1)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``hint`` is a quick test that every text with a match passes.

    With ``head``, the pattern matches that many characters and reads the value ahead as its group, so
    a wrong candidate can't hide a right one that starts within it.
    """

    name: str
    pattern: str
    hint: str
    context: str
    score: float
    head: int = 0

    def confirmed(self, value: Column) -> Column:
        if self.name == "ip":
            return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
        if self.name == "card":
            return passes_luhn(value)
        if self.name == "phone":
            return F.length(_digits(value)).between(9, 15)
        return passes_mod97(value) if self.name == "iban" else F.lit(True)


# A run is tried once, at its start or right after the previous match, so long runs stay linear.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", "mail|contact|write", 0.7),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9][.][0-9]", "ip|address|host|server", 0.6),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", "[0-9][ -]?[0-9]", "card|visa|credit|pay", 0.6),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", "phone|tel|call|mobile|fax", 0.6),
    Kind(
        "iban",
        rf"\b(?=((?:{_IBANS}|(?!{_KNOWN})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}+)\b))[A-Z]{{2}}[0-9]{{2}}",
        "[A-Z]{2}[0-9]{2}",
        "iban|account|bank",
        0.6,
        head=4,
    ),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]{2}-[0-9]", "ssn|social|security|national|identity", 0.3),
)


def _found(text: Column, kind: Kind, place: int) -> Column:
    """The kind's confirmed spans in a text."""
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1 if kind.head else 0))
    pieces = F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(values))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["piece"])
        end = begin + F.length(pair["value"])
        near = F.right(pair["piece"], F.lit(CONTEXT_CHARS)).rlike(f"(?i)({kind.context})")
        score = F.lit(kind.score) + F.when(near, CONTEXT_GAIN).otherwise(0.0)
        span = F.struct(begin.alias("start"), F.lit(place).alias("place"), F.lit(kind.name).alias("kind"), end.alias("stop"), score.alias("score"))
        good = kind.confirmed(pair["value"]) & (score >= LEAST_SCORE)
        after = begin + kind.head if kind.head else end
        return F.struct(after.alias("at"), F.when(good, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    pairs = F.zip_with(pieces, values, lambda p, v: F.struct(p.alias("piece"), v.alias("value")))
    spans = F.aggregate(pairs, start, step, lambda done: done["spans"])
    hinted = text.contains(kind.hint) if kind.hint == "@" else text.rlike(kind.hint)
    return F.when(hinted, spans).otherwise(F.array().cast(_SPANS))


def personal_spans(text: Column) -> Column:
    """All spans (start, place, kind, stop, score) by start; code points, end exclusive. Null is empty."""
    filled = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(_found(filled, kind, i) for i, kind in enumerate(KINDS))))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, counts of the plain kinds, a digest of their spans, all spans.

    Null and empty texts have no spans. Rows that repeat an id are searched one by one.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), personal_spans(F.col(text_col)).alias("found"))
    plain = F.filter("found", lambda s: s["place"] < len(PLAIN_KINDS))
    count = lambda i: F.size(F.filter("found", lambda s: s["place"] == i)).cast("long")
    return found.select(
        "doc_id",
        *(count(i).alias(f"n_{kind}") for i, kind in enumerate(PLAIN_KINDS)),
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    first = F.array().cast(_SPANS)

    def add(kept: Column, span: Column) -> Column:
        apart = (F.size(kept) == 0) | (F.try_element_at(kept, F.lit(-1))["stop"] <= span["start"])
        last = F.try_element_at(kept, F.lit(-1))
        wider = F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(last.withField("stop", F.greatest(last["stop"], span["stop"]))))
        return F.when(apart, F.concat(kept, F.array(span))).otherwise(wider)

    apart = F.aggregate(spans, first, add)
    ends = F.concat(F.array(F.lit(0)), F.transform(apart, lambda s: s["stop"]))
    tagged = F.zip_with(
        F.slice(ends, F.lit(1), F.size(apart)),
        apart,
        lambda end, s: F.concat(F.substr(text, end + 1, s["start"] - end), F.lit("<"), s["kind"], F.lit(">")),
    )
    rest = F.substr(text, F.element_at(ends, -1) + 1)
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(F.array_join(tagged, ""), rest))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with personal data in ``text_col`` masked; all other columns and null texts stay."""
    spans = F.struct(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), personal_spans(F.col(text_col)).alias("spans"))
    row = docs.select(spans.alias("s")).select("s.row", "s.spans")
    text = masked(F.col("row")[text_col], F.col("spans"))
    return row.select(*((text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns))
