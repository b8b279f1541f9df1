"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Positions are in code points, the end exclusive. Patterns are written so that a
failed attempt is not repeated from every later character of the same run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revertscope.llm.words import let

#: How many characters before a span are searched for words that speak for it.
CONTEXT_CHARS = 40
#: Spans below this score are dropped.
MIN_SCORE = 0.5
CONTEXT_BONUS = 0.3
#: Matches that are handled together within a text.
BLOCK = 256


@dataclass(frozen=True)
class Kind:
    """``confirm`` checks the matched text; ``score`` holds without a context word."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _luhn(match: Column) -> Column:
    """12 to 19 digits; from the right every second one doubled, digits summed, divisible by 10."""

    def total(digits: Column) -> Column:
        def add(a: Column, i: Column) -> Column:
            doubled = F.substring(digits, i, F.lit(1)).cast("int") * (2 - i % 2)
            return a + doubled - F.when(doubled > 9, 9).otherwise(0)

        return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0

    return let(F.reverse(_digits(match)), lambda d: F.length(d).between(12, 19) & F.when(F.length(d).between(12, 19), total(d)).otherwise(False))


def _mod_97(match: Column) -> Column:
    """The first four characters go last, letters count from 10, and the number leaves 1 modulo 97."""

    def rest(code: Column) -> Column:
        def add(a: Column, i: Column) -> Column:
            c = F.ascii(F.substring(code, i, F.lit(1)))
            return F.when(c >= 65, (a * 100 + c - 55) % 97).otherwise((a * 10 + c - 48) % 97)

        return F.aggregate(F.sequence(F.lit(1), F.length(code)), F.lit(0), add) == 1

    return let(F.regexp_replace(match, " ", ""), lambda x: rest(F.concat(F.substring(x, 5, 40), F.substring(x, 1, 4))))


def _octets(match: Column) -> Column:
    return match.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.|$)){4}$")


#: Characters of an IBAN by its country code, which tell where it ends when more text follows.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "AX DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE GG IE IM JE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(
    rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_LENGTHS.items()
)

KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), 0.9, "mail|contact"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets, 0.6, r"\bip\b|host|server|address"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _luhn, 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15), 0.7, "phone|call|tel|mobile"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])", _mod_97, 0.9, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: ~m.rlike("^(000|666|9)|-00-|-0000$"), 0.3, r"\bssn\b|social security"),
)


def _blocks(n: Column) -> Column:
    """The first index of each block of ``n`` items.

    Spark copies an array to append to it, and counts a text's characters to cut
    it. Work in blocks, each with its own array or piece of text, keeps both
    cheap for texts with very many matches.
    """
    return F.sequence(F.lit(0), n - 1, F.lit(BLOCK))


def _block(first: Column, n: Column) -> Column:
    """The indexes of the block that begins with ``first``."""
    return F.sequence(first, F.least(first + BLOCK, n) - 1)


def _spans(text: Column, order: int, kind: Kind) -> Column:
    """Confirmed spans of one kind, in order: ``start, place, kind, end, score``."""

    def placed(found: Column, gaps: Column) -> Column:
        """Starts follow from the lengths of the matches and of what lies between them, and so do the characters before."""
        none = F.array().cast("array<struct<start:int,end:int,match:string,before:string>>")

        def add(a: Column, i: Column) -> Column:
            start = a["at"] + F.length(F.get(gaps, i))
            end = start + F.length(F.get(found, i))
            before = F.right(F.concat(a["tail"], F.get(gaps, i)), F.lit(CONTEXT_CHARS))
            match = F.struct(start.alias("start"), end.alias("end"), F.get(found, i).alias("match"), before.alias("before"))
            tail = F.right(F.concat(a["tail"], F.get(gaps, i), F.get(found, i)), F.lit(CONTEXT_CHARS))
            return F.struct(end.alias("at"), tail.alias("tail"), F.concat(a["out"], F.array(match)).alias("out"))

        def add_block(a: Column, first: Column) -> Column:
            start = F.struct(a["at"].alias("at"), a["tail"].alias("tail"), none.alias("out"))
            return let(F.aggregate(_block(first, F.size(found)), start, add), lambda x: F.struct(
                x["at"].alias("at"), x["tail"].alias("tail"), F.concat(a["blocks"], F.array(x["out"])).alias("blocks")))

        zero = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), F.array().cast(
            "array<array<struct<start:int,end:int,match:string,before:string>>>").alias("blocks"))
        return F.aggregate(_blocks(F.size(found)), zero, add_block, lambda a: F.flatten(a["blocks"]))

    def scored(x: Column) -> Column:
        score = F.lit(kind.score) + F.when(F.lower(x["before"]).rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(x["start"].alias("start"), F.lit(order).alias("place"), F.lit(kind.name).alias("kind"), x["end"].alias("end"), F.least(score, F.lit(1.0)).alias("score"))

    none = F.array().cast("array<struct<start:int,place:int,kind:string,end:int,score:double>>")
    return let(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
        lambda found: F.when(F.size(found) == 0, none).otherwise(
            let(F.split(text, kind.pattern, -1), lambda gaps: F.filter(
                F.transform(F.filter(placed(found, gaps), lambda x: kind.confirm(x["match"])), scored), lambda x: x["score"] >= MIN_SCORE))
        ),
    )


def find_personal_data(documents: DataFrame, text: str = "text", to: str = "personal_data") -> DataFrame:
    """Add an array of spans ``start, place, kind, end, score``, ordered by start, then kind as listed.

    Matches of one kind do not overlap; those of different kinds may. Null and
    empty texts have none. An existing column ``to`` is replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    return documents.withColumn(to, F.array_sort(F.concat(*(_spans(content, i, k) for i, k in enumerate(KINDS)))))


def mask_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Put the kind in brackets, such as ``[email]``, in place of each span; overlapping spans become one.

    All other columns and null texts stay as they are.
    """
    value = F.col(text)

    def masked(spans: Column) -> Column:
        def add_block(a: Column, first: Column) -> Column:
            def add(part: Column) -> Callable[[Column, Column], Column]:
                def step(b: Column, i: Column) -> Column:
                    x = F.get(spans, i)
                    before = F.substring(part, b["at"] - a["at"] + 1, x["start"] - b["at"])
                    return F.struct(
                        F.greatest(b["at"], x["end"]).alias("at"),
                        F.when(x["start"] >= b["at"], F.concat(b["out"], F.array(before, F.concat(F.lit("["), x["kind"], F.lit("]"))))).otherwise(b["out"]).alias("out"),
                    )

                return step

            last = F.get(spans, F.least(first + BLOCK, F.size(spans)) - 1)
            start = F.struct(a["at"].alias("at"), F.array().cast("array<string>").alias("out"))
            done = let(F.substring(value, a["at"] + 1, last["start"] - a["at"]), lambda part: F.aggregate(_block(first, F.size(spans)), start, add(part)))
            return let(done, lambda b: F.struct(b["at"].alias("at"), F.concat(a["out"], F.array(F.array_join(b["out"], ""))).alias("out")))

        zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
        return F.aggregate(_blocks(F.size(spans)), zero, add_block, lambda a: F.concat(F.array_join(a["out"], ""), F.substring(value, a["at"] + 1, F.length(value))))

    found = find_personal_data(documents, text, "_spans")
    return found.withColumn(text, F.when(F.size("_spans") > 0, masked(F.col("_spans"))).otherwise(value)).drop("_spans")
