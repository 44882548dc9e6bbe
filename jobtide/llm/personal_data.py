"""Find and mask personal data in texts with column expressions only.

Regular expressions propose spans, validators (number ranges, digit counts,
the Luhn and mod-97 checksums) confirm them, and words just before a span
raise its score. Confirmed e-mail addresses, IP addresses, card numbers and
international phone numbers are always reported; account numbers and local
phone numbers only when their score reaches the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:long,stop:long,score:double>"
CONTEXT_CHARS = 40


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` is a Java expression whose matches cannot be lengthened or
    moved by backtracking (possessive repeats, runs entered at their start),
    so long runs cost linear time. ``needs`` is a cheap test that a text
    without any match fails. ``context`` names words that raise the score.
    """

    name: str
    pattern: str
    needs: str
    score: float
    context: str
    always: bool = True


KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@", 0.9, r"mail|contact|write|kontakt|correo|courriel",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", 0.6, r"\bip\b|address|host|server|adresse"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){12}", 0.8, r"card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.7, r"phone|call|tel|mobile|fax"),
    Kind(
        "iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
        r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]", 0.8, r"iban|account|bank|konto|compte|cuenta", always=False,
    ),
    Kind(
        "local_phone", r"(?<![0-9+)(.\x20-])\x20?\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        r"[0-9]{3}[\x20.-][0-9]{4}", 0.3, r"phone|call|tel|mobile|fax", always=False,
    ),
)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod97(match: Column) -> Column:
    """Remainder of an account number: country and check digits moved last, letters as 10 to 35."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    code = lambda c: F.ascii(c)
    return F.aggregate(
        F.array_remove(F.split(turned, ""), ""),
        F.lit(0),
        lambda a, c: F.when(code(c) >= 65, (a * 100 + code(c) - 55) % 97).otherwise((a * 10 + code(c) - 48) % 97),
    )


def _confirmed(kind: str, match: Column) -> Column:
    digits = _digits(match)
    if kind == "ip":
        part = lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (
            F.coalesce(F.ltrim(p, F.lit("0")).try_cast("int"), F.lit(0)) <= 255
        )
        return F.forall(F.split(match, r"\."), part)
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return _mod97(match) == 1
    return F.lit(True)


def _spans(text: Column, kind: Kind, threshold: float) -> Column:
    """Confirmed spans of one kind, in order; positions count code points, the end is exclusive.

    Splitting at the pattern gives the text between the matches, so running
    sums of both lengths give every position.
    """
    found = F.arrays_zip(
        F.transform(F.split(text, kind.pattern, -1), lambda x: F.length(x)).alias("gap"),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match"),
    )
    placed = F.aggregate(
        F.filter(found, lambda x: x["match"].isNotNull()),
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<struct<start:long,match:string>>").alias("out")),
        lambda a, x: F.struct(
            (a["at"] + x["gap"] + F.length(x["match"])).alias("at"),
            F.concat(a["out"], F.array(F.struct((a["at"] + x["gap"]).alias("start"), x["match"].alias("match")))).alias("out"),
        ),
        lambda a: a["out"],
    )
    confirmed = F.filter(placed, lambda x: _confirmed(kind.name, x["match"]))
    before = lambda x: F.substring(
        text, F.greatest(x["start"] - CONTEXT_CHARS + 1, F.lit(1)).cast("int"), F.least(x["start"], F.lit(CONTEXT_CHARS)).cast("int")
    )
    scored = F.transform(
        confirmed,
        lambda x: F.struct(
            F.lit(kind.name).alias("kind"),
            x["start"].alias("start"),
            (x["start"] + F.length(x["match"])).alias("stop"),
            (F.lit(kind.score) + F.when(F.lower(before(x)).rlike(kind.context), 0.4).otherwise(0.0)).alias("score"),
        ),
    )
    if not kind.always:
        scored = F.filter(scored, lambda x: x["score"] >= threshold)
    return F.when(text.rlike(kind.needs), scored).otherwise(F.array().cast(f"array<{SPAN}>"))


def personal_spans(text: Column, kinds: tuple[Kind, ...] = KINDS, threshold: float = 0.6) -> Column:
    """All spans of personal data in a text, by kind in the given order, then by position.

    A null text counts as empty and gives an empty array.
    """
    content = F.coalesce(text.cast("string"), F.lit(""))
    return F.concat(*[_spans(content, k, threshold) for k in kinds])


def mask(text: Column, spans: Column) -> Column:
    """Replace each span by its kind in angle brackets; overlapping spans are masked as one.

    A null text stays null.
    """
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["stop"], s["kind"])))
    piece = lambda at, to: F.substring(text, (at + 1).cast("int"), F.greatest(to - at, F.lit(0)).cast("int"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(
            by_start,
            start,
            lambda a, s: F.struct(
                F.greatest(a["at"], s["stop"]).alias("at"),
                F.when(s["start"] < a["at"], a["out"])
                .otherwise(F.concat(a["out"], F.array(piece(a["at"], s["start"]), F.concat(F.lit("<"), s["kind"], F.lit(">")))))
                .alias("out"),
            ),
            lambda a: F.concat(F.array_join(a["out"], ""), F.substring(text, (a["at"] + 1).cast("int"), F.lit(2147483647))),
        )
    )


def mask_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with personal data in their text masked; other columns stay as they are."""
    name = "_spans"
    while name in (c.lower() for c in docs.columns):
        name = "_" + name
    found = docs.withColumn(name, personal_spans(F.col(text)))
    return found.withColumn(text, mask(F.col(text), F.col(name))).select(*docs.columns)


def document_personal_data(documents: DataFrame) -> DataFrame:
    """Per document: counts of each confirmed kind, all spans, and a digest of the always-reported ones."""
    found = documents.select("doc_id", personal_spans(F.col("text")).alias("found"))
    always = [k.name for k in KINDS if k.always]
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in always],
        F.sha2(written(F.filter("found", lambda s: s["kind"].isin(always))), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )
