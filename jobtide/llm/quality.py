"""Quality rules for documents: a table of thresholds compiled into one projection.

Every measure is a column expression over the whole text, so the verdict is
computed in one pass over the documents without a shuffle or a user function.
A word is a run of characters other than ASCII white space.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"

# Common function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for it as was with be by on not he she are this or from at have "
    "le la les de des du et en un une que qui est dans pour par sur avec au ne pas ce il "
    "der die das und ist von zu mit den dem ein eine nicht sich auf für als auch im "
    "el los las del y una por con para se no es lo su al como más"
).split()


@dataclass(frozen=True)
class Rule:
    """A measure and the range, ends included, that an acceptable document keeps to."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


# Ratios are shares of the document's words, or of its lines where the name says so.
DEFAULT_RULES = (
    Rule("length", "n_words", low=50),
    Rule("repetition", "repeat_ratio", high=0.5),
    Rule("word_length", "mean_word_chars", low=2.0, high=15.0),
    Rule("symbols", "symbol_ratio", high=0.2),
    Rule("shouting", "exclamation_ratio", high=0.3),
    Rule("stop_words", "stop_word_ratio", low=0.02),
    Rule("line_copies", "dup_line_ratio", high=0.5),
)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def _repeated_window_words(words: Column, width: int = 3) -> Column:
    """Words inside any window of ``width`` words that occurs twice or more.

    Windows are compared by their hashes. Most texts repeat none, which a
    count of distinct hashes settles. For the others the hashes are sorted
    with their positions, so equal ones are neighbours; the positions of
    repeated windows then cover ``width`` words each, less where the next one
    overlaps.
    """

    def repeats(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(placed, lambda s: _let(starts(s), covered))

    def starts(s: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(p, i + 1) - x, F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - width),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]),
    )
    found = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(repeats(h)))
    return F.when(F.size(words) > width, found).otherwise(0).cast("long")


def measures(docs: DataFrame, text: str = "text", prefix: str = "") -> DataFrame:
    """Add the measures that rules may name, as columns ``prefix`` + name.

    A null text counts as empty: all counts are 0, and ratios are 0 too.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    col = lambda name: F.col(prefix + name)
    ratio = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    words, lines = prefix + "words", prefix + "lines"
    out = docs.withColumns(
        {
            words: F.array_remove(F.split(content, SPACE + "+"), ""),
            lines: F.filter(F.split(content, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        }
    )
    out = out.withColumns(
        {
            prefix + "n_words": F.size(words).cast("long"),
            prefix + "word_chars": F.length(F.array_join(words, "")).cast("long"),
            prefix + "n_symbols": F.regexp_count(content, F.lit("[#*$%&|<>]")).cast("long"),
            prefix + "n_exclamations": F.regexp_count(content, F.lit("!")).cast("long"),
            prefix + "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"),
            prefix + "n_lines": F.size(lines).cast("long"),
            prefix + "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            prefix + "n_repeat_words": _repeated_window_words(F.col(words)),
        }
    )
    return out.withColumns(
        {
            prefix + "mean_word_chars": ratio(col("word_chars"), col("n_words")),
            prefix + "symbol_ratio": ratio(col("n_symbols"), col("n_words")),
            prefix + "exclamation_ratio": ratio(col("n_exclamations"), col("n_words")),
            prefix + "stop_word_ratio": ratio(col("n_stop_words"), col("n_words")),
            prefix + "dup_line_ratio": ratio(col("n_dup_lines"), col("n_lines")),
            prefix + "repeat_ratio": ratio(col("n_repeat_words"), col("n_words")),
        }
    ).drop(words, lines)


def failed_rules(rules: tuple[Rule, ...] = DEFAULT_RULES, prefix: str = "") -> Column:
    """Names of the rules a measured document breaks, as one array column."""
    checks = []
    for r in rules:
        value = F.col(prefix + r.measure)
        bad = F.lit(False)
        if r.low is not None:
            bad = bad | (value < r.low)
        if r.high is not None:
            bad = bad | (value > r.high)
        checks.append(F.when(bad, F.lit(r.name)))
    return F.array_compact(F.array(*checks))


def assess(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, text: str = "text") -> DataFrame:
    """Every document with its measures, ``failed`` (names of broken rules) and ``kept``."""
    return measures(docs, text).withColumn("failed", failed_rules(rules)).withColumn("kept", F.size("failed") == 0)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, text: str = "text") -> DataFrame:
    """The documents that break no rule, with their own columns only.

    Measures live under a prefix that no column of ``docs`` starts with, so
    columns of any name pass through untouched.
    """
    prefix = "_q_"
    while any(c.lower().startswith(prefix) for c in docs.columns):
        prefix = "_" + prefix
    # As a generated column the verdict is computed once; a plain filter would be moved below the measures and repeat them all.
    good = F.explode(F.array(F.size(failed_rules(rules, prefix)) == 0)).alias(prefix + "good")
    return measures(docs, text, prefix).select(*[F.col(f"`{c}`") for c in docs.columns], good).where(F.col(prefix + "good")).drop(prefix + "good")


def document_quality(documents: DataFrame) -> DataFrame:
    """Per document: its counts, whether it is too short or repetitive, and the verdict of all rules."""
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return assess(documents.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (F.col("kept") & ~base).alias("kept"), "failed",
    )
