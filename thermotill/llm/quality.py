"""Document quality rules: a table of thresholds compiled into one Spark projection.

A rule names a ratio of two measured columns and the range in which a good
document lies.  `verdict` turns the whole table into a single boolean
expression.  All measures are built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = "[\\x20\\x09-\\x0D]+"
GAP_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MARKS = "!?"
WINDOW = 5

# Frequent function words of English, German, French, Spanish, Italian, Portuguese, Dutch and Polish.
STOP_WORDS = (
    "the of and to in a is that for it was on with as be at by this from are "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als "
    "de la le les et des en un une du dans que pour sur qui pas avec est au "
    "el los las y del se por con no una su para es lo "
    "il di che è non sono si per della ma "
    "o os as do da em um uma não com "
    "het een van op te zijn dat niet met "
    "i w na z się nie jest że do"
).split()


@dataclass(frozen=True)
class Rule:
    """A good document has low <= numerator / denominator <= high; it passes when the denominator is below min_base."""

    name: str
    numerator: str
    denominator: str
    low: float = 0.0
    high: float = float("inf")
    min_base: int = 1


RULES = (
    Rule("word length", "word_chars", "n_words", 2.0, 25.0),
    Rule("symbols per word", "n_symbols", "n_words", 0.0, 0.3),
    Rule("shouted marks per word", "n_marks", "n_words", 0.0, 0.5),
    Rule("stop words per word", "n_stop_words", "n_latin_words", 0.02, 0.95, 40),
    Rule("repeated lines", "n_dup_lines", "n_lines", 0.0, 0.5, 4),
)


def _repeated_words(words: Column) -> Column:
    """Words covered by WINDOW-word runs that occur at least twice in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        spots = F.sequence(F.lit(0), F.size(h) - F.lit(WINDOW))
        return F.transform(spots, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    def covered(w: Column) -> Column:
        # Sort (hash, place): equal windows become neighbours; keep their places, in order.
        pairs = F.array_sort(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return _let(pairs, lambda p: _let(
            F.array_sort(
                F.transform(
                    F.filter(
                        F.transform(
                            p,
                            lambda x, i: F.struct(
                                x["i"].alias("i"),
                                (
                                    F.coalesce(F.get(p, i - 1)["h"] == x["h"], F.lit(False))
                                    | F.coalesce(F.get(p, i + 1)["h"] == x["h"], F.lit(False))
                                ).alias("twice"),
                            ),
                        ),
                        lambda x: x["twice"],
                    ),
                    lambda x: x["i"],
                )
            ),
            lambda places: F.aggregate(
                F.transform(
                    places, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - x, F.lit(WINDOW)))
                ),
                F.lit(0).cast("long"),
                lambda total, x: total + x,
            ),
        ))

    def count(w: Column) -> Column:
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(w))

    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("long")).otherwise(
        _let(hashes, lambda h: _let(windows(h), count))
    )


def _let(value: Column, body) -> Column:
    """Evaluate value once and use it several times in body."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def measures(text: Column) -> Column:
    """A struct of all measured columns of one text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, WORD_GAP), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(GAP_CHARS)) != "")
    signs = F.regexp_replace(text, f"[^{SYMBOLS}{MARKS}]+", "")

    def features(w: Column, x: Column, s: Column, letters: Column) -> Column:
        n_marks = F.char_length(F.translate(s, SYMBOLS, "")).cast("long")
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(letters).cast("long").alias("word_chars"),
            (F.char_length(s) - n_marks).alias("n_symbols"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).alias("n_repeat_words"),
            F.size(x).cast("long").alias("n_lines"),
            n_marks.alias("n_marks"),
            F.size(F.filter(w, lambda y: F.lower(y).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
            # Stop words are listed for Latin script only; letters of other scripts take two bytes or more.
            F.when(2 * F.octet_length(letters) > 3 * F.char_length(letters), 0).otherwise(F.size(w)).cast("long").alias("n_latin_words"),
        )

    return _let(words, lambda w: _let(lines, lambda x: _let(signs, lambda s: _let(
        F.array_join(w, ""), lambda letters: features(w, x, s, letters)
    ))))


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean expression over the measured columns: every rule of the table holds."""

    def holds(rule: Rule) -> Column:
        base, top = F.col(rule.denominator), F.col(rule.numerator)
        good = top >= base * F.lit(rule.low)
        if rule.high != float("inf"):
            good = good & (top <= base * F.lit(rule.high))
        return (base < F.lit(rule.min_base)) | good

    return reduce(lambda a, b: a & b, [holds(rule) for rule in rules], F.lit(True))


def score_quality(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Measure every whole text and decide whether it is worth keeping.

    ``base_failed`` marks fewer than 10 words, or more than a fifth of the words
    in repeated 5-word runs; ``kept`` also needs every rule of the table.  Null,
    empty and blank texts have no words and are not kept.  Repeated rows are
    judged alike; other columns are ignored.
    """
    counted = documents.select(F.col(key), measures(F.col(text)).alias("_m")).select(key, "_m.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.select(
        key,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & verdict(rules)).alias("kept"),
    )
