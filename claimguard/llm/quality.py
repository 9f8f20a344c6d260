"""Document quality: text statistics and a short-circuit cascade of reject rules, in Spark expressions.

A document is rejected by the first rule that fires. All rules give the same
verdict in any order, so the order is chosen for speed: every rule is timed on a
sample of the documents, and the rules run by rejected documents per second.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimguard.llm.components import written

BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
ADDED = ("rejected_by", "kept")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def letters_of(text: Column) -> Column:
    """The letters of ``text`` in any script, without what stands between them."""
    return F.regexp_replace(text, r"\P{L}+", "")


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    return let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def repeated_words(words: Column) -> Column:
    """Words inside runs of WINDOW words that the text holds twice or more, the first time included."""

    def covered(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda value, at: F.struct(value.alias("run"), at.alias("at"))))

        def twins(runs: Column) -> Column:
            same = lambda run, k: F.coalesce(F.get(runs, k)["run"] == run["run"], F.lit(False))
            return F.filter(runs, lambda run, k: same(run, k - 1) | same(run, k + 1))

        places = F.sort_array(F.transform(let(ranked, twins), lambda run: run["at"]))
        start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
        step = lambda done, at: F.struct((done["words"] + F.least(F.lit(WINDOW), at - done["last"])).alias("words"), at.alias("last"))
        return F.aggregate(places, start, step, lambda done: done["words"])

    def of_hashes(hashes: Column) -> Column:
        shifted = [F.slice(hashes, k + 1, F.size(hashes) - WINDOW + 1) for k in range(WINDOW)]
        runs = F.transform(F.arrays_zip(*shifted), lambda run: F.xxhash64(run))
        # Most texts repeat nothing, which a set tells faster than a sort.
        repeats = let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))
        return F.when(F.size(hashes) <= WINDOW, 0).otherwise(repeats)

    return let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def statistics(text: Column) -> Column:
    """Struct of ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (long); null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return let(
        words_of(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
            count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
            repeated_lines(text).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )


def _words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD))


#: Reject rules over a non-null text.
RULES: dict[str, Callable[[Column], Column]] = {
    # More than one symbol for ten words: markup remains, tables, encoded data.
    "symbols": lambda t: 10 * count_of(t, SYMBOLS) > _words(t),
    # Mostly capitals, among the letters of all scripts.
    "capitals": lambda t: let(letters_of(t), lambda letters: 2 * F.length(F.regexp_replace(letters, r"\P{Lu}+", "")) > F.length(letters)),
    # An exclamation mark for every third word.
    "exclamations": lambda t: 3 * count_of(t, "!") > _words(t),
    # More than half of the lines repeat an earlier one.
    "repeated_lines": lambda t: 2 * repeated_lines(t) > F.size(F.split(t, "\n", -1)),
    # More than every fifth word repeats the word before it.
    "stutter": lambda t: let(
        words_of(t), lambda words: 5 * F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1))) > F.size(words)
    ),
}


def order_rules(docs: DataFrame, rules: Mapping[str, Callable[[Column], Column]] = RULES, sample_rows: int = 2000) -> list[str]:
    """Rule names, the one that rejects most documents per second first.

    Measured on about ``sample_rows`` documents drawn at random; the order
    changes only the time that a verdict takes, never the verdict.
    """
    total = docs.count()
    fraction = min(1.0, sample_rows / max(total, 1))
    sample = written(docs.select(F.coalesce("text", F.lit("")).alias("text")).sample(fraction, seed=1), "sample")
    value = {}
    for name, rule in rules.items():
        begun = time.perf_counter()
        rejected = sample.agg(F.count(F.when(rule(F.col("text")), 1))).first()[0]
        value[name] = rejected / (time.perf_counter() - begun)
    return sorted(rules, key=lambda name: (-value[name], name))


def judge_quality(docs: DataFrame, rules: Mapping[str, Callable[[Column], Column]] = RULES, sample_rows: int = 2000) -> DataFrame:
    """Add ``rejected_by`` (the rule that rejected the text, else null) and ``kept`` to ``docs``.

    Existing columns of these names are replaced. A null text counts as empty;
    no rule rejects an empty text. Where several rules would reject a document,
    which of them is named depends on their order.
    """
    text = F.coalesce("text", F.lit(""))
    verdict = F.lit(None).cast("string")
    for name in reversed(order_rules(docs, rules, sample_rows)):
        verdict = F.when(rules[name](text), F.lit(name)).otherwise(verdict)
    return docs.drop(*ADDED).withColumn("rejected_by", verdict).withColumn("kept", F.col("rejected_by").isNull())
