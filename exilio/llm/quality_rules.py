"""Quality rules for documents, run as a cascade that stops at the first rule a document fails.

All rules are column expressions. Which rule runs first doesn't change the
verdict, only the cost. So each rule is timed on a sample and its rejections
counted, and rules run in the order of rejections per second.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exilio.sources.lake import materialize

_SPACES = " \t\n\x0b\x0c\r"
#: Most rows of the sample that rules are timed on.
SAMPLE_ROWS = 2000


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and wherever ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Runs of characters other than the space and U+0009 to U+000D; none for a null text."""
    spaced = F.translate(F.coalesce(text, F.lit("")), _SPACES[1:], " " * 5)
    return F.array_remove(F.split(spaced, " "), "")


def repeated_words(listed: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more, the first included.

    Windows are told apart by 64-bit hashes within one text.
    """
    def covered(windows: Column) -> Column:
        ordered = F.array_sort(windows)

        def starts(rows: Column) -> Column:
            same = F.filter(rows, lambda x, i: (
                (F.get(rows, i - 1)["h"] == x["h"]) | (F.get(rows, i + 1)["h"] == x["h"])))
            return bound(F.sort_array(F.transform(same, lambda x: x["i"])), lambda at: F.aggregate(
                F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))),
                F.lit(0), lambda total, x: total + x))

        return bound(ordered, starts)

    def windows(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(
            F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
        return bound(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
            covered(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))))

    return bound(listed, lambda w: F.when(F.size(w) < 4, F.lit(0)).otherwise(windows(w)))


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                     lambda x: F.length(F.translate(x, _SPACES, "")) > 0)
    return bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and the counts that rules refer to. A null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = bound(words(text), lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    return docs.select("doc_id", text.alias("text"), counted.alias("_counted")).select(
        "doc_id", "text", F.col("_counted.n_words").cast("long").alias("n_words"),
        F.length(F.translate("text", _SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        F.col("_counted.n_repeat_words").cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    """Too short, or over half of the words repeated in windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rules() -> dict[str, Column]:
    """Each rule by name: true if a document fails it. They refer to the columns of :func:`measures`."""
    letters = F.length(F.regexp_replace("text", r"[^\p{L}]+", ""))
    return {
        "mean_word_length": (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words")),
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "duplicate_lines": 2 * F.col("n_dup_lines") > F.size(F.split("text", "\n")),
        "letters": 100 * letters < 60 * F.col("word_chars"),
        "ellipsis_lines": F.size(F.filter(F.split("text", "\n"), lambda x: F.rtrim(x).endswith("...")
                                          | F.rtrim(x).endswith("…"))) * 10 > 3 * F.size(F.split("text", "\n")),
        "braces": 20 * (F.length("text") - F.length(F.translate("text", "{}", ""))) > F.col("n_words"),
    }


def rule_order(measured: DataFrame, failed: Mapping[str, Column], rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules, most rejections per second first, by a sample of at most ``rows`` rows."""
    sample = materialize(measured.limit(rows))
    rates = {}
    for name, rule in failed.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule)).first()[0]
        rates[name] = (rejected + 0.5) / (time.perf_counter() - began)
    return sorted(rates, key=lambda name: -rates[name])


def cascade(failed: Mapping[str, Column], order: Sequence[str]) -> Column:
    """True if no rule rejects a row. Later rules are not evaluated once one has."""
    verdict = F.when(base_failed(), False)
    for name in order:
        verdict = verdict.when(failed[name], False)
    return verdict.otherwise(True)


def judged(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` for every row of ``docs``.

    Null and empty texts have no words and fail. Repeated rows come back repeated.
    """
    measured, failed = measures(docs), rules()
    order = rule_order(measures(docs.limit(SAMPLE_ROWS)), failed)
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           base_failed().alias("base_failed"), cascade(failed, order).alias("kept"))
