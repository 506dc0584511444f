"""Document quality rules: one projection of built-in functions, compiled from a table of thresholds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

# The most frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it was on are with this by be from or an "
    "le la les de des du et un une en que qui dans pour est sur au par pas "
    "der die das und den von zu mit ein eine dem ist im für nicht auf sich "
    "el los las y del se con una por su para al lo es no"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a document only while ``least <= metric <= most``."""

    metric: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("n_words", least=10),
    Rule("mean_word_chars", least=2, most=15),
    Rule("symbols_per_word", most=0.1),
    Rule("shouts_per_word", most=0.5),
    Rule("stop_word_ratio", least=0.01),
    Rule("dup_line_ratio", most=0.5),
    Rule("repeat_word_ratio", most=0.2),
)


def _ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


def _repeat_words(placed: Column) -> Column:
    """Words in a five-word window found at least twice; ``placed``: sorted structs of digest and position of all windows."""
    # In sorted order equal windows are neighbours; get() gives NULL beyond the ends.
    repeated = F.filter(placed, lambda a, i: F.coalesce(a.h == F.get(placed, i + 1).h, F.lit(False))
                        | F.coalesce(a.h == F.get(placed, i - 1).h, F.lit(False)))
    return F.aggregate(
        F.sort_array(F.transform(repeated, lambda a: a.i)), F.struct(F.lit(0).cast("long").alias("n"), F.lit(-5).alias("last")),
        lambda s, i: F.struct((s.n + F.least(i - s.last, F.lit(5))).alias("n"), i.alias("last")), lambda s: s.n)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` as the struct ``doc`` beside the counts that the rules compare.

    Words are maximal runs of characters other than space and U+0009 to U+000D.
    A NULL text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.struct("*").alias("doc"), text.alias("text"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    counted = split.select(
        "doc", F.transform("words", lambda w: F.xxhash64(w)).alias("digests"),
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("[!?]")).cast("long").alias("n_shouts"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"))
    counts = [c for c in counted.columns if c != "digests"]
    windows = F.when(F.col("n_words") >= 5, F.transform(
        F.sequence(F.lit(0), F.size("digests") - 5), lambda i: F.xxhash64(*(F.get("digests", i + k) for k in range(5)))))
    placed = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    # Each step is used several times by the next, so Spark computes it once, in a projection of its own.
    return (counted.select(*counts, windows.alias("windows")).select(*counts, placed.alias("placed"))
            .select(*counts, F.coalesce(_repeat_words(F.col("placed")), F.lit(0).cast("long")).alias("n_repeat_words")))


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """The table of thresholds as one condition over the metrics."""
    metrics = {
        "n_words": F.col("n_words"),
        "mean_word_chars": _ratio("word_chars", "n_words"),
        "symbols_per_word": _ratio("n_symbols", "n_words"),
        "shouts_per_word": _ratio("n_shouts", "n_words"),
        # One more than found: a few words without a stop word prove nothing.
        "stop_word_ratio": (F.col("n_stop_words") + 1) / F.greatest("n_words", F.lit(1)),
        "dup_line_ratio": _ratio("n_dup_lines", "n_lines"),
        "repeat_word_ratio": _ratio("n_repeat_words", "n_words"),
    }
    kept = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            kept = kept & (metrics[rule.metric] >= rule.least)
        if rule.most is not None:
            kept = kept & (metrics[rule.metric] <= rule.most)
    return kept


def judge(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row as the struct ``doc``, with its counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 10 words, or more than a fifth of the words in
    repeated five-word windows. ``kept``: not so, and within all ``rules``. Empty and
    NULL texts fail. Nothing but built-in functions runs.
    """
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measure(docs, text_col).select("*", base.alias("base_failed"), (~base & verdict(rules)).alias("kept"))


def keep_good(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged."""
    judged = judge(docs, text_col, rules)
    # The one-element generator keeps the filter from being pushed below the counts, which would compute them anew.
    return judged.select(F.inline(F.array(F.struct("doc", "kept")))).where("kept").select("doc.*")
