"""Quality rules for texts, compiled into one Spark projection.

The rules are a table of ``(measure, lowest, highest)``. ``verdict`` turns
the table into a single Boolean column over the measures of a text: word and
text length, symbols per word, the share of stop words and the share of
repeated lines. All of it is built-in Spark expressions without any user
function, and no row needs another, so the work is one scan without a
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.llm.common import let

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with a in is it for as was on are by this from or an at not "
    "der die das und ist von mit für auf im den dem des ein eine nicht sich auch als zu in "
    "le la les de des du et est un une que qui dans pour sur par pas au avec il elle "
    "el la los las de del y es un una que en por con para se no su al lo como más o"
).split()

# A text is kept when every measure lies within its bounds (both included; None is open).
RULES: tuple[tuple[str, float | None, float | None], ...] = (
    ("n_words", 10, None),
    ("mean_word_chars", 2.0, 15.0),
    ("symbols_per_word", None, 0.3),
    ("stop_word_share", 0.02, None),
    ("repeated_line_share", None, 0.5),
)


def words_of(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def window_hashes(words: Column, window: int = WINDOW) -> Column:
    """A 64-bit hash of every run of ``window`` words; ``words`` holds the words' hashes."""
    starts = F.when(F.size(words) >= window, F.sequence(F.lit(0), F.size(words) - window))
    return F.coalesce(F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)])),
                      F.array().cast("array<bigint>"))


def repeated_window_words(windows: Column, window: int = WINDOW) -> Column:
    """How many words stand in a run of words that the text holds twice or more.

    ``windows`` are the runs' hashes in the text's order. The work grows as
    n log n for n words, and texts without a repeat skip the sort.
    """
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, j: F.least(
            F.lit(window), F.coalesce(F.get(starts, j + 1) - p, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeated(ordered: Column) -> Column:
        same = F.filter(ordered, lambda x, j: F.coalesce(x["h"] == F.get(ordered, j - 1)["h"], F.lit(False))
                        | F.coalesce(x["h"] == F.get(ordered, j + 1)["h"], F.lit(False)))
        return let(F.sort_array(F.transform(same, lambda x: x["i"])), covered)

    numbered = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return (F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0)
            .otherwise(let(F.sort_array(numbered), repeated)).cast("long"))


def measures(text: Column, words: Column, windows: Column) -> dict[str, Column]:
    """The counts that the rules' ratios are made of."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    listed = sorted({form for w in STOP_WORDS for form in (w, w.capitalize(), w.upper())})
    stop = F.filter(words, lambda w: w.isin(listed))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_stop_words": F.size(stop).cast("long"),
        "n_repeat_words": repeated_window_words(windows),
    }


def ratios() -> dict[str, Column]:
    """The measures that rules can name, from the counts of ``measures``.

    The share of stop words counts one more than the text has, so that short
    texts don't fail by chance.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "n_words": F.col("n_words"),
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": (F.col("n_stop_words") + 1) / words,
        "repeated_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }


def verdict(rules: Sequence[tuple[str, float | None, float | None]] = RULES) -> Column:
    """Compile a threshold table into one Boolean column."""
    named = ratios()
    tests = [named[name] >= low for name, low, _ in rules if low is not None]
    tests += [named[name] <= high for name, _, high in rules if high is not None]
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def judge(docs: DataFrame, rules: Sequence[tuple[str, float | None, float | None]] = RULES,
          key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and the rules' verdict for every text of ``docs``.

    Returns ``doc_id``, the counts of ``measures``, ``base_failed`` (fewer
    than ten words, or more than a fifth of them in repeated five-word
    windows) and ``kept`` (passes the base test and every rule). A NULL or
    blank text has no words and is not kept. Repeated rows are judged each
    on its own; other columns of ``docs`` are not read.
    """
    chosen = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    prepared = (chosen.withColumn("words", words_of(F.col("text")))
                .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
                .withColumn("windows", window_hashes(F.col("hashes"))))
    counts = measures(F.col("text"), F.col("words"), F.col("windows"))
    counted = prepared.select("doc_id", *[c.alias(n) for n, c in counts.items()])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))
