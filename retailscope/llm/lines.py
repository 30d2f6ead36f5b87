"""Removal of passages that repeat across a corpus, in windows of three lines.

Lines are cut at sentence ends first, so a passage within one long line is
found too, and a changed word spares only the sentences around it. Every run
of three consecutive pieces is hashed, windows that occur more than once
anywhere in the corpus are found by counting the hashes, and all occurrences but
the first are removed. Windows overlap, so a long repeated passage is a row of
repeated windows whose pieces are merged before they are cut. Single pieces
that many documents share (a greeting, a rule) stay where their surroundings
differ. What is left keeps its line breaks.

Texts are cut and hashed once; the hashes are kept in a table. Only they are
shuffled to count the windows, and only windows that repeat are looked at again.
The texts move once, to meet the windows they lose. A window that a large part of
the corpus holds is counted where it is read, and its occurrences are not gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.llm.common import join_groups, let, stored

WINDOW = 3
WHITE = "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
SENTENCE_END = r"""(?=\s)(?<=[.!?…]|[.!?…]["'”’»)\]])(?=\s+\S)|(?<=[。！？])(?=\S)"""


def pieces(text: Column) -> Column:
    """The sentences of each line, in order: ``text``, number of the ``line`` and place ``nth`` in it.

    Nothing is left out: the pieces of a line put together are the line.
    """
    def sentences(line: Column, i: Column) -> Column:
        return F.transform(F.split(line, SENTENCE_END),
                           lambda s, n: F.struct(i.alias("line"), n.alias("nth"), s.alias("text")))

    return F.flatten(F.transform(F.split(text, "\n"), sentences))


def filled_places(found: Column) -> Column:
    """The positions of the pieces that hold more than white space."""
    return F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: F.btrim(F.get(found, i)["text"], F.lit(WHITE)) != "")


def window_hashes(text: Column, size: int = WINDOW) -> Column:
    """A 64-bit hash per run of ``size`` pieces, in order.

    Pieces are compared without white space at their ends, and blank ones
    are skipped. A text with fewer pieces is one window, a blank one none.
    """
    trimmed = F.transform(pieces(text), lambda piece: F.btrim(piece["text"], F.lit(WHITE)))
    hashes = F.transform(F.filter(trimmed, lambda piece: piece != ""), lambda piece: F.xxhash64(piece))

    def windows(held: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(held) - size, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(held, i + k) for k in range(size)]))

    return let(hashes, lambda held: F.when(F.size(held) > 0, windows(held)))


def joined_pieces(left: Column) -> Column:
    """The text of the pieces that are ``left``, in their lines; a line without any is gone."""
    def placed(piece: Column, i: Column) -> Column:
        goes_on = F.get(left, i - 1)["line"] == piece["line"]
        opening = F.when(piece["nth"] == 0, piece["text"]).otherwise(F.ltrim(piece["text"]))
        return F.when(goes_on, piece["text"]).when(i == 0, opening).otherwise(F.concat(F.lit("\n"), opening))

    return F.array_join(F.transform(left, placed), "")


def drop_repeated_windows(docs: DataFrame, size: int = WINDOW, key: str = "doc_id", text: str = "text",
                          removed: str = "removed_lines") -> DataFrame:
    """Cut later occurrences of repeated windows of lines from the texts of ``docs``.

    Returns every row of ``docs`` with the text shortened, and the number of
    lines that lost text to it (``removed``; a column of that name is
    replaced). Lines that lost all of it are gone. The first
    occurrence in the order of key, text hash and position stays. A text
    that consists of repeats only becomes empty; other texts are unchanged.

    Windows count as equal if their 64-bit hashes are, which is wrong for
    less than one in a million million. White space of any kind, as in a line
    that ends in a carriage return, makes no line differ and is no content.
    NULL and blank texts have no windows. NULL keys come first. Rows that
    share key and text count as one document and keep or lose the same
    lines.
    """
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.col("row")[key].alias("key"), F.xxhash64(F.col("row")[text]).alias("text_hash"))
    hashed = stored(rows.select("key", "text_hash", window_hashes(F.col("row")[text], size).alias("windows")))
    found = hashed.select("key", "text_hash", F.posexplode("windows").alias("at", "window"))
    place, spread = F.struct("key", "text_hash", "at"), F.xxhash64("text_hash", "at")

    common = stored(found.groupBy("window").agg(F.count("*").alias("times")).filter("times > 1"))
    repeated = stored(join_groups(found, common, ["window"], "times", spread).filter("times is not null"))
    firsts = stored(repeated.groupBy("window").agg(F.min(place).alias("original"), F.count("*").alias("held")))
    later = join_groups(repeated, firsts, ["window"], "held", spread).filter(~place.eqNullSafe(F.col("original")))
    cuts = later.groupBy(F.col("key").alias("cut_key"), F.col("text_hash").alias("cut_hash")).agg(
        F.collect_set("at").alias("windows"))

    def shortened(cut: Column) -> Column:
        """The text without the pieces of the document's repeated windows, and the number of lines that lost some."""
        def without(filled: Column) -> Column:
            last = F.size(filled) - 1
            covered = F.array_distinct(F.flatten(F.transform("windows", lambda i: F.sequence(
                F.get(filled, i), F.get(filled, F.least(i + size - 1, last))))))  # blank pieces in between go too
            lines = F.array_distinct(F.transform(covered, lambda i: F.get(cut, i)["line"]))
            left = F.array_except(F.sequence(F.lit(0), F.size(cut) - 1), covered)
            kept = let(F.transform(left, lambda i: F.get(cut, i)), joined_pieces)
            return F.struct(kept.alias("text"), F.size(lines).alias("lost"))

        return let(filled_places(cut), without)

    joined = rows.join(cuts, F.col("key").eqNullSafe(F.col("cut_key")) & (F.col("text_hash") == F.col("cut_hash")), "left")
    whole = F.struct(F.col("row")[text].alias("text"), F.lit(0).alias("lost"))
    result = F.when(F.col("windows").isNull(), whole).otherwise(let(pieces(F.col("row")[text]), shortened))
    # Filters are not pushed through a generator, so no caller's filter makes Spark split the text again.
    return joined.select("row", F.inline(F.array(result)).alias("new_text", "lost")).select(
        *[(F.col("new_text") if c == text else F.col("row")[c]).alias(c) for c in docs.columns if c != removed],
        F.col("lost").alias(removed))
