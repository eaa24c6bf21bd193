"""Line-first cleaning of texts with SQL expressions only.

Each line is judged by punctuation, navigation and boilerplate rules; failing
lines are removed, and a text that loses too much of itself is rejected.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import SPACE, WORD

MIN_WORDS = 50
REPEAT_PERCENT = 50
# A text is rejected when its removed lines hold more than this share of its characters.
MAX_LOST = 0.5

SYMBOLS = r"[#*$%&|<>]"
# Lines of sites rather than of texts.
NAVIGATION = (r"(?i)^\W*(?:home|menu|search|login|log in|sign (?:in|up)|subscribe|share|next|previous|back to top"
              r"|read more|click here|skip to \w+|contact(?: us)?|about(?: us)?)\W*$")
SEPARATOR = r"\s[|»›>]\s"
BOILERPLATE = ("all rights reserved", "licensed under the", "released under the", "enable javascript",
               "this site uses cookies", "this website uses cookies", "lorem ipsum")
FILLER = r"(?i)^\W*lorem ipsum dolor\b"
LEGAL_LINKS = ("terms of use", "terms of service", "privacy policy", "cookie policy")
# Longer lines are paragraphs, which may hold such phrases as part of their prose.
SHORT_LINE = 100


def failing_line(line: Column) -> Column:
    """True for lines that are symbols, menus or boilerplate; short plain lines pass."""
    size = F.char_length(line)
    separators = F.regexp_count(line, F.lit(SEPARATOR))
    lower = F.lower(line)
    phrases = reduce(or_, [F.contains(lower, F.lit(phrase)) for phrase in BOILERPLATE])
    links = reduce(or_, [F.contains(lower, F.lit(phrase)) for phrase in LEGAL_LINKS])
    return ((F.regexp_count(line, F.lit(SYMBOLS)) * 10 > size) | ~line.rlike(r"[\p{L}\p{N}]")
            | ((size < SHORT_LINE) & (line.rlike(NAVIGATION) | line.rlike(r"(?i)^\W*(?:©|\(c\)|copyright\b)") | links | phrases))
            | ((separators >= 3) & (separators * 40 > size)) | line.rlike(FILLER))


def with_rules(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with word, symbol and repetition counts, ``cleaned`` text and the verdict ``kept``.

    Words are runs without ASCII white space.  ``n_repeat_words`` counts words in
    windows of three that occur twice or more, first occurrences included, and
    ``n_dup_lines`` lines with a word that equal an earlier line.  A text fails
    the base rules with under 50 words or more than half of them repeated.
    Null texts count as empty, and input columns of the same names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    first = docs.withColumns({
        "_hashes": F.transform(words, lambda word: F.xxhash64(word)),
        "_lines": lines,
        "word_chars": F.char_length(F.regexp_replace(text, SPACE, "")).cast("bigint"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint")})
    second = first.withColumns({
        "n_words": F.size("_hashes").cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "_windows": F.transform(F.slice("_hashes", 1, F.greatest(F.size("_hashes") - 2, F.lit(0))), lambda h, i: F.xxhash64(
            h, F.get("_hashes", i + 1), F.get("_hashes", i + 2))),
        "_good": F.filter("_lines", lambda line: ~failing_line(line))})
    # Only texts with a repeated window need the places of their windows.
    third = second.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    fourth = third.withColumn("_repeated", F.array_sort(F.transform(F.filter(
        "_sorted", lambda w, i: (w.h == F.get("_sorted", i - 1).h) | (w.h == F.get("_sorted", i + 1).h)),
        lambda w: w.i)))
    covered = F.aggregate(
        "_repeated", F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-3).alias("last")),
        lambda seen, i: F.struct((seen.n + F.least(i - seen["last"], F.lit(3))).alias("n"), i.alias("last")))
    fifth = fourth.withColumns({
        "n_repeat_words": F.coalesce(covered.n, F.lit(0)).cast("bigint"),
        "cleaned": F.array_join("_good", "\n")})
    before = F.aggregate("_lines", F.lit(0), lambda n, line: n + F.char_length(line))
    sixth = fifth.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (F.col("n_repeat_words") * 100 > F.col("n_words") * REPEAT_PERCENT),
        "lost": F.coalesce(1 - F.aggregate("_good", F.lit(0), lambda n, line: n + F.char_length(line))
                           / F.nullif(before, F.lit(0)), F.lit(0.0))})
    return (sixth.withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= MAX_LOST))
            .drop("_hashes", "_lines", "_windows", "_good", "_sorted", "_repeated"))
