"""Clean documents line by line, then reject those that lose too much.

Lines of navigation, boilerplate or stray marks are removed first; a document is judged
by what is left of it. Everything is a Spark expression over a row, so no document is
taken apart into rows or shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
#: Marks that running text uses seldom; a line with many is a menu, a table or noise.
MARKS = "#*$%&|<>!^~=_{}[]\\»›•·"
BOILERPLATE = (
    r"(?i)(all rights reserved|accept (all )?cookies|cookie (policy|settings)|privacy policy|terms of (use|service)"
    r"|enable javascript|click here|read more|sign (in|up)\b|log ?in\b|subscribe|share (this|on)|follow us|skip to (main )?content)"
)

#: A short line of bare words, such as a menu has: four words and 40 characters at most.
_WORD = r"[\p{L}\p{M}\p{N}&'’\-]*+"
_MENU_LINE = (
    rf"(?=[^\n]{{1,40}}+(?:\n|\z))(?=[^\n]*\p{{L}})[\x20\t]*+[\p{{L}}\p{{N}}]{_WORD}(?:[\x20\t]++(?=[^\s]){_WORD}){{0,3}}+[\x20\t\r]*+(?=\n|\z)"
)
#: Three or more menu lines on end are navigation, unless a line with a colon announces
#: them as a list; the first group holds such a list. Possessive, so long runs need no stack.
MENU_RUNS = rf"((?:\A|\n)[^\n]*[:：][\x20\t\r]*(?:\n{_MENU_LINE})++)|(?:(?:\A|\n){_MENU_LINE}){{3,}}+"
#: Marks that end or divide sentences. Scripts that write sentences without any count as such.
SENTENCE_MARKS = r"[.,;:?!…。，、！？；：؟،۔।॥።\u0E00-\u0EFF\u0F00-\u0FFF\u1000-\u109F\u1780-\u17FF]"
#: So many words without a sentence mark are a list of terms. Wrapped prose has shorter lines.
UNBROKEN_WORDS = 30

MIN_WORDS = 50
MOST_REPEATED = 50
MOST_MARKS = 7
SHORT_LINE = 200
MOST_LOST = 40


def _items(mark: str, least: int) -> str:
    """Pattern of a line that is nothing but short items, with so many marks between them at least."""
    word = rf"(?!{mark}(?:\s|\z))[^\s.?!…|»›•·]++"
    item = rf"{word}(?:\s++{word}){{0,4}}+"
    return rf"\A\s*+(?:{mark}\s*+)?+{item}(?:\s*+{mark}\s*+{item}){{{least},}}+\s*+(?:{mark}\s*+)?+\z"


#: Bars and bullets divide items; a lone slash or angle may also stand in a title or formula.
SHORT_ITEMS = f"{_items('[|»›•·]', 1)}|{_items('[/>]', 2)}"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Use a value several times in an expression but work it out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def _count(text: Column, characters: str) -> Column:
    """How many characters of a text are among the given ones."""
    listed = "".join(f"\\{c}" for c in characters)
    return F.length(F.regexp_replace(text, f"[^{listed}]+", ""))


def repeated_words(of: Column) -> Column:
    """How many words stand in a run of three words that the text has twice or more.

    Runs are hashed, with their place in the low bits, and sorted: equal runs then lie
    side by side. The bits left for the hash make a chance match next to impossible.
    """

    def count(w: Column) -> Column:
        bits = F.length(F.bin(F.size(w)))

        def left(x: Column) -> Column:
            return F.call_function("shiftleft", x, bits)

        def run(x: Column) -> Column:
            return F.call_function("shiftrightunsigned", x, bits)

        runs = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: left(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))).bitwiseOR(i.cast("long")),
        )
        found = _let(
            F.sort_array(runs),
            lambda s: F.filter(
                s,
                lambda x, k: F.coalesce(run(x) == run(F.get(s, k - 1)), F.lit(False))
                | F.coalesce(run(x) == run(F.get(s, k + 1)), F.lit(False)),
            ),
        )
        places = F.sort_array(F.transform(found, lambda x: x.bitwiseAND(left(F.lit(1).cast("long")) - 1)))
        new = _let(places, lambda p: F.transform(p, lambda x, k: F.least(F.lit(3).cast("long"), x - F.coalesce(F.get(p, k - 1), F.lit(-3)))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda a, x: a + x)

    return F.when(F.size(of) >= 4, count(of)).otherwise(F.lit(0).cast("long"))


def line_passes(line: Column) -> Column:
    """Whether a line may be running text: not a menu, a table, boilerplate or noise.

    Only short lines are taken for boilerplate; a paragraph may well speak of cookies.
    Headings and items of lists need no sentence marks, but long lines do.
    """
    unbroken = ~line.rlike(SENTENCE_MARKS) & (F.size(words(line)) >= UNBROKEN_WORDS)
    return (
        (100 * _count(line, MARKS) <= MOST_MARKS * F.length(line))
        & ~((F.length(line) <= SHORT_LINE) & line.rlike(BOILERPLATE))
        & ~line.rlike(SHORT_ITEMS)
        & ~unbroken
    )


def passing_lines(lines: Column) -> Column:
    """The lines of an array that are running text, its headings or its lists."""
    rest = F.split(F.regexp_replace(F.array_join(lines, "\n"), MENU_RUNS, "$1"), "\n")
    return F.filter(rest, lambda x: (x != "") & line_passes(x))


def clean_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the cleaned text and the figures it is judged by to every row of ``docs``.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier one), ``n_repeat_words``, ``base_failed``
    (too short, or most words in repeated runs), ``clean_text`` (the lines that pass) and
    ``kept`` (whether the document stays: no base failure, and the lines that pass hold at
    least 60 percent of its characters). Null texts count as empty and are not kept.
    Columns of these names are replaced.
    """
    full = F.coalesce(F.col(text), F.lit(""))
    of_words = _let(
        words(F.col(text)),
        lambda w: F.struct(F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), repeated_words(w).alias("repeated")),
    )
    of_lines = _let(
        F.filter(F.split(full, "\n"), lambda x: x.rlike(NOT_SPACE)),
        lambda x: F.struct(
            (F.size(x) - F.size(F.array_distinct(x))).alias("repeated"),
            F.length(F.array_join(x, "\n")).alias("chars"),
            F.array_join(passing_lines(x), "\n").alias("clean"),
        ),
    )
    rows = docs.withColumns({"_words": of_words, "_lines": of_lines, "n_symbols": _count(full, SYMBOLS).cast("long")}).withColumns(
        {
            "n_words": F.col("_words.n").cast("long"),
            "word_chars": F.col("_words.chars").cast("long"),
            "n_dup_lines": F.col("_lines.repeated").cast("long"),
            "n_repeat_words": F.col("_words.repeated"),
            "clean_text": F.col("_lines.clean"),
        }
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    enough = 100 * F.length("clean_text") >= (100 - MOST_LOST) * F.col("_lines.chars")
    return rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & enough).drop("_words", "_lines")
