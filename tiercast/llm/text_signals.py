"""Counts that tell prose from junk, from built-in expressions over whole texts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiercast.llm.frames import WORD_PATTERN, bind_once, split_words

REPEAT_WINDOW = 5


def compute_text_signals(text: Column) -> Column:
    """A generator that adds the counts of a non-null text as columns.

    ``n_words``, ``word_chars`` and ``n_lines`` count words, their code points and the lines with a
    word. ``n_symbols`` and ``n_capitals`` count characters. ``n_dup_lines`` are lines equal to an
    earlier one, ``n_echoes`` words equal to the one before, and ``n_repeat_words`` words in a
    five-word window that occurs more than once.

    Being a generator, it runs once per row however many later filters read the counts.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_echoes": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    parts = F.struct(split_words(text).alias("words"), lines.alias("lines"))
    return F.inline(
        F.array(bind_once(parts, lambda part: counts(part["words"], part["lines"])))
    )


def _count_repeated_words(words: Column) -> Column:
    """Most texts repeat no window, which distinct hashes prove; only the others are sorted."""
    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def count(hashes: Column) -> Column:
        windows = F.transform(
            hashes,
            lambda value, i: F.struct(
                value.alias("hash"),
                F.array_join(F.slice(words, i + 1, REPEAT_WINDOW), " ").alias("words"),
                i.alias("start"),
            ),
        )
        covered = bind_once(
            bind_once(F.sort_array(windows), _find_repeated_window_starts),
            _count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), covered
        ).otherwise(0)

    return F.when(F.size(words) > REPEAT_WINDOW, bind_once(hashes, count)).otherwise(0)


def _find_repeated_window_starts(windows: Column) -> Column:
    """The ascending starts of the sorted windows that equal a neighbour."""

    def is_repeated(window: Column, i: Column) -> Column:
        before = F.get(windows, i - 1)
        after = F.get(windows, i + 1)
        return (window["words"] == before["words"]) | (
            window["words"] == after["words"]
        )

    return F.sort_array(F.filter(windows, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Each window adds the words up to the next one's start, and the last adds all of its own."""
    added = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(added, F.lit(0), lambda total, words: total + words)
