"""Surface-level text statistics, computed per row with built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadweave.llm.corpus import WORD_PATTERN, sanitized_text

REPEAT_WINDOW_WORDS = 3

_SYMBOL_PATTERN = "[#*$%&|<>]"
_POSITION_BITS = 32


def _adjacent_duplicates(
    sorted_array: Column, equal: Callable[[Column, Column], Column]
) -> Column:
    """Return the elements of a sorted array that equal an adjacent element."""
    return F.filter(
        sorted_array,
        lambda item, i: equal(item, F.get(sorted_array, i - 1))
        | equal(item, F.get(sorted_array, i + 1)),
    )


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the number of ``words`` covered by windows that occur more than once.

    Sorting integers is much faster than sorting strings, so each window's hash and position are packed
    into one bigint, and only the windows that share a hash are sorted and compared as text.
    """
    words = F.col("words")

    def window_at(position: Column) -> list[Column]:
        return [
            words[position],
            *(words[position + offset] for offset in range(1, REPEAT_WINDOW_WORDS)),
        ]

    def pack_window(position: Column) -> Column:
        return F.shiftleft(
            F.hash(*window_at(position)).cast("bigint"), _POSITION_BITS
        ).bitwiseOR(position)

    def unpack_window(packed: Column) -> Column:
        position = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window_at(position)).alias("text"),
            position.alias("position"),
        )

    last_start = F.size(words) - REPEAT_WINDOW_WORDS
    positions = F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )
    candidates = _adjacent_duplicates(
        F.col("by_hash"),
        lambda a, b: F.shiftright(a.bitwiseXOR(b), _POSITION_BITS) == 0,
    )
    repeat_starts = _adjacent_duplicates(
        F.col("by_text"), lambda a, b: a["text"] == b["text"]
    )["position"]
    covered = F.flatten(
        F.transform(
            repeat_starts,
            lambda start: F.array(*(start + n for n in range(REPEAT_WINDOW_WORDS))),
        )
    )
    return (
        df.withColumn("by_hash", F.sort_array(F.transform(positions, pack_window)))
        .withColumn("by_text", F.sort_array(F.transform(candidates, unpack_window)))
        .withColumn("n_repeat_words", F.size(F.array_distinct(covered)))
    )


def text_statistics(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return each row's ``passthrough_cols`` and the following counts, all 0 for an empty text.

    - ``n_words`` and ``word_chars``: words delimited by ASCII whitespace, and their total code points.
    - ``n_symbols``: the characters ``#*$%&|<>``.
    - ``n_capitals`` and ``n_non_letters``: uppercase letters, and digits, punctuation or symbols within words.
    - ``n_lines`` and ``n_dup_lines``: lines containing a word, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by repeated three-word windows, including the first occurrence.
    """
    text = F.col("text")
    texts = docs.select(
        F.struct(*passthrough_cols).alias("carried"), sanitized_text().alias("text")
    )
    tokenized = texts.withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
            # Text is mostly lowercase letters and spaces. Strip them once so that three of the counts scan less.
            "rest": F.regexp_replace(text, r"[a-z\x20\p{Ll}]+", ""),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("rest", F.lit(_SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count("rest", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("rest", F.lit(r"[^\p{L}\s\p{M}]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("n_repeat_words"),
    }
    stats = F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )
    # The generator blocks predicate pushdown. A pushed-down filter would re-split the text for every word.
    with_stats = _with_repeat_words(tokenized).select(
        "carried", F.array(stats).alias("result")
    )
    return with_stats.select("carried.*", F.inline_outer("result"))
