"""Column expressions for tokenization and shingling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    get,
    greatest,
    least,
    lit,
    lower,
    replace,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def split_on_whitespace(text: Column | str) -> Column:
    """Split text into non-empty tokens on ASCII whitespace, without normalizing them."""
    return array_remove(split(text, f"{WHITESPACE_PATTERN}+"), "")


def casefolded_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, folding ``ß`` to ``ss`` to match its uppercase form."""
    return array_remove(
        split(replace(lower(text), lit("ß"), lit("ss")), WORD_SEPARATOR_PATTERN), ""
    )


def index_range(count: Column, step: int = 1) -> Column:
    """Return ``range(0, count, step)`` as an array column, which is empty if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1, lit(step))).otherwise(
        array().cast("array<int>")
    )


def hash_shingles(words_col: str, size: int, max_size: Column | None = None) -> Column:
    """Hash each shingle of ``size`` words in ``words_col``, in order. A shorter, non-empty array gives one shingle.

    ``max_size`` optionally caps the shingle size per row.
    """
    length = lit(size) if max_size is None else least(lit(size), max_size)

    def hash_shingle(start: Column) -> Column:
        return xxhash64(
            *(
                when(length > offset, get(words_col, start + offset))
                for offset in range(size)
            )
        )

    return transform(
        index_range(
            least(F.size(words_col), greatest(F.size(words_col) - length + 1, lit(1)))
        ),
        hash_shingle,
    )


def sliding_windows(array_col: str, length: int, step: int) -> Column:
    """Split ``array_col`` into sliding windows of at most ``length`` elements, with a stride of ``step``."""
    return transform(
        index_range(F.size(array_col), step),
        lambda start: F.slice(array_col, start + 1, length),
    )
