"""Text expressions: missing-value tokens and title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts the CSV reader treats as missing (the pandas default NA list).
READER_NULL_TOKENS = (
    "", "null", "NULL", "None", "NA", "N/A", "n/a", "<NA>", "NaN", "nan", "-NaN", "-nan",
    "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Cell texts the table cleaners treat as missing.
CLEANER_NULL_TOKENS = ("", "null", "NULL")

# A cased character: one with an upper, lower or title-case form.
_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_UNCASED = r"[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
# Zero-width split points where a run of cased letters starts after any other character.
_WORD_START = f"(?<={_UNCASED})(?={_CASED})"


def null_tokens(col: Column | str, tokens=CLEANER_NULL_TOKENS) -> Column:
    """Null a text cell that equals one of ``tokens`` exactly (case and spaces count)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*tokens), c)


def profile_missing(col: Column | str) -> Column:
    """True when a cell is null or its text is ``null`` in any letter case."""
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    return text.isNull() | (F.lower(text) == F.lit("null"))


def title_case(col: Column | str) -> Column:
    """Title-case every run of cased letters, the way Python's ``str.title`` does.

    Any non-letter (digit, apostrophe, space, mark) ends a word, so ``7ab41c9``
    becomes ``7Ab41C9``.  Spark's ``initcap`` only splits on spaces, so the text
    is cut at every word start and each piece is passed through ``initcap``.
    Nulls stay null.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(c, _WORD_START)
    return F.array_join(F.transform(pieces, lambda piece: F.initcap(piece)), "")
