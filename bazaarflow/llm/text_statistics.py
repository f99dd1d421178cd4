"""Counts that describe a text's form: words, symbols, letter case, repeated lines and passages."""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words in a window that counts as repeated if it occurs twice in a text.
WINDOW = 5
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LETTERS = UPPER + UPPER.lower()
CONTINUATION = bytes(range(0x80, 0xC0))
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_letters",
    "n_upper",
    "n_digits",
    "n_ends",
    "n_marks",
)


def _count(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of ``WINDOW`` words which occurs twice or more, the first included."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    found = until = 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            found += at + WINDOW - max(at, until)
            until = at + WINDOW
    return found


def text_statistics(text: bytes | None) -> tuple[int, ...]:
    """``STATISTICS`` of one UTF-8 text; all 0 for NULL.

    Words end at ASCII white space, characters are code points, lines end at
    a line feed and count if they hold a word.
    """
    text = text or b""
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    chars = len(joined) - _count(joined, CONTINUATION)
    ascii_letters = _count(joined, LETTERS)
    return (
        len(words),
        chars,
        _count(joined, SYMBOLS),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(set(words)),
        ascii_letters + chars - len(joined.translate(None, bytes(range(0x80, 0x100)))),
        _count(joined, UPPER),
        _count(joined, b"0123456789"),
        sum(w[-1:] in b".!?" for w in words),
        _count(joined, b"!?"),
    )


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS]))
def _statistics(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_statistics(x) for x in text], columns=list(STATISTICS)).astype("int64")


def statistics_of(text: Column) -> Column:
    """A struct of ``STATISTICS`` for a text column."""
    return _statistics(text.cast("binary"))
