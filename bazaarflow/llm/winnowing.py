"""Document fingerprints by winnowing.

Every run of ``GRAM_WORDS`` words has a hash, put together from the hashes of
shorter runs instead of hashing its text again.  Of each ``WINDOW`` neighbouring
hashes the smallest is kept, the rightmost if several are equal, with its
position.  Two texts that share a passage of ``GRAM_WORDS + WINDOW - 1`` words
therefore share at least one mark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM_WORDS = 5
WINDOW = 8
#: Runs of letters and digits; signs of scripts without spaces between words stand alone.
WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]|[\p{L}\p{M}\p{N}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}]]+"
LAST_PLACE = 2**31 - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _shifted(left: Column, right: Column, by: int, merge: Callable[[Column, Column], Column]) -> Column:
    """``merge`` of each element of ``left`` and the one ``by`` places later in ``right``."""
    length = F.greatest(F.size(right) - by, F.lit(0))
    return F.zip_with(F.slice(left, F.lit(1), length), F.slice(right, F.lit(by + 1), length), merge)


def _joint(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def _lesser(a: Column, b: Column) -> Column:
    return F.least(a, b)


def _run_hashes(words: Column, length: int) -> Column:
    """The hash of every run of ``length`` words, from the words' hashes."""
    if length == 1:
        return words
    if length % 2 == 0:
        return _let(_run_hashes(words, length // 2), lambda h: _shifted(h, h, length // 2, _joint))
    return _shifted(_run_hashes(words, length - 1), words, length - 1, _joint)


def _window_minima(keys: Column, window: int) -> Column:
    """The smallest of every ``window`` neighbours, by merging ever wider minima."""
    if window == 1:
        return keys
    half = (window + 1) // 2
    return _let(_window_minima(keys, half), lambda k: _shifted(k, k, window - half, _lesser))


def marks(text: Column, gram_words: int = GRAM_WORDS, window: int = WINDOW) -> Column:
    """The marks of a text column as an array of ``(place, hash)``.

    ``place`` is the mark's first word, counted from 0; ``hash`` has 32 bits.
    Case and punctuation don't matter.  A text with fewer than ``gram_words``
    words has one mark for all of them, one without words has none, and so has
    NULL.  Only built-in functions of the row are used, so no row moves and
    repeated rows get equal marks.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))

    def grams(w: Column) -> Column:
        few = (F.size(w) > 0) & (F.size(w) < gram_words)
        return F.when(few, F.array(F.xxhash64(w))).otherwise(_run_hashes(w, gram_words))

    # the hash above the place counted from the end: the smallest number is the rightmost smallest hash
    def keys(hashes: Column) -> Column:
        return F.transform(
            hashes,
            lambda h, i: F.shiftleft(h.bitwiseAND(0xFFFFFFFF), 31).bitwiseOR((F.lit(LAST_PLACE) - i).cast("long")),
        )

    def kept(k: Column) -> Column:
        short = (F.size(k) > 0) & (F.size(k) < window)
        return F.when(short, F.array(F.array_min(k))).otherwise(F.array_distinct(_window_minima(k, window)))

    return F.transform(
        _let(keys(_let(F.transform(words, lambda w: F.xxhash64(w)), grams)), kept),
        lambda m: F.struct(
            (F.lit(LAST_PLACE) - m.bitwiseAND(LAST_PLACE)).cast("int").alias("place"),
            F.shiftright(m, 31).alias("hash"),
        ),
    )


def fingerprint(marked: Column) -> Column:
    """A text of 16 hex digits that is equal for equal marks."""
    return F.lower(F.lpad(F.hex(F.xxhash64(marked)), 16, "0"))


def likeness(a: Column, b: Column) -> Column:
    """The share of hashes, from 0 to 1, that two lists of marks have in common; 1 if both are empty."""
    both = F.size(F.array_intersect(a["hash"], b["hash"]))
    either = F.size(F.array_union(a["hash"], b["hash"]))
    return F.coalesce(F.try_divide(both, either), F.lit(1.0))
