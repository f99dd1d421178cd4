"""Rearrange documents so that a model learns to fill in a missing middle.

Some documents are cut into prefix, middle and suffix at token bounds and
written with the middle last.  A cut is given as a number of tokens, so the
tokens of every text must be counted.  A rolling hash cuts texts into chunks
at places that depend on the content alone; copies and shared passages
therefore give equal chunks, and a chunk seen before isn't counted again.  A
chunk's summary holds its tokens and what stands at its bounds; summaries add
up to the chunk that holds a cut, and only that chunk is read again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes that decide whether a chunk ends; a power of two.
WINDOW = 16
#: Chunks end at one place in so many, a power of two.
CHUNK_BYTES = 512
#: A place with another end so few bytes before it isn't an end, so repetitive texts aren't cut to shreds.
SHORTEST = 64
#: Bytes of a text that are hashed at once.
BLOCK = 1 << 20
#: Bytes of chunks that a task remembers before it starts anew.
CACHE_BYTES = 1 << 25
MULTIPLIER = 0x9E3779B1

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SPACES = b" \t\n\x0b\x0c\r"
CONTINUATION = bytes(range(0x80, 0xC0))


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a text end; the last one is its length."""
    found: list[int] = []
    for at in range(0, len(text), BLOCK):
        block = text[at : at + BLOCK]
        rolled = np.frombuffer(block, np.uint8).astype(np.uint32) + np.uint32(1)
        width, power = 1, MULTIPLIER
        while width < WINDOW and len(rolled) > width:
            rolled = rolled[:-width] * np.uint32(power) + rolled[width:]
            width, power = 2 * width, power * power & 0xFFFFFFFF
        if width == WINDOW:
            hit = np.flatnonzero(rolled >> np.uint32(32 - CHUNK_BYTES.bit_length() + 1) == 0)
            found += (hit[np.diff(hit, prepend=-SHORTEST) >= SHORTEST] + (at + WINDOW)).tolist()
        if not found or found[-1] < at + len(block):
            found.append(at + len(block))
    return found


@dataclass
class ChunkCounter:
    """Counts the words of chunks, each distinct chunk once while it is remembered."""

    words: dict[bytes, int] = field(default_factory=dict)
    held: int = 0

    def count(self, chunk: bytes) -> int:
        """Words in the chunk; the chunk itself is the key, so equal hashes can't mislead."""
        found = self.words.get(chunk)
        if found is None:
            if self.held > CACHE_BYTES:
                self.words.clear()
                self.held = 0
            found = self.words[chunk] = len(chunk.split())
            self.held += len(chunk)
        return found

    def summaries(self, text: bytes) -> tuple[list[int], np.ndarray]:
        """The chunks' starts and how many words begin before each; the text's ends come last.

        A word that runs on over a bound counts for the chunk it begins in.
        """
        starts, begun = [0], [0]
        for end in chunk_ends(text):
            start = starts[-1]
            runs_on = start > 0 and text[start - 1] not in SPACES and text[start] not in SPACES
            starts.append(end)
            begun.append(begun[-1] + self.count(text[start:end]) - runs_on)
        return starts, np.array(begun)


def token_count(text: bytes, words: int) -> int:
    """Tokens of a text: each word with the white space before it, and white space that ends the text."""
    return words + (text[-1:] in SPACES if text else 0)


def token_end(text: bytes, starts: list[int], begun: np.ndarray, tokens: int) -> int:
    """The byte at which the first ``tokens`` tokens of a text end."""
    if tokens == 0:
        return 0
    if tokens > begun[-1]:
        return len(text)
    chunk = int(np.searchsorted(begun, tokens)) - 1  # the chunk in which the last of these words begins
    at = starts[chunk]
    if at and text[at - 1] not in SPACES:
        run_on = WORD.match(text, at)
        at = run_on.end() if run_on else at
    for _ in range(tokens - int(begun[chunk])):
        at = WORD.search(text, at).end()
    return at


def cut_text(text: bytes | None, one: int, other: int, counter: ChunkCounter) -> tuple[int, int, int]:
    """A UTF-8 text's tokens, and the characters of its prefix and of its middle.

    The cuts stand after ``one`` and ``other`` tokens, taken modulo the
    number of possible cuts.
    """
    text = text or b""
    starts, begun = counter.summaries(text)
    n = token_count(text, int(begun[-1]))
    low, high = sorted((one % (n + 1), other % (n + 1)))
    first, last = (token_end(text, starts, begun, k) for k in (low, high))
    return n, len(text[:first].translate(None, CONTINUATION)), len(text[first:last].translate(None, CONTINUATION))


CUT = ("n", "prefix_chars", "middle_chars")


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in CUT]))
def _cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    counter = ChunkCounter()
    for batch in batches:
        rows = [cut_text(text, int(a), int(b), counter) for text, a, b in zip(*batch)]
        yield pd.DataFrame(rows, columns=list(CUT)).astype("int64")


def _draw(seed: int, number: int) -> Column:
    """The document's ``number``-th 32-bit draw, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """``(doc_id, text, n, form, prefix_chars, middle_chars, output)`` for every row of ``docs(doc_id, text)``.

    ``percent`` of the documents are rearranged, ``suffix_first`` percent of
    those as ``spm`` (suffix, prefix, middle), the others as ``psm``.  Empty
    texts and texts that hold a marker stay ``plain``, so ``restored`` gives
    back every text exactly.  ``n`` counts tokens.  NULL texts count as empty;
    rows equal in ``doc_id`` and text change alike; other columns are ignored;
    an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | marked | (_draw(seed, 2) % 100 >= percent)
    form = F.when(plain, "plain").when(_draw(seed, 3) % 100 < suffix_first, "spm").otherwise("psm")
    cut = docs.select(
        "doc_id",
        text.alias("text"),
        form.alias("form"),
        _cuts(text.cast("binary"), _draw(seed, 0), _draw(seed, 1)).alias("cut"),
    )
    first, middle = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    prefix = F.substring("text", F.lit(1), first)
    hole = F.substring("text", first + 1, middle)
    suffix = F.substring("text", first + middle + 1, F.length("text"))
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), hole))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), hole))
        .otherwise(F.col("text"))
    )
    moved = F.col("form") != "plain"
    return cut.select(
        "doc_id",
        "text",
        "cut.n",
        "form",
        F.when(moved, F.col("cut.prefix_chars")).alias("prefix_chars"),
        F.when(moved, F.col("cut.middle_chars")).alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The original text, from what ``fill_in_middle`` made of it."""
    head, hole = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)

    def parts(first: str, second: str) -> tuple[Column, Column]:
        return F.substring(F.substring_index(head, second, 1), len(first) + 1, 2**31 - 1), F.substring_index(head, second, -1)

    prefix, suffix = parts(PREFIX, SUFFIX)
    late_suffix, late_prefix = parts(SUFFIX, PREFIX)
    return (
        F.when(form == "psm", F.concat(prefix, hole, suffix))
        .when(form == "spm", F.concat(late_prefix, hole, late_suffix))
        .otherwise(output)
    )
