"""Pack documents into training sequences of a fixed number of tokens.

Only the lengths of the pieces matter to a packing, and there are at most as
many lengths as a sequence has tokens.  So the pieces are counted per length,
the counts are packed on Spark's driver, and every piece finds its place from
its length and its number among the pieces of that length.  What the driver
holds depends on the sequence length, not on the documents.

The counts are packed by bin completion: the largest length left opens a
sequence, the fillings of the room beside it are tried from the least waste
on, fillings that another one dominates are left out, and a branch ends when
its waste rules out beating the best packing so far.  Best-fit decreasing
gives the first of those.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.llm.numbering import number_within
from bazaarflow.llm.tokens import text_tokenizer
from bazaarflow.sources.warehouse import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

Filling = tuple[int, ...]
Packing = list[tuple[Filling, int]]


class _Lengths:
    """How many pieces of each length are left."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {k: n for k, n in counts.items() if n}
        self.sizes = sorted(self.counts)

    def move(self, filling: Filling, times: int) -> None:
        """Take out ``times`` copies of the filling, or put them back if negative."""
        for size, n in Counter(filling).items():
            left = self.counts.get(size, 0) - n * times
            if left and size not in self.counts:
                insort(self.sizes, size)
            self.counts[size] = left
            if not left:
                del self.counts[size]
                self.sizes.pop(bisect_left(self.sizes, size))

    def times(self, filling: Filling) -> int:
        """How often the filling can be made of what is left."""
        return min((self.counts.get(size, 0) // n for size, n in Counter(filling).items()), default=0)

    def best_fit(self, first: Filling, room: int) -> Filling:
        """``first``, then always the largest length that still fits into ``room``."""
        filling, used = list(first), Counter(first)
        room -= sum(first)
        at = bisect_right(self.sizes, room) - 1
        while at >= 0:
            size = self.sizes[at]
            fits = min(self.counts[size] - used[size], room // size)
            if fits > 0:
                filling += [size] * fits
                used[size] += fits
                room -= size * fits
            at = min(at - 1, bisect_right(self.sizes, room) - 1)
        return tuple(filling)


def _dominated(filling: Filling, left: _Lengths, largest: int, room: int) -> bool:
    """Whether one unused length could replace one to three smaller ones and waste no more."""
    slack = room - sum(filling)
    for n in (1, 2, 3):
        for some in set(combinations(filling[-6:], n)):
            total = sum(some)
            at = bisect_right(left.sizes, total + slack) - 1
            if at < 0:
                continue
            size = left.sizes[at]
            free = left.counts[size] - filling.count(size) - (size == largest)
            if free > 0 and (size > total or size == total and n > 1):
                return True
    return False


def fillings(left: _Lengths, capacity: int, width: int) -> list[Filling]:
    """Up to ``width`` undominated ways to fill a sequence that holds the largest length left."""
    largest = left.sizes[-1]
    room = capacity - largest
    left.move((largest,), 1)
    found: dict[Filling, int] = {}
    exact = 0
    for at in range(bisect_right(left.sizes, room) - 1, -1, -1):
        size = left.sizes[at]
        filling = left.best_fit((size,), room)
        found[filling] = room - sum(filling)
        exact += not found[filling]
        if size == room or exact == width:
            break
    ranked = sorted(found, key=lambda x: (found[x], len(x)))
    good = []
    for filling in ranked:
        if len(good) == width:
            break
        if not _dominated(filling, left, 0, room):
            good.append(filling)
    left.move((largest,), -1)
    return [(largest, *x) for x in good or ranked[:1] or [()]]


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> Packing:
    """Fill one sequence after the other with the largest lengths that fit."""
    left, packed = _Lengths(counts), []
    while left.sizes:
        filling = left.best_fit((left.sizes[-1],), capacity)
        times = left.times(filling)
        left.move(filling, times)
        packed.append((filling, times))
    return packed


def fewest_sequences(counts: dict[int, int], capacity: int) -> int:
    """A lower bound on the sequences.

    For each k, lengths above ``capacity - k`` share with none of at least k,
    other lengths above half stand alone among themselves, and what the room
    beside those can't take of the rest needs further sequences.
    """
    each = np.zeros(capacity + 1, object)
    for size, n in counts.items():
        each[size] = n
    number, tokens = np.append(0, np.cumsum(each)), np.append(0, np.cumsum(each * np.arange(capacity + 1)))
    half = capacity // 2
    best = 0
    for k in range(half + 1):
        alone, large = number[-1] - number[capacity - k + 1], number[capacity - k + 1] - number[half + 1]
        room = large * capacity - (tokens[capacity - k + 1] - tokens[half + 1])
        best = max(best, alone + large + max(0, -(-(tokens[half + 1] - tokens[k] - room) // capacity)))
    return int(best)


def pack_lengths(counts: dict[int, int], capacity: int, width: int = 4, steps: int = 20_000) -> Packing:
    """Fillings and how often each is used, so that every counted length is placed.

    The search tries ``width`` fillings at each point and ends when the
    packing meets the lower bound, when all branches are pruned, or after
    ``steps`` fillings; the best packing found so far is complete at any time.
    """
    best = best_fit_decreasing(counts, capacity)
    size = sum(n for _, n in best)
    total = sum(k * n for k, n in counts.items())
    least = fewest_sequences(counts, capacity)
    left, path, wasted = _Lengths(counts), [], 0
    open_: list[list[Filling]] = [fillings(left, capacity, width)[::-1]] if left.sizes and size > least else []
    while open_ and steps and size > least:
        if not open_[-1]:
            open_.pop()
            if path:
                filling, times = path.pop()
                left.move(filling, -times)
                wasted -= times * (capacity - sum(filling))
            continue
        steps -= 1
        filling = open_[-1].pop()
        times = left.times(filling)
        waste = times * (capacity - sum(filling))
        if wasted + waste > (size - 1) * capacity - total:
            continue
        left.move(filling, times)
        path.append((filling, times))
        wasted += waste
        if left.sizes:
            open_.append(fillings(left, capacity, width)[::-1])
        else:
            best, size = list(path), sum(n for _, n in path)
            open_.append([])
    return best


def document_pieces(
    docs: DataFrame, tokenizer: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's tokens cut to fit a sequence.

    A document is its text's ids (none for NULL) and an end token.  All pieces
    but the first are full.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_tokenizer(path).encode
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = encode(text.as_py() or "") + end
                n = len(tokens) // 4
                cuts = [0, *range(n % sequence_tokens or sequence_tokens, n + 1, sequence_tokens)]
                rows += [
                    (doc, i, low, high - low, zlib.crc32(tokens[4 * low : 4 * high]))
                    for i, (low, high) in enumerate(zip(cuts, cuts[1:]))
                ]
            columns = zip(*rows) if rows else [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32())]
        + [(x, pa.int64()) for x in ("start", "length", "ids_crc32")]
    )
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def _places(packed: Packing) -> pd.DataFrame:
    """For each length, which of its pieces stand where.

    Pieces numbered from ``low`` on go to the sequences from ``sequence`` on, at ``offset``.
    """
    rows, used, sequence = [], Counter(), 0
    for filling, times in packed:
        offset = 0
        for size in filling:
            rows.append((size, used[size], sequence, offset))
            used[size] += times
            offset += size
        sequence += times
    return pd.DataFrame(rows, columns=["length", "low", "sequence", "offset"]).sort_values(["length", "low"])


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Where each piece of each document stands: ``document_pieces`` plus ``sequence_id`` and ``offset``.

    Sequences hold at most ``sequence_tokens`` tokens and their offsets leave
    no gap.  NULL and empty texts still have their end token.  Repeated rows
    and rows without ``doc_id`` are packed like any others; other columns are
    ignored; an empty table gives no sequence.
    """
    pieces = materialize(document_pieces(docs, tokenizer, sequence_tokens))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(pack_lengths(counts, sequence_tokens))
    size, low, sequence, offset = (places[c].to_numpy(np.int64) for c in places)
    scale = max(counts.values(), default=0) + 1

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(size * scale + low, length * scale + number, "right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + number.to_numpy() - low[at], "offset": offset[at]})

    numbered = number_within(pieces, "length", ["doc_id", "piece", "ids_crc32"], "_number")
    return numbered.select(*pieces.columns, place("length", "_number").alias("_at")).select(
        *pieces.columns, "_at.*"
    )


def training_sequences(docs: DataFrame, placed: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``(sequence_id, ids)``: the token ids of each packed sequence.

    ``placed`` is what ``pack_documents`` returned for these ``docs``; their
    ``doc_id`` must be unique and not NULL.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    @F.pandas_udf("array<int>")
    def tokens(text: pd.Series) -> pd.Series:
        encode = text_tokenizer(path).encode
        found = (np.frombuffer(encode(x or ""), "<u4") for x in text)
        return pd.Series([np.append(x, END_OF_DOCUMENT).astype(np.int32) for x in found])

    cut = F.slice(tokens("text"), F.col("start").cast("int") + 1, F.col("length").cast("int"))
    return (
        docs.select("doc_id", "text")
        .join(placed, "doc_id")
        .select("sequence_id", "offset", cut.alias("ids"))
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
        .select("sequence_id", F.flatten("parts.ids").alias("ids"))
    )
