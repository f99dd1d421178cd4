"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint is the bitwise majority of its shingles'
hashes, so similar texts differ in few bits.  Fingerprints that differ in at
most ``max_distance`` bits are linked, and linked documents form groups.

Links are found without comparing everything with everything.  The 64 bits
are cut into blocks; two fingerprints within the distance agree on all but
``max_distance`` blocks, so each fingerprint is filed once under every choice
of blocks that may agree.  Inside a bucket the comparison is bit-sliced: bit
planes hold one bit of 64 fingerprints per machine word, carry-save counters
add up 64 distances at once, and words in which every distance has passed the
limit are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.llm.components import connected_components
from bazaarflow.llm.joins import broadcast_if_small
from bazaarflow.sources.warehouse import materialize

BITS = 64
SEED = 42
#: Shingles whose bits are counted at once; bounds the memory of a very long text.
SLICE = 1 << 16
#: Rows of a bucket that one task compares with each other; larger buckets are split into pairs of parts.
BUCKET_ROWS = 8192
#: Words of 64 distances that are counted at once.
WORDS = 1 << 17
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
ONE = np.uint64(1)


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of one UTF-8 text; 0 for a text without words.

    A-Z are lower-cased, words end at ASCII white space, and every shingle
    counts as often as it occurs.  A bit is set if it is set in over half the
    shingles' XXH64 hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, SLICE):
        part = range(at, min(n, at + SLICE))
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SEED) for i in part),
            "<u8",
            len(part),
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; the fingerprint is the 64 bits as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            signed = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(hashed, "doc_id long, fingerprint long")


def block_masks(rows: int, max_distance: int) -> list[int]:
    """Bit masks such that any two fingerprints within the distance agree under one of them.

    More blocks give more masks that each compare more bits.  The count is the
    smallest whose buckets hold some 64 of ``rows`` evenly spread fingerprints.
    """
    blocks = max_distance + 1
    while blocks < 2 * max_distance and rows >> (BITS * (blocks - max_distance) // blocks) > 64:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_distance)]
    assert len(masks) == comb(blocks, max_distance)
    return masks


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_pairs(
    prints: np.ndarray, ends: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j), i < j < ends[i], whose fingerprints differ in at most ``max_distance`` bits.

    Each counter starts so high that it overflows at the first bit too many;
    the overflow is kept, and a word is dropped once all its lanes have one.
    """
    rows = len(prints)
    padded = np.zeros(-(-rows // BITS) * BITS, np.uint64)
    padded[:rows] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")
    index = np.arange(rows)
    first = (index + 1) // BITS
    count = np.where(ends > index + 1, (ends - 1) // BITS - first + 1, 0)
    upto = np.cumsum(count)
    low = 0
    while low < rows:
        high = max(low + 1, int(np.searchsorted(upto, (upto[low - 1] if low else 0) + WORDS, "right")))
        row = np.repeat(index[low:high], count[low:high])
        begun = np.repeat(upto[low:high] - count[low:high], count[low:high])
        word = first[row] + np.arange(len(row)) + (upto[low - 1] if low else 0) - begun
        low = high
        if not len(row):
            continue
        lane = word * BITS
        after = np.clip(row + 1 - lane, 0, BITS - 1).astype(np.uint64)
        until = np.clip(lane + BITS - ends[row], 0, BITS - 1).astype(np.uint64)
        over = ~((ALL << after) & (ALL >> until))
        digits = max_distance.bit_length()
        start = (1 << digits) - 1 - max_distance
        counter = [np.full(len(row), ALL if start >> d & 1 else 0, np.uint64) for d in range(digits)]
        own = prints[row]
        for bit in range(0, BITS, 2):
            one = planes[bit][word] ^ (np.uint64(0) - (own >> np.uint64(bit) & ONE))
            two = planes[bit + 1][word] ^ (np.uint64(0) - (own >> np.uint64(bit + 1) & ONE))
            if not digits:
                over |= one | two
            else:
                half = counter[0] ^ one
                carry = (counter[0] & one) | (half & two)
                counter[0] = half ^ two
                for d in range(1, digits):
                    counter[d], carry = counter[d] ^ carry, counter[d] & carry
                over |= carry
            if bit % 8 == 6:
                alive = over != ALL
                if 2 * np.count_nonzero(alive) < len(alive):
                    row, word, own, over = row[alive], word[alive], own[alive], over[alive]
                    counter = [c[alive] for c in counter]
                    if not len(row):
                        break
        hit = np.flatnonzero(over != ALL)
        for at in range(0, len(hit), SLICE):
            some = hit[at : at + SLICE]
            lanes = np.unpackbits((~over[some]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            which, where = np.nonzero(lanes)
            yield row[some][which], word[some][which] * BITS + where


def _joined(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root`` after the groups of i and j are one, each row pointing to its group's first row."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]


def _links(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """A spanning set of links for the buckets of one sorted partition."""
    names = ("mask", "bucket", "pair", "fingerprint")

    def linked(rows: list[np.ndarray], starts: np.ndarray) -> pa.RecordBatch:
        prints = rows[3].view(np.uint64)
        ends = np.repeat(np.append(starts[1:], len(prints)), np.diff(np.append(starts, len(prints))))
        root = np.arange(len(prints))
        for i, j in close_pairs(prints, ends, max_distance):
            root = _joined(root, i, j)
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays(
            [pa.array(rows[3][moved]), pa.array(rows[3][root[moved]])], ["a", "b"]
        )

    kept: list[list[np.ndarray]] = []
    for batch in batches:
        kept.append([batch.column(n).to_numpy(zero_copy_only=False) for n in names])
        rows = [np.concatenate(x) for x in zip(*kept)]
        new = np.any([x[1:] != x[:-1] for x in rows[:3]], axis=0)
        starts = np.append(0, np.flatnonzero(new) + 1)
        last = int(starts[-1])  # the last bucket may go on in the next batch
        kept = [[x[last:] for x in rows]]
        if last:
            yield linked([x[:last] for x in rows], starts[:-1])
    if kept and len(kept[0][0]):
        yield linked(kept[0], np.array([0]))


def fingerprint_links(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within the distance.

    Each bucket returns a spanning forest rather than all its pairs, so there
    are fewer links than filed rows.  A bucket above ``BUCKET_ROWS`` is dealt
    into parts by hash, and each two parts are compared in a task of their own.
    """
    masks = block_masks(prints.count(), max_distance)
    keys = F.array(
        *(
            F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bucket"))
            for i, m in enumerate(masks)
        )
    )
    filed = prints.select("fingerprint", F.inline(keys))
    crowded = materialize(
        filed.groupBy("mask", "bucket")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > BUCKET_ROWS)
        .select("mask", "bucket", F.ceil(F.col("n") * 2 / BUCKET_ROWS).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("fingerprint"), "parts")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda o: o != part)
    pair = F.transform(others, lambda o: F.least(o, part) * F.col("parts") + F.greatest(o, part))
    dealt = filed.join(crowded, ["mask", "bucket"], "left").select(
        "mask",
        "bucket",
        "fingerprint",
        F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pair)).alias("pair"),
    )
    return (
        dealt.repartition("mask", "bucket", "pair")
        .sortWithinPartitions("mask", "bucket", "pair")
        .mapInArrow(lambda batches: _links(batches, max_distance), "a long, b long")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included.  NULL and empty texts have fingerprint 0 and are
    linked like any other; a row without ``doc_id`` joins its group but never
    names it.  Other columns of ``docs`` are ignored, repeated rows are
    returned as often as they occur, and an empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    firsts = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = materialize(
        connected_components(fingerprint_links(firsts.select("fingerprint"), max_distance))
        .withColumnRenamed("node", "fingerprint")
        .join(firsts, "fingerprint")
    )
    named = materialize(roots.groupBy("root").agg(F.min("first_id").alias("group_id")))
    grouped = roots.join(named, "root").select("fingerprint", "group_id")
    names = materialize(
        firsts.join(grouped, "fingerprint", "left").select(
            "fingerprint", F.coalesce("group_id", "first_id").alias("component_id")
        )
    )
    return prints.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` without the documents whose group has a smaller ``doc_id``.

    Rows with the same ``doc_id`` count as one document and stay or go
    together; rows without one cannot be told apart and stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    later = groups.filter(F.col("doc_id") > F.col("component_id")).select("doc_id")
    return docs.join(broadcast_if_small(materialize(later)), "doc_id", "left_anti").select(*docs.columns)
