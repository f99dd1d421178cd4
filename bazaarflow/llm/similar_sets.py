"""Link documents whose sets of word shingles overlap strongly (Jaccard similarity).

Comparing all sets with each other is out of the question, so sets that can be
similar are made to share a signature.  Similar sets have similar sizes and
differ in few shingles; both follow from the similarity asked for.  Sets are
therefore filed in bands of size.  In each band the hashes of all shingles are
split into groups, and each group into parts.  Two similar sets differ so
little in at least one group that some choice of its parts is equal in both.
Each set has one signature for every choice of parts in every group, so no
similar pair is missed.

Sets that share a signature meet under the smallest set that has it too.  They
are compared exactly there, many at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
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

#: Each band's smallest size is so many times that of the band before.
BAND_GROWTH = 1.25
#: Shingles that a signature should cover on average; fewer let unlike sets share it.
COVER = 8
#: Hashes that one task compares with each other; a larger group is split into pairs of parts.
GROUP_HASHES = 1 << 22
#: What a set counts for besides its hashes; bounds the sets that meet in one task.
SET_COST = 2048
#: Shingles whose occurrences are compared at once.
COLUMNS = 4096
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit values; different ones stay different."""
    values = (values ^ (values >> np.uint64(30))) * MIX[0]
    values = (values ^ (values >> np.uint64(27))) * MIX[1]
    return values ^ (values >> np.uint64(31))


def shingle_set(text: bytes | None, shingle_words: int) -> np.ndarray:
    """The sorted 64-bit hashes of a UTF-8 text's distinct shingles.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words than a shingle has them all as one; one without words has none.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    if not width:
        return hashes
    n = len(words) - width + 1
    rolled = np.zeros(n, np.uint64)
    for i in range(width):
        rolled = mixed(rolled + hashes[i : i + n])
    return np.unique(rolled)


@lru_cache(maxsize=4096)
def band_layout(low: int, after: int, percent: int) -> tuple[int, int, int] | None:
    """``(groups, parts, differing)`` for the band of sizes from ``low`` to below ``after``.

    Of each group's ``parts``, all but ``differing`` make up a signature.
    None if similar sets of these sizes are equal.
    """
    allowed = (100 - percent) * (after - 1 + _largest(after, percent)) // (100 + percent)
    if not allowed:
        return None
    choices = []
    for groups in range(1, allowed + 2):
        differing = allowed // groups  # one group has no more differing shingles than that
        for parts in range(differing + 1, differing + 4) if differing < 5 else ():
            cover = low / groups * (parts - differing) / parts
            choices.append((-min(cover, COVER), groups * comb(parts, differing), groups, parts, differing))
    return min(choices)[2:]


def _largest(after: int, percent: int) -> int:
    """The largest set that can be similar to one smaller than ``after``."""
    return 100 * (after - 1) // percent


def bands(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """The bands that a set is filed in: its own and those whose largest sets may be similar to it."""
    low, after = 1, 2
    while low <= size:
        if size <= max(after - 1, _largest(after, percent)):
            yield low, after
        low, after = after, max(after + 1, int(after * BAND_GROWTH))


@lru_cache(maxsize=64)
def _choices(parts: int, differing: int) -> np.ndarray:
    """A row per choice of parts, with 1 for those chosen."""
    chosen = list(combinations(range(parts), parts - differing))
    table = np.zeros((len(chosen), parts), np.uint64)
    for row, columns in enumerate(chosen):
        table[row, columns] = 1
    return table


def signatures(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Values of which two sets share at least one if their similarity is ``percent`` or more and they differ."""
    found = [np.zeros(0, np.uint64)]
    scrambled = None
    for low, after in bands(len(hashes), percent):
        layout = band_layout(low, after, percent)
        if layout is None:
            continue
        groups, parts, differing = layout
        scrambled = mixed(hashes + MIX[1]) if scrambled is None else scrambled
        content = np.zeros(groups * parts, np.uint64)
        np.add.at(content, (hashes % np.uint64(groups * parts)).astype(np.int64), scrambled)
        chosen = content.reshape(groups, parts) @ _choices(parts, differing).T
        place = np.arange(1, chosen.size + 1, dtype=np.uint64) * MIX[0] + np.uint64(low)
        found.append(mixed(chosen.ravel() + mixed(place)))
    return np.concatenate(found)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(shared.sum()), COLUMNS):
        low, high = np.searchsorted(column, (at, at + COLUMNS))
        held = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - at)), np.float32)
        held[owner[low:high], column[low:high] - at] = 1
        common += held @ held.T
    return common.astype(np.int64)


def first_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that links lead to."""
    root = np.arange(len(linked))
    while True:
        nearest = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
        np.minimum.at(nearest, root, nearest.copy())
        nearest = nearest[nearest]
        if (nearest == root).all():
            return root
        root = nearest


def hashed_documents(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``(doc_id, text_key, set_id, n_shingles, signatures)`` of every row; equal sets have one ``set_id``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), shingle_words) for text in batch.column(2)]
            ids = np.array([mixed(s + MIX[0]).sum(dtype=np.uint64) for s in sets], np.uint64)
            signed = [signatures(s, percent).view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(ids.view(np.int64), mask=np.array([not len(s) for s in sets], bool)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(signed, pa.list_(pa.int64())),
                ],
                ["doc_id", "text_key", "set_id", "n_shingles", "signatures"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), F.col("text").cast("binary"))
    return rows.mapInArrow(hashed, "doc_id long, text_key long, set_id long, n_shingles long, signatures array<long>")


def meeting_places(sets: DataFrame) -> DataFrame:
    """``(set_id, copies, doc_id, text_key, places)`` of each set that may be similar to another.

    Sets that share a signature have a common place.  ``copies`` are the rows
    with that set, of which ``doc_id`` and ``text_key`` name one.
    """
    filed = sets.select("set_id", F.explode("signatures").alias("signature"))
    shared = materialize(
        filed.groupBy("signature")
        .agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last"))
        .filter(F.col("hub") < F.col("last"))
        .select("signature", "hub")
    )
    members = materialize(filed.join(broadcast_if_small(shared), "signature").select("hub", "set_id").distinct())
    wanted = materialize(members.select("set_id").distinct())
    held = materialize(
        sets.join(broadcast_if_small(wanted), "set_id", "left_semi")
        .groupBy("set_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.max("n_shingles").alias("n_shingles"),
            F.min(F.struct("doc_id", "text_key")).alias("row"),
        )
    )
    crowded = (
        members.join(held, "set_id")
        .groupBy("hub")
        .agg(F.sum(F.col("n_shingles") + SET_COST).alias("load"))
        .filter(F.col("load") > GROUP_HASHES)
        .select("hub", F.ceil(F.col("load") * 2 / GROUP_HASHES).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("set_id"), "parts")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda o: o != part)
    pairs = F.transform(others, lambda o: F.xxhash64("hub", F.least(o, part), F.greatest(o, part)))
    places = F.when(F.col("parts").isNull(), F.array("hub")).otherwise(pairs)
    placed = (
        members.join(crowded, "hub", "left")
        .select("set_id", F.explode(places).alias("place"))
        .groupBy("set_id")
        .agg(F.collect_set("place").alias("places"))
    )
    return held.join(placed, "set_id").select("set_id", "copies", "row.*", "places")


def set_links(docs: DataFrame, placed: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``(set_id, root, links)``: each set at each of its places, joined to the sets linked to it there.

    ``links`` counts the rows of linked sets, each pair at one place only.
    """
    kept = ["set_id", "copies", "places"]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), shingle_words).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sets, pa.binary())], [*kept, "hashes"])

    def compared(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.take(pa.array(np.unique(rows["set_id"].to_numpy(), return_index=True)[1]))
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in rows["hashes"]]
        sizes = np.array([len(s) for s in sets])
        common = overlaps(sets)
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        np.fill_diagonal(linked, False)
        here = key[0].as_py()
        earlier = [np.array([p for p in places.as_py() if p < here], np.int64) for places in rows["places"]]
        counted = linked & (overlaps(earlier) == 0)
        ids = rows["set_id"].to_numpy()
        return pa.table({"set_id": ids, "root": ids[first_reachable(linked)], "links": counted @ rows["copies"].to_numpy()})

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"), F.col("text").cast("binary").alias("text"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))
    return (
        texts.join(broadcast_if_small(placed), same)
        .select(*kept, "text")
        .mapInArrow(hashed, "set_id long, copies long, places array<long>, hashes binary")
        .withColumn("place", F.explode("places"))
        .groupBy("place")
        .applyInArrow(compared, "set_id long, root long, links long")
    )


def similar_documents(docs: DataFrame, shingle_words: int = 3, percent: int = 90) -> DataFrame:
    """``(doc_id, n_shingles, component_id, n_links)`` for every row of ``docs(doc_id, text)``.

    Two rows are linked if their sets of shingles have at least ``percent`` of
    their union in common.  ``component_id`` is the smallest ``doc_id`` that
    links lead to, the row's own included, and ``n_links`` counts the rows
    linked to it.  NULL texts and texts without words have no shingles and no
    links.  Rows that repeat a ``doc_id`` count as rows of their own, and one
    without ``doc_id`` joins its component but never names it.  Other columns
    are ignored; an empty table gives an empty result.  Shingles and sets are
    told apart by 64-bit hashes.
    """
    sets = materialize(hashed_documents(docs, shingle_words, percent))
    links = materialize(set_links(docs, materialize(meeting_places(sets)), shingle_words, percent))
    roots = connected_components(links.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("set_id").agg(F.sum("links").alias("links")).filter(F.col("links") > 0)
    known = materialize(
        sets.filter(F.col("set_id").isNotNull())
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(counts, "set_id", "left")
        .filter((F.col("copies") > 1) | F.col("root").isNotNull())
        .withColumn("root", F.coalesce("root", "set_id"))
    )
    names = known.groupBy("root").agg(F.min("first_id").alias("group_id"))
    linked = materialize(
        known.join(names, "root").select("set_id", "group_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )
    return sets.join(broadcast_if_small(linked), "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_links").isNull(), F.col("doc_id")).otherwise(F.col("group_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
