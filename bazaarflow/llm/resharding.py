"""Spread documents over a new number of shards while moving as few bytes as possible.

Each present shard is cut into blocks of documents by hash.  A minimum-cost
flow from the present shards to the new ones, whose capacities are equal
shares of all bytes, says how much to keep and how much to send where; then
blocks are picked, largest first, to carry those amounts.  At last the shards
that gain or lose documents are written anew.  The driver handles shards and
blocks, never documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarflow.llm.numbering import number_within
from bazaarflow.sources.warehouse import fresh_path, materialize

#: Blocks that each present shard is cut into.
BLOCKS = 2048
#: Bytes a stored document takes beside its text.
ROW_BYTES = 8


def minimum_cost_flow(supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """How much to send from each supply to each capacity at the least total cost.

    Successive shortest paths: as long as a supply has something left, send it
    along the cheapest way to spare capacity, which may divert what was sent
    before.  The capacities must hold all supplies.
    """
    supply, capacity = supply.astype(float).copy(), capacity.astype(float).copy()
    flow = np.zeros(cost.shape)
    unit = max(supply.sum(), 1.0) * 1e-12
    while (supply > unit).any():
        near = np.where(supply > unit, 0.0, np.inf)
        via = np.full(len(supply), -1)
        far, came = np.full(len(capacity), np.inf), np.full(len(capacity), -1)
        while True:
            reach = near[:, None] + cost
            closer = reach.min(0) < far - 1e-9
            far[closer], came[closer] = reach.min(0)[closer], reach.argmin(0)[closer]
            back = np.where(flow > unit, far[None, :] - cost, np.inf)
            better = back.min(1) < near - 1e-9
            if not better.any():
                break
            via[better], near[better] = back.argmin(1)[better], back.min(1)[better]
        new = int(np.where(capacity > unit, far, np.inf).argmin())
        path, at = [], new
        while True:
            old = int(came[at])
            path.append((old, at, int(via[old])))
            if via[old] < 0:
                break
            at = int(via[old])
        most = min([supply[path[-1][0]], capacity[new], *(flow[o, b] for o, _, b in path if b >= 0)])
        for old, to, instead in path:
            flow[old, to] += most
            if instead >= 0:
                flow[old, instead] -= most
        supply[path[-1][0]] -= most
        capacity[new] -= most
    return flow


def plan_transfers(blocks: pd.DataFrame, shards: int) -> pd.DataFrame:
    """``blocks(old, block, bytes)`` with the new ``shard`` of each.

    The largest present shards keep their place as the new shards 0, 1, ...;
    bytes that stay cost nothing and all others the same.
    """
    name = blocks["old"].fillna("").astype(str) + blocks["old"].isna().map({True: "\0", False: ""})
    sizes = blocks.groupby(name)["bytes"].sum().reset_index()
    olds = sizes.sort_values(["bytes", "old"], ascending=[False, True])["old"]
    own = name.map({old: i for i, old in enumerate(olds)}).to_numpy(np.int64)
    weight = blocks["bytes"].to_numpy(float)
    supply = np.bincount(own, weight, len(olds))
    cost = 1.0 - np.eye(len(olds), shards)
    share = np.full(shards, supply.sum() / shards * (1 + 1e-9))
    wanted = minimum_cost_flow(supply, share, cost)
    open_ = wanted > share[0] * 1e-9
    chosen = np.zeros(len(blocks), np.int64)
    room = share.copy()
    for at in np.lexsort((blocks["block"].to_numpy(), own, -weight)):
        old = own[at]
        # of the shards this one sends to, the one that lacks most for its amount and altogether
        lack = np.where(open_[old], np.minimum(wanted[old], room), -np.inf)
        to = int(lack.argmax())
        if lack[to] < weight[at]:
            to = int(np.where(open_[old], room, -np.inf).argmax())
        chosen[at] = to
        wanted[old, to] -= weight[at]
        room[to] -= weight[at]
    return blocks.assign(shard=chosen.astype(np.int32), old_shard=np.where(own < shards, own, -1).astype(np.int32))


def _size() -> Column:
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size")


def _deal(docs: DataFrame, present: Column, shards: int) -> tuple[DataFrame, pd.DataFrame]:
    """``docs`` with ``old_shard`` and ``shard``, and the plan they follow: ``(old, block, bytes, shard, old_shard)``."""
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(BLOCKS)).cast("int")
    dealt = docs.select("*", present.cast("string").alias("_old"), block.alias("_block"))
    blocks = dealt.groupBy("_old", "_block").agg(F.sum(_size()).alias("bytes")).collect()
    plan = plan_transfers(pd.DataFrame(blocks, columns=["old", "block", "bytes"]), shards)
    # names come from the rows, since pandas may turn a NULL into NaN
    rows = list(zip([r[0] for r in blocks], *(plan[c].tolist() for c in ("block", "shard", "old_shard"))))
    moves = docs.sparkSession.createDataFrame(rows, "old string, block int, shard int, old_shard int")
    same = dealt["_old"].eqNullSafe(moves["old"]) & (dealt["_block"] == moves["block"])
    # the plan was made on the driver, so it fits a broadcast, and no text is shuffled
    placed = dealt.join(F.broadcast(moves), same)
    return placed.select(*(dealt[c] for c in docs.columns), moves["old_shard"], moves["shard"]), plan


def _write_changed(placed: DataFrame, plan: pd.DataFrame, columns: list[str], path: str) -> list[int]:
    """Write the shards that gain or lose a block under ``path``, and return their numbers."""
    moved = plan[plan["shard"] != plan["old_shard"]]
    numbers = sorted({*moved["shard"].tolist(), *moved["old_shard"].tolist()} - {-1})
    placed.filter(F.col("shard").isin(numbers)).select(*columns, "shard").write.partitionBy("shard").parquet(path)
    return numbers


def reshard(docs: DataFrame, present: Column, shards: int) -> DataFrame:
    """The rows of ``docs(doc_id, text, ...)`` with ``size``, ``old_shard`` and ``shard``.

    ``present`` names the shard a row is in now; there must be no more of them
    than a driver can list.  ``size`` is the text's UTF-8 bytes plus
    ``ROW_BYTES``.  ``old_shard`` is the new shard that took over the present
    one's place, -1 if none did; a row moves if ``shard`` differs from it.
    NULL is a present shard, text and id like any other, and equal rows go
    together.
    """
    return _deal(docs, present, shards)[0].select(*docs.columns, _size(), "old_shard", "shard")


def rewrite_shards(docs: DataFrame, present: Column, shards: int, path: str) -> list[int]:
    """Write the new shards that gain or lose documents under ``path``, as ``shard=N`` folders.

    Returns their numbers; the files of all other shards stay as they are.
    """
    placed, plan = _deal(docs, present, shards)
    return _write_changed(placed, plan, docs.columns, path)


def shard_places(docs: DataFrame, present: Column, shards: int, path: str | None = None) -> DataFrame:
    """Reshard ``docs`` and tell where each document is now: ``(doc_id, size, text_crc32, old_shard, shard, slot)``.

    The shards that change are written under ``path`` as by
    ``rewrite_shards``, by default in the application's own folder, with
    ``old_shard`` beside each document.  Places of documents in them are read
    back from there.  ``slot`` counts from 0 in each shard without a gap.
    Columns ``shard`` and ``old_shard`` of ``docs`` give way to the new ones.
    """
    path = path or fresh_path(docs.sparkSession)
    named = docs.withColumn("_present", present.cast("string")).drop("shard", "old_shard")
    placed, plan = _deal(named, F.col("_present"), shards)
    placed = placed.drop("_present")
    changed = _write_changed(placed, plan, placed.drop("shard").columns, path)
    rows = docs.sparkSession.read.schema(placed.schema).parquet(path)
    if len(changed) < shards:
        rows = rows.unionByName(placed.filter(~F.col("shard").isin(changed)))
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    slim = materialize(rows.select("doc_id", _size(), checksum, "old_shard", "shard"))
    return number_within(slim, "shard", ["doc_id", "text_crc32", "size"], "slot")
