"""Find similar items by shared bands of their signatures, and join links into classes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.llm.shared import stored

#: Pairs compared at once, and members of a bucket that one block holds; larger buckets are
#: compared block by block, each two blocks in a group of their own.
PAIRS, BLOCK = 1 << 17, 1024

GROUPS = "key long, band int, block int, other int, mine int, item long, signature binary"


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables that hold all rows of each of their keys, from batches sorted by key."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        first = group_starts(pa.Table.from_batches([batch]), keys)
        last = int(first[-1])
        if waiting and any(waiting[0][k][0] != batch[k][0] for k in keys):
            yield pa.Table.from_batches(waiting)
            waiting = []
        if last:
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for k in keys:
        column = table[k].to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def pairs_within(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of positions that lie in one of the consecutive groups, some at a time."""
    ends = np.repeat(np.cumsum(sizes), sizes)
    fans = ends - np.arange(len(ends)) - 1
    sums = np.cumsum(fans)
    i = 0
    while i < len(fans):
        j = max(i + 1, int(np.searchsorted(sums, (sums[i - 1] if i else 0) + PAIRS, side="right")))
        fan = fans[i:j]
        one = np.repeat(np.arange(i, j), fan)
        yield one, one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(fan) - fan, fan)
        i = j


def signatures(column: pa.ChunkedArray) -> np.ndarray:
    """Equally long binaries as rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def found_here(marks: np.ndarray, one: np.ndarray, two: np.ndarray, band: np.ndarray, width: int) -> np.ndarray:
    """Whether a bucket's band is the first that both rows share, so that each pair counts once."""
    out = np.zeros(len(one), dtype=bool)
    for i in range(0, len(one), PAIRS):
        a, b = one[i : i + PAIRS], two[i : i + PAIRS]
        same = (marks[a] == marks[b]).reshape(len(a), marks.shape[1] // width, width).all(axis=2)
        out[i : i + PAIRS] = same.argmax(axis=1) == band[a]
    return out


def meetings(keys: DataFrame, items: DataFrame) -> DataFrame:
    """Items with a common ``key``, with their ``signature``, in groups of bounded size.

    ``keys`` has ``item``, ``band`` and ``key``. The groups are those of equal ``key``, ``block``
    and ``other``: each two blocks of a large bucket meet in one, and ``mine`` tells them apart.
    """
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    blocks = shared.select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    return (
        keys.join(blocks, "key").withColumn("mine", F.pmod(F.hash("item"), "blocks"))
        .select("key", "band", "item", "mine", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
        .select("key", "band", F.least("mine", "with").alias("block"), F.greatest("mine", "with").alias("other"), "mine", "item")
        .join(items.select("item", "signature"), "item")
    )


def similar_groups(items: DataFrame, bands: int, width: int, alike: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Groups of items within which all promising pairs are found.

    ``items`` has a distinct ``item`` and a ``signature`` of ``bands`` times ``width`` bytes. Items
    that share a band meet in its bucket. Those that have a partner there, which they didn't meet
    in an earlier band and whose signature is ``alike``, stay. A bucket of more than ``BLOCK``
    items is dealt into blocks, and each two of them meet in a group of their own, so no task
    holds or compares a large bucket.
    """
    numbers = F.sequence(F.lit(0), F.lit(bands - 1))
    hashes = F.transform(numbers, lambda t: F.xxhash64(t, F.substring("signature", t * width + 1, F.lit(width))))
    keys = items.select("item", F.posexplode(hashes).alias("band", "key"))
    met = meetings(keys, items)
    order = ["key", "block", "other"]

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, order):
            marks, band, mine = signatures(table["signature"]), table["band"].to_numpy(), table["mine"].to_numpy()
            across = table["block"].to_numpy() != table["other"].to_numpy()
            sizes = np.diff(np.append(group_starts(table, order), table.num_rows))
            needed = np.zeros(table.num_rows, dtype=bool)
            for a, b in pairs_within(sizes):
                near = alike(marks[a], marks[b]) & ~(across[a] & (mine[a] == mine[b]))
                a, b = a[near], b[near]
                here = found_here(marks, a, b, band, width)
                needed[a[here]] = needed[b[here]] = True
            table = table.filter(pa.array(needed))
            if table.num_rows:
                yield from table.to_batches()

    columns = [field.split()[0] for field in GROUPS.split(", ")]
    return met.repartition(*order).sortWithinPartitions(*order, "item").select(columns).mapInArrow(promising, GROUPS)


def seen_bits(items: DataFrame, size: int = 26) -> np.ndarray:
    """A bit map of 2^``size`` bits (8 MB) in which every item's bit is set.

    It lets a scan skip most rows of other items before a join; its size is fixed, and the join
    decides, so a crowded map costs time but never rows.
    """
    bit = F.col("item").bitwiseAND((1 << size) - 1)
    words = items.select(F.shiftright(bit, 6).alias("word"), F.expr("shiftleft(1L, cast(item & 63 as int))").alias("bits"))
    rows = words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(1 << (size - 6), dtype=np.uint64)
    out[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return out


def maybe_seen(bits: np.ndarray, items: np.ndarray) -> np.ndarray:
    at = items.view(np.uint64) & np.uint64(64 * len(bits) - 1)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def connected(links: DataFrame) -> DataFrame:
    """``item`` and the least item of its class, ``root``, for links (``item``, ``root``).

    Each round links every item's neighbours to the least one, first all larger neighbours, then
    all smaller ones, until only stars are left. Rounds are few, as the largest distance falls
    fast, and each is written down, so a lost executor repeats one round at most.
    """
    stars = stored(links.filter("item <> root").select(F.greatest("item", "root").alias("item"), F.least("item", "root").alias("root")).distinct())
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("item"), F.col("item").alias("root")))
        least = both.groupBy("item").agg(F.least(F.min("root"), F.col("item")).alias("least"))
        larger = both.join(least, "item").filter("root > item").select(F.col("root").alias("item"), F.col("least").alias("root")).filter("item <> root").distinct()
        least = larger.groupBy("item").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "item")
        stars = stored(
            smaller.select("root", "least").filter("root <> least").unionByName(least.select(F.col("item").alias("root"), "least"))
            .distinct().select(F.col("root").alias("item"), F.col("least").alias("root"))
        )
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("item", "root"))).first()
        if now == before:
            return stars
        before = now
