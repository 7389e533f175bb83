"""Groups of near-duplicate documents: a similarity join on word shingles.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a threshold; a group is everything reachable by links.

1. Each text becomes its set of 64-bit shingle hashes. Equal sets share one
   node, so exact copies cost nothing further. Fifty short keys of four minima
   each are drawn from the set; two sets at the threshold of 0.8 share none with
   a chance of (1 - 0.8^4)^50 < 4e-12.
2. Sets that share a key meet in a tile, named by the smallest node that holds
   the key and by a band of set sizes. A large tile is cut into blocks, and sets
   meet within their block first. Then one set of each group found so far stands
   for it, which joins the groups of a cluster of copies. Only what still isn't
   connected with a tile's largest group meets all its blocks. So the work grows
   in proportion to a cluster, and no task ever holds more than two blocks.
3. Where sets meet, hashed bitmaps bound every overlap from above; only pairs that
   may still reach the threshold, and are not connected yet, have their sorted
   arrays intersected exactly.
4. Groups grow over all tiles by alternating star contractions, in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.components import connect
from crease.llm.membership import Membership, collect_membership
from crease.llm.words import hash_spans, hash_windows, mix, read_texts, slices, split_words
from crease.session import materialize
from crease.sources.tables import read_table

KEYS, MINIMA = 50, 4
BLOCK_ROWS = 2048
_random = np.random.default_rng(20)
FLIPS = _random.integers(0, 2**32, (KEYS * MINIMA, 1), np.uint32)
FACTORS = _random.integers(0, 2**31, (KEYS * MINIMA, 1), np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted, distinct hashes of its runs of ``width`` words.

    A text with fewer words has its whole sequence as one shingle; one without
    words, or null, has none. A-Z count as lower case.
    """
    texts = read_texts(column, lower=True)
    words = split_words(texts)
    hashes = hash_spans(texts.data, words.starts, words.ends)
    windows = hash_windows(hashes, width)
    for begin, end in zip(words.offsets[:-1], words.offsets[1:], strict=True):
        if end - begin >= width:
            yield np.unique(windows[begin : end - width + 1])
        else:
            yield hash_windows(hashes[begin:end], end - begin) if end > begin else hashes[:0]


def name_node(shingles: np.ndarray) -> int:
    """A signed 64-bit name of the whole set."""
    return int((mix(shingles).sum() ^ mix(np.array([len(shingles)], np.uint64))[0]).astype(np.int64))


def draw_keys(shingles: np.ndarray) -> np.ndarray:
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.full(KEYS * MINIMA, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 1024):
        minima = np.minimum(minima, ((short[at : at + 1024] ^ FLIPS) * FACTORS).min(axis=1))
    keys = np.arange(KEYS, dtype=np.uint64)
    for part in minima.reshape(KEYS, MINIMA).T:
        keys = mix(keys ^ part)
    return keys.astype(np.int64)


def sign(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sizes, nodes, keys = [], [], []
        for shingles in shingle_sets(batch["text"], width):
            sizes.append(len(shingles))
            nodes.append(name_node(shingles) if len(shingles) else None)
            keys.append(draw_keys(shingles) if len(shingles) else [])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "node", "keys"])


def extract_sets(batches: Iterator[pa.RecordBatch], width: int, wanted: Membership) -> Iterator[pa.RecordBatch]:
    """The shingle arrays of documents that share a key with another set."""
    for batch in slices(batches):
        found = [(name_node(s), s.tobytes()) for s in shingle_sets(batch["text"], width) if len(s)]
        kept = wanted.holds(np.array([node for node, _ in found], np.int64)) if found else []
        found = [row for row, keep in zip(found, kept, strict=True) if keep]
        yield pa.RecordBatch.from_arrays(
            [pa.array([node for node, _ in found], pa.int64()), pa.array([s for _, s in found], pa.binary())], ["node", "shingles"])


def draw_bitmap(shingles: np.ndarray, bits: int) -> np.ndarray:
    marks = np.zeros(bits, bool)
    marks[shingles & np.uint64(bits - 1)] = True
    return np.packbits(marks).view(np.uint64)


def link_tile(table: pa.Table, percent: int) -> pa.Table:
    """Connected sets of a tile, each with the smallest node it is connected with here.

    Sets of the same ``known`` group count as connected. Where there are two
    sides, only sets of different sides are compared.
    """
    table = table.sort_by("n_shingles")
    nodes, sides = table["node"].to_numpy(), table["side"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    two_sides = sides.min() != sides.max()
    bits = 1 << int(np.clip(8 * sizes[-1], 512, 32768) - 1).bit_length()
    bitmaps = np.array([draw_bitmap(s, bits) for s in sets])
    labels = np.unique(table["known"].to_numpy(), return_inverse=True)[1]
    for i, size in enumerate(sizes):
        stop = int(np.searchsorted(sizes * percent, size * 100, "right"))
        if stop <= i + 1:
            continue
        differing = np.bitwise_count(bitmaps[i + 1 : stop] ^ bitmaps[i]).sum(axis=1, dtype=np.int64)
        both = sizes[i + 1 : stop] + size
        overlap = (both - differing) // 2
        possible = 100 * overlap >= percent * (both - overlap)
        if two_sides:
            possible &= sides[i + 1 : stop] != sides[i]
        others = np.flatnonzero(possible) + i + 1
        while len(others := others[labels[others] != labels[i]]):
            j, others = others[0], others[1:]
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (size + sizes[j] - shared):
                labels[labels == labels[j]] = labels[i]
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, labels, nodes)
    roots = least[labels]
    return pa.table({"a": nodes[roots != nodes], "b": roots[roots != nodes]})


TILE = ["hub", "band"]


def deal(key: str, blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(key)), blocks)


def find_tiles(signed: DataFrame) -> DataFrame:
    """Which sets share a tile: node, n_shingles, the tile's hub and band, and the set's block of all its blocks."""
    postings = signed.select("node", "n_shingles", F.explode("keys").alias("key"))
    shared = (postings.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("top"))
              .where("hub < top").select("key", "hub"))
    bands = F.array_distinct(F.array(F.floor(F.log2("n_shingles")), F.floor(F.log2(F.col("n_shingles") * 1.25))))
    members = materialize(postings.join(shared, "key").select("node", "n_shingles", "hub").distinct()
                          .withColumn("band", F.explode(bands)), "members")
    blocks = (members.groupBy(*TILE).agg(F.count("*").alias("rows")).where("rows > 1")
              .select(*TILE, F.ceil(F.col("rows") / BLOCK_ROWS).alias("blocks")))
    return members.join(blocks, TILE).withColumn("block", deal("block", F.col("blocks")))


def link_sets(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """a, b: links between sets that meet (node, n_shingles, hub, band, block, other, side, known)."""
    return materialize(met.join(sets, "node").groupBy(*TILE, "block", "other").applyInArrow(lambda t: link_tile(t, percent), "a long, b long"), "links")


def label(members: DataFrame, links: DataFrame) -> DataFrame:
    """Adds ``known``, the group that each set belongs to by the links so far."""
    roots = connect(links).select(F.col("member").alias("node"), "root")
    return materialize(members.join(roots, "node", "left").withColumn("known", F.coalesce("root", "node")).drop("root"), "known")


def link_tiles(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Enough links to connect all sets of a tile that are similar, directly or through others."""
    none = F.lit(0).cast("long")
    links = link_sets(tiles.select("node", "n_shingles", *TILE, "block", none.alias("other"), none.alias("side"), F.col("node").alias("known")), sets, percent)
    crowded = tiles.where("blocks > 1")
    if crowded.isEmpty():
        return links
    chosen = label(crowded, links).groupBy(*TILE, "known").agg(F.min(F.struct("node", "n_shingles")).alias("one")).select(*TILE, "known", "one.*")
    sizes = chosen.groupBy(*TILE).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    links = links.unionByName(link_sets(chosen.join(sizes, TILE).select(
        "node", "n_shingles", *TILE, deal("chosen", F.col("parts")).alias("block"), none.alias("other"), none.alias("side"), "known"), sets, percent))
    members = label(crowded, links)
    groups = members.groupBy(*TILE, "known").agg(F.count("*").alias("rows"))
    largest = (groups.groupBy(*TILE).agg(F.max_by("known", F.struct("rows", "known")).alias("largest"), F.ceil((F.sum("rows") - F.max("rows")) / BLOCK_ROWS).alias("parts"))
               .where("parts > 0"))
    members = materialize(members.join(largest, TILE), "apart")
    rest = members.where("known <> largest")
    met = (members.withColumns({"side": none, "other": F.explode(F.sequence(F.lit(0), F.col("parts") - 1))})
           .unionByName(rest.withColumns({"side": none + 1, "other": deal("rest", F.col("parts")), "block": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))})))
    return links.unionByName(link_sets(met.select("node", "n_shingles", *TILE, "block", "other", "side", "known"), sets, percent))


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id of the row's group, itself included.
    A text without words is linked with nothing and keeps its own doc_id. Rows
    that repeat stay, and null ids count as larger than any other; a group of
    nothing but null ids has a null ``component_id``. Other columns are ignored.
    ``percent`` (80 or more) is the least similarity in hundredths.
    """
    docs = docs.select("doc_id", "text")
    signed = materialize(docs.mapInArrow(lambda b: sign(b, width), "doc_id long, n_shingles long, node long, keys array<long>"), "shingles")
    tiles = materialize(find_tiles(signed), "tiles")
    wanted = collect_membership(tiles.select("node"))
    sets = materialize(docs.mapInArrow(lambda b: extract_sets(b, width, wanted), "node long, shingles binary")
                       .groupBy("node").agg(F.first("shingles").alias("shingles")), "sets")
    roots = connect(link_tiles(tiles, sets, percent))
    rooted = (signed.select("doc_id", "n_shingles", "node").join(roots.withColumnRenamed("member", "node"), "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    smallest = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("rows")).where("rows > 1")
    return (rooted.join(smallest.drop("rows"), "root", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on five-word shingles with a similarity of 0.8 or more."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))
