"""Ranked lexical search: the documents that answer each query item best by the words they share.

Each task lays a grid of terms by documents over some thousand documents and keeps
it as a K2-treap, whose cells hold what a term adds to a document's score. For each
item the paths to its terms descend together, most promising document ranges
first, and leave ranges that can't reach the best scores found so far.

Only terms that some item asks for enter the grid. Items are searched in blocks, so
that their terms fit every task; each block searches all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.treap import Treap, find_best
from crease.llm.words import find_runs, hash_spans, read_texts, slices
from crease.session import materialize
from crease.sources.tables import read_table

ITEMS_AT_ONCE = 2048
GRID_DOCUMENTS = 1 << 15
LAST = np.iinfo(np.int64).max  # Stands for a missing doc_id, which comes after all others.

TERM = np.zeros(256, bool)
TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def find_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for each term of some texts, and the index of each text's first one. A-Z count as lower case."""
    texts = read_texts(column, lower=True)
    terms = find_runs(TERM[texts.data], texts.offsets)
    return hash_spans(texts.data, terms.starts, terms.ends), terms.offsets


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, n_terms, terms and times for every document with a term: which terms of a sorted ``vocabulary`` it holds, and how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            terms, offsets = find_terms(batch["text"])
            place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
            known = np.flatnonzero(vocabulary[place] == terms)
            cells, times = np.unique((np.searchsorted(offsets, known, "right") - 1) * len(vocabulary) + place[known], return_counts=True)
            ends = pa.array(np.searchsorted(cells, np.arange(batch.num_rows + 1) * len(vocabulary)), pa.int32())
            columns = [pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32))) for values in (cells % len(vocabulary), times)]
            found = pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(offsets), pa.int64()), *columns], ["doc_id", "n_terms", "terms", "times"])
            yield found.filter(pc.greater(found["n_terms"], 0))

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_terms long, terms array<int>, times array<int>")


def weigh(frequency: np.ndarray, n_docs: int) -> np.ndarray:
    """The weight of terms that so many of all documents hold."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)


def build_grid(counted: pa.Table, row_of: np.ndarray, n_docs: int, n_terms: int) -> Treap:
    """The treap of some documents; cells hold the share of its weight that a term adds to a document's score, in millionths."""
    terms, times = (counted[name].combine_chunks() for name in ("terms", "times"))
    sizes = np.diff(terms.offsets.to_numpy())
    length = 75 + 25 * counted["n_terms"].to_numpy() * n_docs // n_terms
    times = times.flatten().to_numpy().astype(np.int64)
    values = 1_000_000_000 * times // (1000 * times + 12 * np.repeat(length, sizes))
    height = max(int(max(len(row_of), counted.num_rows, 2) - 1).bit_length(), 1)
    return Treap(row_of[terms.flatten().to_numpy()], np.repeat(np.arange(counted.num_rows), sizes), values, height)


def gather_tables(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Batches put together until they have so many rows."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(part.num_rows for part in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def search_block(docs: DataFrame, items: list[Row], most: int) -> DataFrame:
    """item_id, item, doc_id and score: the best documents of every task for each of some items."""
    hashes, offsets = find_terms(pa.array([item["text"] for item in items], pa.string()))
    vocabulary = np.unique(np.append(hashes, np.uint64(0)))
    counted = materialize(count_terms(docs, vocabulary), "terms")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = df
    # Rare terms lie next to each other, where most of the grid is empty.
    row_of = np.argsort(np.argsort(frequency, kind="stable"))
    weights = weigh(frequency, n_docs)
    asked = [np.unique(np.searchsorted(vocabulary, hashes[a:b]), return_counts=True) for a, b in zip(offsets, offsets[1:], strict=False)]
    ids = [item["item_id"] for item in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(ids)
        for table in gather_tables(batches, GRID_DOCUMENTS):
            table = table.sort_by("n_terms")  # Documents of like length gain alike from a term.
            doc_ids = pc.fill_null(table["doc_id"], LAST).to_numpy()
            grid = build_grid(table, row_of, n_docs, n_terms)
            for i, (terms, times) in enumerate(asked):
                docs, scores = best[i]
                found, sums = find_best(grid, row_of[terms], weights[terms] * times, most, int(scores[-1]) if len(scores) == most else 1)
                docs, scores = np.append(docs, doc_ids[found]), np.append(scores, sums)
                order = np.lexsort((docs, -scores))[:most]
                best[i] = docs[order], scores[order]
        item = np.repeat(np.arange(len(ids)), [len(docs) for docs, _ in best])
        docs, scores = (np.concatenate(column) for column in zip(*best, strict=True))
        yield pa.RecordBatch.from_arrays(
            [pa.array([ids[i] for i in item], pa.int64()), pa.array(item, pa.int64()), pa.array(docs, mask=docs == LAST), pa.array(scores)], ["item_id", "item", "doc_id", "score"])

    return counted.mapInArrow(search, "item_id long, item long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """item_id, rank, doc_id, score: the ``most`` best documents for every row of ``items`` (item_id, text).

    Equal scores rank by doc_id, a missing one last. Documents that share no term
    with an item, and items without a term (or with a null text), give no row.
    Repeated documents are ranked each, and so is each repeated item. Other
    columns are ignored.
    """
    blocks = batched(items.select("item_id", "text").toLocalIterator(), ITEMS_AT_ONCE)
    found = [search_block(docs, list(block), most).withColumn("block", F.lit(i)) for i, block in enumerate(blocks)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("block", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
