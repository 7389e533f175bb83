"""Why a model of trees predicts what it does: each input's Shapley value.

A prediction is a sum over leaves, and a leaf depends only on the few inputs that
its path splits on. An input that is known either leads to the leaf or away from
it; one that is unknown leads there with the share of training rows that it sent
that way. So each leaf needs one small table: for every combination of inputs that
lead to it, what each of them adds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import factorial, inf, prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Leaf(NamedTuple):
    """A leaf's value, and for each input on its path: its place, the range that leads here and the share of rows within it."""

    value: float
    inputs: list[int]
    above: list[float]
    up_to: list[float]
    shares: list[float]


def read_leaves(model: GBTRegressionModel) -> list[Leaf]:
    """All leaves of the model's trees, with values as they enter the prediction."""
    leaves = []

    def descend(node, weight: float, path: dict[int, tuple[float, float, float]]) -> None:
        if node.subtreeDepth() == 0:
            above, up_to, shares = map(list, zip(*path.values(), strict=True)) if path else ([], [], [])
            leaves.append(Leaf(weight * node.prediction(), list(path), above, up_to, shares))
            return
        feature, cut, rows = node.split().featureIndex(), node.split().threshold(), node.impurityStats().count()
        low, high, share = path.get(feature, (-inf, inf, 1.0))
        for child, ends in ((node.leftChild(), (low, min(high, cut))), (node.rightChild(), (max(low, cut), high))):
            descend(child, weight, path | {feature: (*ends, share * child.impurityStats().count() / rows)})

    for tree, weight in zip(model.trees, model.treeWeights, strict=True):
        descend(tree._java_obj.rootNode(), weight, {})
    return leaves


def leaf_table(leaf: Leaf) -> np.ndarray:
    """What each input on the leaf's path adds, by the inputs that lead to the leaf: bit k of the row number stands for the k-th.

    An input joins each set of the others with the chance that these come before it
    in a random order.
    """
    count = len(leaf.inputs)
    table = np.zeros((1 << count, count))
    for leads in range(1 << count):
        known = [float(leads >> k & 1) for k in range(count)]
        for k in range(count):
            others = [j for j in range(count) if j != k]
            joined = sum(factorial(size) * factorial(count - size - 1) / factorial(count)
                         * prod(known[j] if j in earlier else leaf.shares[j] for j in others)
                         for size in range(count) for earlier in combinations(others, size))
            table[leads, k] = leaf.value * (known[k] - leaf.shares[k]) * joined
    return table


def explain_predictions(model: GBTRegressionModel, rows: DataFrame, inputs: list[str]) -> DataFrame:
    """``rows`` with ``base``, the prediction when no input is known, and ``contributions``, each input's part of the rest."""
    leaves = read_leaves(model)
    tables = [leaf_table(leaf) for leaf in leaves]
    base = float(sum(leaf.value * prod(leaf.shares) for leaf in leaves))

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [batch[name].to_numpy(zero_copy_only=False) for name in inputs]
            parts = np.zeros((batch.num_rows, len(inputs)))
            for leaf, table in zip(leaves, tables, strict=True):
                leads = np.zeros(batch.num_rows, int)
                for k, (place, above, up_to) in enumerate(zip(leaf.inputs, leaf.above, leaf.up_to, strict=True)):
                    leads |= ((values[place] > above) & (values[place] <= up_to)).astype(int) << k
                parts[:, leaf.inputs] += table[leads]
            offsets = pa.array(np.arange(batch.num_rows + 1) * len(inputs), pa.int32())
            columns = [batch[name] for name in kept] + [pa.ListArray.from_arrays(offsets, pa.array(parts.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "contributions"])

    kept = [name for name in rows.columns if name not in inputs]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes if name in kept)
    numbers = rows.select(*kept, *[F.col(name).cast("double").alias(name) for name in inputs])
    return numbers.mapInArrow(explain, f"{schema}, contributions array<double>").select(*kept, F.lit(base).alias("base"), "contributions")
