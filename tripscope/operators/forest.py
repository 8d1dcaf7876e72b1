"""Predictions of a saved random forest for whole batches of rows.

``PipelineModel.transform`` takes every row through each encoder as a vector of its own
and then down every tree. Here each test of a tree is made for a batch of rows at once, on
plain columns; where all rows of a batch go the same way, as they do for requests with one
departure time, the other way is never looked at. The predictions are the same to the last bit.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoderModel, StringIndexerModel, VectorAssembler, VectorIndexerModel
from pyspark.sql import Column
from pyspark.sql import functions as F

# Ship this module's task code by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TEST = re.compile(r"If \(feature (\d+) (<=|in) (.+)\)$")


def _tree(lines: Iterator[str]) -> float | tuple:
    """A leaf's prediction, or (feature, threshold or categories of the left side, left, right)."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return float(line.removeprefix("Predict: "))
    feature, kind, value = _TEST.match(line).groups()
    goes_left = float(value) if kind == "<=" else [float(v) for v in value.strip("{}").split(",")]
    left = _tree(lines)
    next(lines)  # the line that begins the right side
    return int(feature), goes_left, left, _tree(lines)


def trees_of(description: str) -> list[float | tuple]:
    """The trees that a forest's ``toDebugString`` describes."""
    lines = iter(description.splitlines()[1:])
    return [_tree(lines) for line in lines if line.strip().startswith("Tree ")]


def _features(model: PipelineModel) -> list[tuple[str, list[str] | None, int]]:
    """For each place of the feature vector: its column and, for one level of a category, all levels and the level's number."""
    indexed = {s.getOutputCol(): (s.getInputCol(), list(s.labels)) for s in model.stages if isinstance(s, StringIndexerModel)}
    encoded = {name: indexed[source] for s in model.stages if isinstance(s, OneHotEncoderModel)
               for name, source in zip(s.getOutputCols(), s.getInputCols())}
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    return [place for name in assembler.getInputCols() for place in (
        [(encoded[name][0], encoded[name][1], i) for i in range(len(encoded[name][1]))] if name in encoded else [(name, None, 0)])]


def _predicted(node: float | tuple, values: Callable[[int], np.ndarray]) -> float | np.ndarray:
    if isinstance(node, float):
        return node
    feature, goes_left, left, right = node
    here = np.isin(values(feature), goes_left) if isinstance(goes_left, list) else values(feature) <= goes_left
    if here.all():
        return _predicted(left, values)
    if not here.any():
        return _predicted(right, values)
    return np.where(here, _predicted(left, values), _predicted(right, values))


def forest_prediction(model: PipelineModel) -> Column:
    """The prediction of a pipeline that ends in a random forest, from the columns that its encoders read."""
    features = _features(model)
    indexer = next(s for s in model.stages if isinstance(s, VectorIndexerModel))
    categories = {int(f): {float(v): int(i) for v, i in found.items()} for f, found in indexer.categoryMaps.items()}
    trees = trees_of(model.stages[-1].toDebugString)
    levels = {column: found for column, found, _ in features}
    place = {column: i for i, column in enumerate(levels)}

    @F.pandas_udf("double")
    def predicted(*columns: pd.Series) -> pd.Series:
        known = {}

        def values(feature: int) -> np.ndarray:
            if feature not in known:
                column, found, number = features[feature]
                v = columns[place[column]].to_numpy(np.float64)
                v = v if found is None else (v == number + 1).astype(np.float64)
                if feature in categories:  # a value that training never saw gets a number of its own
                    numbers = categories[feature]
                    v = np.select([v == value for value in numbers], list(numbers.values()), len(numbers))
                known[feature] = v
            return known[feature]

        total = np.zeros(len(columns[0]))
        for tree in trees:
            total += _predicted(tree, values)
        return pd.Series(total / len(trees))

    return predicted(*[
        F.col(column).cast("double") if found is None
        else F.coalesce(F.array_position(F.array(*map(F.lit, found)), F.col(column)), F.lit(0)).cast("double")
        for column, found in levels.items()])
