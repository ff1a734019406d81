"""Per-partition aggregation for one Newton step of logistic regression."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from rinkcast.models.blocks import iter_blocks, read_block_inputs, unpack

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def loss_and_derivatives(
    batches: Iterator[pa.RecordBatch], coefficients: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the weighted log loss, gradient and Hessian, flattened to (`position`, `term`) rows.

    Each block must contain one feature per coefficient, followed by the sample weight.
    """
    n = len(coefficients)
    partial_sums = np.zeros(1 + n + n * n)
    for block in iter_blocks(batches):
        inputs = read_block_inputs(block, n + 1)
        labels = unpack(block["label"])
        x, weights = inputs[:-1], inputs[-1]
        margins = coefficients @ x
        p = 0.5 + 0.5 * np.tanh(margins / 2)
        loss = weights @ (np.logaddexp(0, margins) - labels * margins)
        scaled = x * np.sqrt(weights * p * (1 - p))
        partial_sums += np.hstack(
            [loss, x @ (weights * (p - labels)), (scaled @ scaled.T).ravel()]
        )
    yield pa.record_batch(
        {"position": np.arange(len(partial_sums)), "term": partial_sums}
    )
