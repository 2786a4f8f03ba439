"""Integer quantization of embeddings, which makes sums and products exact and order-independent."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numbers import is_finite
from panelcast.llm.arrays import concat_ranges


def quantize_vectors(
    vectors: DataFrame, scale: int, *passthrough_cols: Column
) -> DataFrame:
    """Select `passthrough_cols` and `point`, which is floor(scale * x) for each x in `embedding`.

    Rows whose vector is null, or contains a null or non-finite component, are dropped. Components
    that would overflow are clamped to the 64-bit integer range.
    """
    vector = F.col("embedding").cast("array<double>")
    all_finite = F.forall(vector, lambda value: is_finite(value).eqNullSafe(True))
    quantized = F.transform(vector, lambda value: F.floor(value * scale))
    return vectors.where(all_finite).select(*passthrough_cols, quantized.alias("point"))


def to_padded_matrix(points: pa.ListArray, width: int) -> np.ndarray:
    """Return a matrix with one row per point, zero-padded to `width` columns."""
    lengths = points.value_lengths().to_numpy()
    values = points.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(points), width)
    matrix = np.zeros((len(points), width), values.dtype)
    matrix[np.repeat(np.arange(len(points)), lengths), concat_ranges(0, lengths)] = (
        values
    )
    return matrix
