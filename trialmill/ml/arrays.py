"""Convert batches of feature vectors to NumPy arrays in sparse coordinate (COO) format."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPARSE_VECTOR_TYPE = 0


def get_nonzero_entries(
    vectors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, feature index and value of each nonzero in unwrapped Spark ML vectors, in row order."""
    lengths = pc.list_value_length(vectors.field("values")).to_numpy()
    values = pc.list_flatten(vectors.field("values")).to_numpy()
    row_indices = np.repeat(np.arange(len(vectors)), lengths)
    feature_indices = (
        np.arange(len(row_indices)) - (np.cumsum(lengths) - lengths)[row_indices]
    )
    feature_indices[
        vectors.field("type").to_numpy()[row_indices] == _SPARSE_VECTOR_TYPE
    ] = pc.list_flatten(vectors.field("indices")).to_numpy()
    is_nonzero = values != 0
    return row_indices[is_nonzero], feature_indices[is_nonzero], values[is_nonzero]
