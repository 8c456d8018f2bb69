"""Column expressions for passing whole texts to a kernel."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.kernels.memory import reuse_freed_arrays
from reelrank.llm.kernels.ragged import SLICE_BYTES, split_by_size


def as_text(column: Column | str) -> Column:
    """Return the text as valid UTF-8: null becomes empty, and invalid bytes become U+FFFD."""
    return F.make_valid_utf8(as_bytes(column).cast("string"))


def as_bytes(column: Column | str) -> Column:
    """Cast the text to binary, treating null as empty."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string").cast("binary"), F.lit(b""))


def apply_in_slices(
    kernel: Callable[[pa.Array], pa.Array],
    column: Column,
    data_type: str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to a column of texts or lists, about ``size`` bytes or entries at a time."""

    def apply_kernel(values: pa.Array) -> pa.Array:
        reuse_freed_arrays()
        return pa.concat_arrays(
            [kernel(chunk) for chunk in split_by_size(values, size)]
        )

    return F.arrow_udf(apply_kernel, data_type)(column)
