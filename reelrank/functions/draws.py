"""Hash-based pseudorandom values that depend on row contents rather than partitioning."""

import zlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def deterministic_uniform(
    columns: Sequence[str], purpose: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniform value in [0, 1) that is stable across runs, partitioning and task retries.

    ``purpose`` salts the hash so that different uses are independent. Without it, a 5% sample
    would fall entirely within an 80% training split.
    """
    salt = zlib.crc32(f"{purpose}:{seed}".encode())
    # xxhash64 skips nulls, so a bitmask is needed to distinguish (null, 7) from (7, null).
    null_mask = sum(
        F.col(name).isNull().cast("int") * 2**bit for bit, name in enumerate(columns)
    )
    row_hash = F.xxhash64(F.lit(salt), *columns, null_mask)
    return F.shiftrightunsigned(row_hash, 11) / float(1 << 53)
