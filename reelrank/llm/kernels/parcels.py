"""Pack fixed-size records for shuffling, since one row per record would cost several times more."""

import numpy as np
import pyarrow as pa

from reelrank.llm.kernels.ragged import Ragged, mark_run_starts

SCHEMA = "sender bigint, receiver bigint, records binary"


def pack_records(
    records: np.ndarray, receivers: np.ndarray, sender: int = 0
) -> pa.RecordBatch:
    """Serialize records into one row per receiver, preserving their input order."""
    # Downcast because NumPy sorts small integer types in linear time.
    sort_keys = receivers.astype(np.min_scalar_type(receivers.max(initial=0)))
    order = np.argsort(sort_keys, kind="stable")
    starts = np.flatnonzero(mark_run_starts(sort_keys[order]))
    return pa.record_batch(
        {
            "sender": np.full(len(starts), sender),
            "receiver": receivers[order[starts]].astype(np.int64),
            "records": Ragged(
                records.take(order), np.append(starts, len(order))
            ).to_binary(),
        }
    )


def unpack_records(packed: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize packed rows, returning the records and the sender of each record."""
    if not packed.num_rows:
        return np.empty(0, dtype), np.empty(0, np.int64)
    payloads = Ragged.from_binary(packed["records"].combine_chunks())
    senders = np.repeat(
        np.asarray(packed["sender"]), payloads.lengths // dtype.itemsize
    )
    return payloads.values.view(dtype), senders


def build_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records
