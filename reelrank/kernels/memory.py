"""Memory allocator tuning for Python workers."""

import numpy as np

# glibc raises its mmap threshold to the largest block freed so far, if that is under 32 MiB.
_MAX_MMAP_THRESHOLD_BYTES = 31 << 20


def reuse_freed_arrays() -> None:
    """Raise the mmap threshold so that large temporaries are reused rather than returned to the OS.

    Otherwise a kernel spends most of its time remapping and zeroing the same pages.
    """
    np.empty(_MAX_MMAP_THRESHOLD_BYTES, np.uint8)
