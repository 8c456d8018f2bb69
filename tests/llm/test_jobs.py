"""Run every corpus job through the CLI on edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelrank.llm.__main__ import JOBS, main
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, generate_text

OUTPUT_COLUMN_NAMES = [
    "held_out",
    "fingerprint",
    "licenses",
    "repeats",
    "pieces",
    "n_chars",
    "n_links",
]
IDS = [1, 1, 2, 3, None, None, -4, 2**63 - 1]
TEXTS = [
    generate_text(40, 1),
    generate_text(40, 1),
    None,
    "",
    generate_text(40, 1),
    None,
    "\0 é",
    generate_text(30_000, 2),
]
TABLES = {
    "documents": {"doc_id": IDS, "text": TEXTS, "lang": ["xx", "xx", "xx", None] * 2},
    "labels": {"doc_id": IDS, "toxic": [1, 1, None, 0] * 2},
    "pages": {"page_id": IDS, "url": ["/", "/", None, ""] * 2, "html": TEXTS},
    "embeddings": {
        "vec_id": IDS,
        "embedding": [[1.0], [1.0], None, []] * 2,
        "label": IDS,
    },
    "benchmark": {"item_id": IDS[:-1], "text": TEXTS[:-1]},
}


@pytest.fixture(scope="module", params=[len(IDS), 0], ids=["odd", "empty"])
def runs(request, spark, tmp_path_factory):
    """Return the input row count and a future per job. The jobs are small, so run them concurrently."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, columns in TABLES.items():
        table = pa.table(columns)
        for extra_col in CONFLICTING_COLUMN_NAMES + OUTPUT_COLUMN_NAMES:
            table = table.append_column(extra_col, pa.repeat("x", len(table)))
        pq.write_table(table.slice(0, request.param), data_dir / f"{name}.parquet")

    def run_job(job: str) -> pa.Table:
        main([job, "--data", str(data_dir), "--output", str(data_dir / job)])
        return pq.read_table(data_dir / job)

    with ThreadPoolExecutor(4) as pool:
        return request.param, {job: pool.submit(run_job, job) for job in JOBS}


@pytest.mark.parametrize("job", JOBS)
def test_job_preserves_row_count(runs, job):
    n_rows, futures = runs
    assert futures[job].result().num_rows == n_rows
