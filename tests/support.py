"""Helpers for building inputs and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from reelrank import limits
from reelrank.sources import schemas

LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    limits.BROADCAST_VECTORS.key: 5,
    limits.TILE_VECTORS.key: 24,
    limits.CELL_VECTORS.key: 16,
    limits.HOT_KEY_ROWS.key: 5,
    limits.SUMS_IN_MEMORY.key: 5,
    limits.EDGES_IN_MEMORY.key: 5,
    limits.LIKES_IN_MEMORY.key: 10,
    limits.LIKES_PER_USER.key: 8,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


@contextmanager
def session_settings(spark, settings: dict):
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@contextmanager
def shuffled(spark, tmp_path):
    """Yield task metrics for the ``with`` block, populated from the Spark event log on exit.

    ``rows`` and ``bytes`` are shuffle write totals; ``scanned`` is the number of input rows read.
    """
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    (log_dir := tmp_path / "events").mkdir()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty(60_000)
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "log").read_text().splitlines()):
        if shuffle_metrics := event.get("Task Metrics", {}).get(
            "Shuffle Write Metrics"
        ):
            metrics["rows"] += shuffle_metrics["Shuffle Records Written"]
            metrics["bytes"] += shuffle_metrics["Shuffle Bytes Written"]
        if input_metrics := event.get("Task Metrics", {}).get("Input Metrics"):
            metrics["scanned"] += input_metrics["Records Read"]


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in schemas.BY_TABLE[table_name].split(", ")]
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in fields}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def add_file(data_dir, table_name: str, rows: list[tuple]) -> None:
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Write to a hidden file, then rename, so a running stream never reads a partial file.
    pq.write_table(to_arrow_table(table_name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"part-{part_number}.parquet")


def write_tables(data_dir, **tables: list[tuple]) -> str:
    """Write each table round-robin across two Parquet files and return the data directory."""
    for table_name, rows in tables.items():
        add_file(data_dir, table_name, rows[0::2])
        add_file(data_dir, table_name, rows[1::2])
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in schemas.BY_TABLE:
            path = Path(data_dir) / f"{table_name}.parquet"
            conn.register(
                table_name,
                (
                    pq.read_table(path)
                    if path.exists()
                    else to_arrow_table(table_name, [])
                ),
            )
        return conn.sql(query).to_arrow_table()


def valid_ratings(data_dir: str) -> pd.DataFrame:
    query = """SELECT user_id, movie_id, rating, ts FROM ratings
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5"""
    return run_sql(data_dir, query).to_pandas()


def read_vectors(data_dir: str, table_name: str) -> dict[int, np.ndarray]:
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return {row["id"]: np.array(row["features"]) for row in rows}


def collect_sorted_rows(df) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in df.collect()), key=lambda row: [*map(_sort_key, row)]
    )


def _sort_key(value):
    return (value is not None, value)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order, with a 1e-9 tolerance for floats."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sortable_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in sortable_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name
