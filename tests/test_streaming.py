"""Tests that streams match batch results regardless of micro-batch boundaries and restarts."""

import random
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from reelrank.definitions import load_sql_definition
from reelrank.operators.als import AlsSettings
from reelrank.sources import deliveries
from reelrank.sources.dataset import Dataset
from reelrank.sources.model_store import load_model
from reelrank.sources.table import Table, ManifestLog
from reelrank.streaming import retraining
from reelrank.streaming.ingest import start_rating_ingest, stream_ingest_rating_files
from reelrank.streaming.ratings import stream_user_vectors
from reelrank.streaming.requests import stream_serve_requests
from tests.direct import assert_same_vectors, entries_by_id, fit_reference_vectors
from tests.odd_data import COLD_USER, make_edge_case_tables
from tests.support import (
    add_file,
    assert_same_rows,
    read_vectors,
    collect_sorted_rows,
    run_sql,
    valid_ratings,
    write_tables,
)


def split_into_three_batches(rows):
    shuffled = random.Random(6).sample(rows, len(rows))
    return [shuffled[start::3] for start in range(3)]


def crash_after_first_write(run_stream):
    """Run a stream and fail it after its first table write, before the batch is committed."""
    original_publish = ManifestLog.publish

    def publish_then_fail(manifest_log, manifest):
        original_publish(manifest_log, manifest)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ManifestLog, "publish", publish_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_stream()


def run_batches_with_crash(spark, job, table_name, tmp_path):
    """Run the job on a table split into three random batches, crashing during the second."""
    tables = make_edge_case_tables()
    first_batch, second_batch, third_batch = split_into_three_batches(
        tables.pop(table_name)
    )
    data_dir = write_tables(tmp_path / "data", **tables)

    def run_batch(rows):
        add_file(data_dir, table_name, rows)
        return job(spark, data_dir, tmp_path / "out")

    run_batch(first_batch)
    crash_after_first_write(lambda: run_batch(second_batch))
    return run_batch(third_batch)


def test_final_user_vectors_match_reference_fit(spark, odd_dir, tmp_path, both_plans):
    actual = run_batches_with_crash(
        spark, stream_user_vectors, "ratings", tmp_path
    ).toPandas()
    ratings = valid_ratings(odd_dir)
    movie_vectors = read_vectors(odd_dir, "movie_factors")
    expected = fit_reference_vectors(ratings, "user_id", movie_vectors)
    assert_same_vectors(entries_by_id(actual, "user_id"), expected, 1e-10)
    expected_counts = ratings[
        ratings.movie_id.isin(list(movie_vectors))
    ].user_id.value_counts()
    assert dict(zip(actual.user_id, actual.n_ratings)) == expected_counts.to_dict()


def test_incremental_ingest_keeps_ledger_ratings_and_quarantine_consistent(
    spark, odd_dir, tmp_path
):
    landing_dir = tmp_path / "landing"

    def ingest_batch(batch_index):
        for file_name, _, line in split_into_three_batches(
            make_edge_case_tables()["rating_lines"]
        )[batch_index]:
            partition_dir = landing_dir / f"file_name={file_name.replace('%', '%25')}"
            partition_dir.mkdir(parents=True, exist_ok=True)
            with open(
                partition_dir / f"piece-{batch_index}", "a", encoding="utf-8"
            ) as part_file:
                part_file.write(line + "\n")
        lines = deliveries.stream_lines(spark, str(landing_dir))
        start_rating_ingest(lines, str(tmp_path)).awaitTermination()

    ingest_batch(0)
    crash_after_first_write(lambda: ingest_batch(1))
    ingest_batch(2)
    ledger, ratings, quarantine = (
        Table(spark, tmp_path / name).read().toArrow()
        for name in ("file_ledger", "landed_ratings", "landed_ratings_quarantine")
    )
    expected = run_sql(
        odd_dir, load_sql_definition("stream_ingest_rating_files", "streaming")
    )
    assert_same_rows(ledger, expected)
    assert_same_rows(
        ratings, run_sql(odd_dir, load_sql_definition("ingest_ratings_csv"))
    )
    assert quarantine.num_rows == sum(ledger["n_rejected"].to_pylist())


def test_requests_are_served_during_training(spark, odd_dir, tmp_path, monkeypatch):
    dataset = Dataset(spark, odd_dir)
    source = Dataset(spark, tmp_path / "in")
    output_dir = str(tmp_path)
    retraining.release_model(dataset.model, dataset.ratings, dataset.movies, output_dir)
    training_started = threading.Event()
    resume_training = threading.Event()
    original_train = retraining.train_als

    def blocking_train(*args):
        training_started.set()
        assert resume_training.wait(300)
        return original_train(*args)

    def send_requests(*requests):
        timestamp = make_edge_case_tables()["rec_requests"][0][1]
        rows = [
            (request_id, timestamp, str(user_id), 4) for request_id, user_id in requests
        ]
        add_file(source.folder, "rec_requests", rows)
        stream = source.stream("rec_requests")
        retraining.start_live_serving(
            stream, dataset.movies, output_dir
        ).awaitTermination()

    monkeypatch.setattr(retraining, "train_als", blocking_train)
    add_file(source.folder, "ratings", make_edge_case_tables()["ratings"])
    training_query = retraining.start_retraining(
        source.stream("ratings"),
        dataset.movies,
        output_dir,
        "1 second",
        settings=AlsSettings(iterations=2),
    )
    try:
        assert training_started.wait(300)
        send_requests((1, 4), (2, COLD_USER))
        resume_training.set()
        training_query.processAllAvailable()
        add_file(source.folder, "ratings", [(4, 4, 4.0, 4)])
        training_query.processAllAvailable()
        send_requests((1, 4), (3, COLD_USER))
    finally:
        resume_training.set()
        training_query.stop()

    responses = Table(spark, tmp_path / "live_answers").read()
    response_counts = responses.groupBy("request_id", "model_generation").count()
    assert collect_sorted_rows(response_counts) == [(1, 0, 4), (3, 1, 4)]
    outcomes = (
        Table(spark, tmp_path / "live_requests").read().select("request_id", "outcome")
    )
    assert collect_sorted_rows(outcomes) == [
        (1, "served"),
        (2, "unknown_user"),
        (3, "served"),
    ]


def wait_until(condition):
    deadline = time.monotonic() + 300
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_job_hot_swaps_model_twice_and_resumes_after_restart(
    spark, tmp_path, monkeypatch
):
    tables = make_edge_case_tables() | {"rec_requests": [], "live_ratings": []}
    data_dir = write_tables(tmp_path / "in", **tables)
    timestamp = make_edge_case_tables()["rec_requests"][0][1]
    job = partial(
        retraining.stream_retrain_and_swap_model, spark, data_dir, str(tmp_path)
    )
    training_started = threading.Semaphore(0)
    resume_training = threading.Semaphore(0)
    original_train = retraining.train_als

    def blocking_train(ratings, settings):
        training_started.release()
        assert resume_training.acquire(timeout=300)
        return original_train(ratings, AlsSettings(iterations=1))

    def send_request(request_id):
        add_file(data_dir, "rec_requests", [(request_id, timestamp, "4", 4)])
        responses = Table(spark, tmp_path / "live_answers")
        wait_until(
            lambda: responses.exists() and responses.read().count() == 4 * request_id
        )

    def complete_model_swap(generation):
        assert training_started.acquire(timeout=300)
        send_request(generation)
        resume_training.release()
        load_served_model = partial(load_model, spark, f"{tmp_path}/model")
        wait_until(lambda: load_served_model().metadata.get("generation") == generation)

    monkeypatch.setattr(retraining, "train_als", blocking_train)
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(job, serve_every="1 second", train_every="1 second")
        try:
            complete_model_swap(1)
            add_file(data_dir, "live_ratings", [(1, 1, 4.0, 1, timestamp)] * 1_000)
            complete_model_swap(2)
            send_request(3)
        finally:
            resume_training.release(2)
            queries = spark.streams.active
            for query in queries:
                query.processAllAvailable()
            for query in queries:
                query.stop()
        job_future.result()

    add_file(
        data_dir,
        "rec_requests",
        [(request_id, timestamp, "4", 4) for request_id in (1, 4)],
    )
    response_counts = job().groupBy("request_id", "model_generation").count()
    assert collect_sorted_rows(response_counts) == [
        (1, 0, 4),
        (2, 1, 4),
        (3, 2, 4),
        (4, 2, 4),
    ]
    assert not training_started.acquire(blocking=False)


def test_interrupted_archive_restore_loses_no_files(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_restore = deliveries.restore_files

    def restore_partially_then_fail(lines, folder):
        original_restore(lines.limit(5), folder)
        raise InterruptedError

    (tmp_path / "landing" / "_temporary").mkdir(parents=True)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(deliveries, "restore_files", restore_partially_then_fail)
        stream_ingest_rating_files(spark, odd_dir, tmp_path)
    expected = run_sql(
        odd_dir, load_sql_definition("stream_ingest_rating_files", "streaming")
    )
    for _ in range(2):
        assert_same_rows(
            stream_ingest_rating_files(spark, odd_dir, tmp_path).toArrow(), expected
        )


def test_restarted_server_reuses_recommendations_until_inputs_change(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **make_edge_case_tables())

    def serve_and_count_snapshots() -> int:
        stream_serve_requests(spark, data_dir, tmp_path)
        return len(list(tmp_path.glob("lists/*/data/*")))

    assert serve_and_count_snapshots() == serve_and_count_snapshots() == 1
    add_file(data_dir, "ratings", [(4, 4, 4.0, 4)])
    assert serve_and_count_snapshots() == 2
