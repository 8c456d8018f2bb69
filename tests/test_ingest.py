"""Tests for CSV exports, file ingestion, quarantine tables and merges."""

import pytest
from pyspark.sql import functions as F

from reelrank.operators import lines
from reelrank.plans import ingest
from reelrank.sources import deliveries, exports, schemas
from reelrank.sources.dataset import Dataset
from reelrank.sources.table import Table
from tests.odd_data import make_edge_case_tables
from tests.support import (
    add_file,
    collect_sorted_rows,
    session_settings,
    shuffled,
    write_tables,
)

# All CSV lines in this file are synthetic, and many are intentionally malformed.
EXPECTED_RATING_STATUSES = {
    "userId,movieId,rating,timestamp": "skipped",
    "": "skipped",
    '"01","2","4.50",""': "accepted",
    "1,2,3": "wrong_field_count",
    "1,2,3,4,5": "wrong_field_count",
    "-1,2,3,4": "bad_user_id",
    "1,9223372036854775808,3,4": "bad_movie_id",
    "1,2,NaN,4": "bad_rating",
    "1,2,5.5,4": "bad_rating",
    '1,2,3,"4': "bad_timestamp",
}
EXPECTED_MOVIE_STATUSES = {
    "movieId,title,genres": "skipped",
    '1,"a,""b""",': "accepted",
    "x,a,b": "bad_movie_id",
    '1,"a,b"': "wrong_field_count",
    '1,"a,b': "bad_quoting",
    '1,a"b,c': "bad_quoting",
}


@pytest.mark.parametrize(
    "parse, verdicts",
    [
        (lines.parse_rating_lines, EXPECTED_RATING_STATUSES),
        (lines.parse_movie_lines, EXPECTED_MOVIE_STATUSES),
    ],
)
def test_parser_assigns_expected_status_to_each_line(spark, parse, verdicts):
    parsed_df = parse(
        spark.createDataFrame([(line,) for line in verdicts], "line string")
    )
    assert (
        dict(parsed_df.select("line", F.coalesce("reason", "status")).collect())
        == verdicts
    )


@pytest.mark.parametrize(
    "job, kind",
    [(ingest.ingest_ratings_csv, "rating"), (ingest.ingest_movies_csv, "movie")],
)
def test_ingest_accounts_for_every_line_and_is_idempotent(
    spark, odd_dir, tmp_path, job, kind
):
    first_run_rows = collect_sorted_rows(job(spark, odd_dir, tmp_path))
    job(spark, odd_dir, tmp_path)
    assert (
        collect_sorted_rows(Table(spark, tmp_path / f"{kind}s").read())
        == first_run_rows
    )
    input_lines = [
        (file_name, line)
        for file_name, _, line in make_edge_case_tables()[f"{kind}_lines"]
    ]
    quarantined_rows = Table(spark, tmp_path / f"{kind}s_quarantine").read().collect()
    num_header_and_empty_lines = 2
    assert len(first_run_rows) + len(
        quarantined_rows
    ) + num_header_and_empty_lines == len(input_lines)
    assert all(
        row.reason and (row.file_name, row.line) in input_lines
        for row in quarantined_rows
    )


@pytest.mark.parametrize(
    "job, name",
    [
        (ingest.merge_rating_deliveries, "current_ratings"),
        (ingest.merge_catalog_deliveries, "catalog"),
    ],
)
def test_merge_is_idempotent(spark, odd_dir, tmp_path, job, name):
    quarantine = Table(spark, tmp_path / f"{name}_quarantine")
    first_run_rows = collect_sorted_rows(job(spark, odd_dir, tmp_path))
    quarantined_rows = collect_sorted_rows(quarantine.read())
    assert {row[-1] for row in first_run_rows} == {"inserted", "updated", "kept"}
    assert collect_sorted_rows(job(spark, odd_dir, tmp_path)) == [
        (*row[:-1], "kept") for row in first_run_rows
    ]
    assert (
        quarantined_rows and collect_sorted_rows(quarantine.read()) == quarantined_rows
    )


def make_rating_file_rows(file_name, raw_lines):
    return [(file_name, line_no, line) for line_no, line in enumerate(raw_lines, 1)]


def test_large_merge_limits_repeated_scans(spark, tmp_path, large_plans):
    existing_rows = [(user_id, 1, 3.0, 0) for user_id in range(1_000)]
    incoming_rows = make_rating_file_rows(
        "a.csv", [f"{user_id},1,4,1" for user_id in range(500, 1_500)]
    )
    data_dir = write_tables(
        tmp_path / "data", ratings=existing_rows, rating_lines=incoming_rows
    )
    with shuffled(spark, tmp_path) as metrics:
        assert len(ingest.merge_rating_deliveries(spark, data_dir).collect()) == 1_500
    assert metrics["scanned"] < 3 * len(existing_rows) + 4.5 * len(incoming_rows)


def test_small_merge_result_is_collected_without_shuffle(spark, odd_dir, tmp_path):
    merged_df = ingest.merge_rating_deliveries(spark, odd_dir)
    with shuffled(spark, tmp_path) as metrics:
        assert merged_df.collect()
    assert metrics["rows"] == 0


def test_merge_result_matches_table_for_edge_case_rows(spark, tmp_path, both_plans):
    existing_rows = [
        (1, 1, 3.0, 5),
        (1, 1, 3.0, 5),
        (1, 2, 3.0, None),
        (1, 3, 3.0, None),
        (1, 4, 3.0, 5),
    ]
    invalid_rows = [
        (None, 1, 3.0, 5),
        (1, None, 3.0, 5),
        (2, 1, None, 5),
        (1, 1, 6.0, 9),
    ]
    data_dir = write_tables(tmp_path / "data", ratings=existing_rows + invalid_rows)

    def merge_file(file_name, *raw_lines):
        add_file(data_dir, "rating_lines", make_rating_file_rows(file_name, raw_lines))
        merged_rows = collect_sorted_rows(
            ingest.merge_rating_deliveries(spark, data_dir, tmp_path)
        )
        table = Table(spark, tmp_path / "current_ratings")
        assert [row[:-1] for row in merged_rows] == collect_sorted_rows(table.read())
        return merged_rows

    assert merge_file("a.csv") == [(*row, "kept") for row in existing_rows[1:]]
    assert merge_file(
        "b.csv", "1,1,5,", "1,2,4,", "1,3,1,0", "1,4,3,5", "2,1,2,", "2,1,2,", ""
    ) == [
        (1, 1, 3.0, 5, "kept"),
        (1, 2, 4.0, None, "updated"),
        (1, 3, 1.0, 0, "updated"),
        (1, 4, 3.0, 5, "kept"),
        (2, 1, 2.0, None, "inserted"),
    ]
    changed_rows = [
        row for row in merge_file("c.csv", "2,1,1,7", ",1,5,9") if row[-1] != "kept"
    ]
    assert changed_rows == [(2, 1, 1.0, 7, "updated")]


def test_catalog_merge_can_set_movie_fields_to_null(spark, tmp_path, both_plans):
    existing_rows = [(1, "One", "Noir"), (2, None, None)]
    incoming_rows = [("a", 1, "1,,"), ("a", 2, "3,,")]
    data_dir = write_tables(tmp_path, movies=existing_rows, movie_lines=incoming_rows)
    assert collect_sorted_rows(ingest.merge_catalog_deliveries(spark, data_dir)) == [
        (1, None, None, "updated"),
        (2, None, None, "kept"),
        (3, None, None, "inserted"),
    ]


def test_restore_files_preserves_lines_and_file_names(spark, tmp_path):
    file_names = ["", "~", "a~", "__HIVE_DEFAULT_PARTITION__", "_hidden", "a/b.csv"]
    raw_lines = [
        "\ufeff1,2,3.0,4",
        "\ufeff1,2,3.0,4",
        "\x1b\ufeff",
        "\x1b",
        "1,\ufeff",
        "1,2,3.0,4",
    ]
    rows = [
        (file_name, line_no, line)
        for file_name in file_names
        for line_no, line in enumerate(raw_lines)
    ]
    archive_df = spark.createDataFrame(rows, schemas.LINES)
    restore_dir = str(tmp_path / "files")
    deliveries.restore_files(archive_df.coalesce(1), restore_dir)
    restored_df = deliveries.read_lines(spark, restore_dir).drop("line_no")
    assert collect_sorted_rows(restored_df) == collect_sorted_rows(
        archive_df.drop("line_no")
    )
    accepted_df = ingest.load_rating_files(spark, restore_dir, str(tmp_path))
    assert collect_sorted_rows(accepted_df) == [
        (file_name, 1, 2, 3.0, 4) for file_name in sorted(file_names)
    ]


@pytest.mark.parametrize("job", [ingest.export_ratings, ingest.export_movies])
def test_export_overwrites_previous_export(spark, odd_dir, small_dir, tmp_path, job):
    first_export_df = job(spark, odd_dir, tmp_path)
    assert (
        job(spark, small_dir, tmp_path).count()
        == job(spark, small_dir).count()
        != first_export_df.count()
    )


def test_redelivered_file_keeps_all_bad_lines_in_quarantine(spark, tmp_path):
    initial_rows = [("a.csv", 1, "bad"), ("a.csv", 2, "bad")]
    for incoming_rows in (initial_rows, [*initial_rows, ("a.csv", 3, "worse")]):
        lines_df = spark.createDataFrame(incoming_rows, schemas.LINES)
        ingest.merge_rating_lines(lines_df, Table(spark, tmp_path / "votes"))
    quarantined_df = Table(spark, tmp_path / "votes_quarantine").read().select("line")
    assert collect_sorted_rows(quarantined_df) == [("bad",), ("bad",), ("worse",)]


def test_rating_merge_is_independent_of_file_order(spark, odd_dir, tmp_path):
    lines_df = Dataset(spark, odd_dir).rating_lines
    single_batch_table = Table(spark, tmp_path / "together")
    reverse_order_table = Table(spark, tmp_path / "backwards")
    ingest.merge_rating_lines(lines_df, single_batch_table)
    for (file_name,) in reversed(
        collect_sorted_rows(lines_df.select("file_name").distinct())
    ):
        ingest.merge_rating_lines(
            lines_df.filter(F.col("file_name") == file_name), reverse_order_table
        )
    assert collect_sorted_rows(single_batch_table.read()) == collect_sorted_rows(
        reverse_order_table.read()
    )


def test_catalog_merge_keeps_last_line_when_file_spans_partitions(spark, tmp_path):
    input_dir = tmp_path / "in"
    table = Table(spark, tmp_path / "catalog")
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("1,Earlier file,\n2,Only here,\n")
    (input_dir / "b +1%.csv").write_text(
        "".join(f"1,Version {n},Noir\r\n" for n in range(500)) + "?"
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        ingest.merge_movie_lines(deliveries.read_lines(spark, str(input_dir)), table)
    assert collect_sorted_rows(table.read()) == [
        (1, "Version 499", "Noir"),
        (2, "Only here", None),
    ]
    quarantine = Table(spark, tmp_path / "catalog_quarantine")
    assert collect_sorted_rows(quarantine.read()) == [
        ("b +1%.csv", "?", "wrong_field_count")
    ]


@pytest.mark.parametrize("infer", [False, True])
def test_export_readers_handle_escaped_quotes_and_64_bit_ids(spark, tmp_path, infer):
    movies_path = tmp_path / "movies.csv"
    ratings_path = tmp_path / "ratings.csv"
    movies_path.write_bytes(b'movieId,title,genres\r\n2,"Say ""Hi"", Bob (2001)",C\r\n')
    ratings_path.write_text("userId,movieId,rating,timestamp\n4294967297,2,4,\n")
    catalog_df = exports.read_movies(spark, str(movies_path), infer)
    assert collect_sorted_rows(catalog_df) == [(2, 'Say "Hi", Bob (2001)', "C")]
    assert collect_sorted_rows(
        exports.read_ratings(spark, str(ratings_path), infer)
    ) == [(4294967297, 2, 4.0, None)]


def test_export_with_swapped_columns_is_not_read_by_position(spark, tmp_path):
    path = tmp_path / "ratings.csv"
    path.write_text("movieId,userId,rating,timestamp\n2,1,4.0,0\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        exports.read_ratings(spark, str(path)).collect()
    assert collect_sorted_rows(exports.read_ratings(spark, str(path), infer=True)) == [
        (1, 2, 4.0, 0)
    ]


def test_custom_columns_map_to_ratings_and_movies_schemas(spark):
    source_df = spark.createDataFrame(
        [("7", "x", 4, "extra")], ["who", "what", "n", "z"]
    )
    assert collect_sorted_rows(
        exports.as_ratings(source_df, "who", "what", "n", None)
    ) == [(7, None, 4.0, None)]
    assert collect_sorted_rows(exports.as_movies(source_df, "who", "what", "z")) == [
        (7, "x", "extra")
    ]
