"""Tests for response parsing, recommendation cards and title search calls. All responses are synthetic."""

import io
import json
import random
import urllib.request
from dataclasses import replace
from itertools import pairwise
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from reelrank.functions import responses, text
from reelrank.operators.cards import find_pending_lookups
from reelrank.plans.metadata import fetch_missing_metadata, fetch_title_metadata
from reelrank.plans.page import parse_requests, recommendation_cards
from reelrank.sources.dataset import Dataset
from reelrank.sources.table import Table
from reelrank.sources.title_search import (
    UNTHROTTLED,
    CallPolicy,
    http_search,
    live_service,
)
from tests.odd_data import make_edge_case_tables
from tests.support import collect_sorted_rows, write_tables

EMPTY_SEARCH_RESPONSE = '{"results": []}'


def apply_column_function(spark, column_fn, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_search_keys_drop_aliases_and_years(spark):
    titles = ["Lamp, The (La Lampe) (1990)", "(5) Summers (2009)", "Tight(2001)", None]
    keys = apply_column_function(spark, text.search_key, titles)
    assert keys == ["Lamp, The", "(5) Summers", "Tight(2001)", None]


def test_card_formatting_handles_missing_empty_and_long_fields(spark):
    placeholder_url = "https://img.example/none"
    fallback_summary = "Sin descripción disponible."
    poster_url = "https://img.example/w500/a.jpg"
    cases = [
        ({"poster_path": "/a.jpg"}, [poster_url, "⭐ N/A", "Sin descripción."]),
        (
            {"poster_path": "", "vote_average": 0, "overview": ""},
            [placeholder_url, "⭐ 0.0", ""],
        ),
        (
            {"vote_average": 7.25, "overview": "🎬" * 120},
            [placeholder_url, "⭐ 7.25", "🎬" * 120],
        ),
        (
            {"vote_average": 8, "overview": "🎬" * 121},
            [placeholder_url, "⭐ 8.0", "🎬" * 120 + "..."],
        ),
        (
            {"vote_average": None, "overview": None},
            [placeholder_url, "⭐ N/A", fallback_summary],
        ),
        (None, [placeholder_url, "N/A", fallback_summary]),
    ]

    def build_card_fields(body):
        hit = responses.parse_first_hit(body)
        formatters = (
            responses.poster_url,
            responses.rating_label,
            responses.short_summary,
        )
        return F.array(*[formatter(hit) for formatter in formatters])

    bodies = [json.dumps({"results": [hit] if hit else []}) for hit, _ in cases]
    assert apply_column_function(spark, build_card_fields, bodies) == [
        expected for _, expected in cases
    ]


def test_rating_label_uses_shortest_float_representation(spark):
    vote_averages = [thousandths / 1000 for thousandths in range(10_001)]
    bodies = [
        f'{{"results": [{{"vote_average": {average:.3f}}}]}}'
        for average in vote_averages
    ]
    labels = apply_column_function(
        spark,
        lambda body: responses.rating_label(responses.parse_first_hit(body)),
        bodies,
    )
    assert labels == [f"⭐ {average}" for average in vote_averages]


def test_json_validation_matches_strict_parser_on_fuzzed_bodies(spark):
    valid_body = '{"page":-1.5e1,"ok":true,"results":[{"overview":"a\\"\\u00e9]}","x":[0,null,{}]}]}'
    rng = random.Random(5)
    bodies = [valid_body[:end] for end in range(len(valid_body) + 1)]
    for _ in range(5_000):
        position = rng.randrange(len(valid_body) + 1)
        noise = "".join(rng.choices("{}[],:\"'\\ \n\t01.e-+/x", k=rng.randrange(3)))
        bodies.append(
            valid_body[:position] + noise + valid_body[position + rng.randrange(3) :]
        )

    def parses_as_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    results = apply_column_function(spark, responses.is_json_object, bodies)
    assert [
        body
        for body, is_valid in zip(bodies, results)
        if is_valid != parses_as_object(body)
    ] == []


def test_every_request_is_served_or_rejected_with_reason(spark, odd_dir, tmp_path):
    style = responses.CardStyle(poster_prefix="posters", poster_placeholder="blank")
    cards = recommendation_cards(spark, odd_dir, tmp_path, style).collect()
    assert {card.poster_url for card in cards} == {"posters/a.jpg", "blank"}
    unserved_rows = Table(spark, tmp_path / "unserved_requests").read().collect()
    assert {row.reason for row in unserved_rows} == {
        "bad_user_id",
        "bad_k",
        "unknown_user",
    }
    processed_ids = [
        *{card.request_id for card in cards},
        *(row.request_id for row in unserved_rows),
    ]
    assert sorted(processed_ids) == [
        row[0] for row in collect_sorted_rows(parse_requests(spark, odd_dir))
    ]


@pytest.fixture
def fetch(spark, odd_dir, tmp_path):
    """Provide helpers that fetch metadata into a log seeded with the edge-case responses."""
    data = Dataset(spark, odd_dir)
    response_log = Table(spark, tmp_path)
    response_log.replace(data.responses)

    def run_fetch(service, policy=UNTHROTTLED):
        return fetch_missing_metadata(
            data.movies, response_log, service, policy
        ).collect()

    def get_pending_keys():
        return {
            row.search_key
            for row in find_pending_lookups(data.movies, response_log.read()).collect()
        }

    return SimpleNamespace(run=run_fetch, open_keys=get_pending_keys, log=response_log)


def test_fetch_tolerates_failures_and_rerun_retries_only_failed_keys(fetch):
    def flaky_search(title):
        if title == "Film 60":
            raise ConnectionError(title)
        return "<html>" if title == "Film 61" else EMPTY_SEARCH_RESPONSE

    pending_keys = fetch.open_keys()
    failing_keys = ["Film 60", "Film 61"]
    first_run_rows = fetch.run(live_service(flaky_search, UNTHROTTLED))
    assert sorted(row.search_key for row in first_run_rows) == sorted(
        [*pending_keys, *failing_keys, *failing_keys]
    )
    assert {row.search_key for row in first_run_rows if row.body is None} == {"Film 60"}

    rerun_rows = fetch.run(
        live_service(lambda title: EMPTY_SEARCH_RESPONSE, UNTHROTTLED)
    )
    assert (
        sorted(row.search_key for row in rerun_rows) == failing_keys
        and not fetch.open_keys()
    )
    response_ids = [row.response_id for row in fetch.log.read().collect()]
    assert (
        len(set(response_ids))
        == len(response_ids)
        == len(make_edge_case_tables()["search_responses"]) + len(pending_keys) + 6
    )


def test_interrupted_fetch_resumes_from_last_commit(fetch):
    healthy_service = live_service(lambda title: EMPTY_SEARCH_RESPONSE, UNTHROTTLED)
    fetched_batches = []

    def interrupt_after_two_batches(calls_df):
        if len(fetched_batches) == 2:
            raise InterruptedError
        fetched_batches.append({row.search_key for row in calls_df.collect()})
        return healthy_service(calls_df)

    pending_keys = fetch.open_keys()
    with pytest.raises(InterruptedError):
        fetch.run(
            interrupt_after_two_batches, replace(UNTHROTTLED, calls_per_commit=15)
        )
    remaining_keys = pending_keys.difference(*fetched_batches)
    assert all(fetched_batches) and remaining_keys
    assert sorted(row.search_key for row in fetch.run(healthy_service)) == sorted(
        remaining_keys
    )


def test_authentication_failure_aborts_fetch_after_one_call(fetch):
    def raise_unauthorized(title):
        raise HTTPError("https://search.example", 401, "Unauthorized", None, None)

    initial_count = fetch.log.read().count()
    with pytest.raises(PermissionError):
        fetch.run(live_service(raise_unauthorized, replace(UNTHROTTLED, connections=1)))
    assert fetch.log.read().count() == initial_count + 1


def test_only_transient_errors_are_retried(spark, tmp_path):
    hit_body = '{"results": [{"overview": "Plot"}]}'
    stub_responses = [
        ("a", 1, 200, hit_body),
        ("a", 2, 200, EMPTY_SEARCH_RESPONSE),
        ("b", 1, 429, hit_body),
        ("b", 3, 200, hit_body),
    ]
    stub_responses += [
        ("c", 1, 414, None),
        ("c", 2, 200, hit_body),
        ("d", 1, 200, "{"),
        ("d", 2, 200, EMPTY_SEARCH_RESPONSE),
    ]
    movies = [
        (movie_id, f"{title} (2000)", None) for movie_id, title in enumerate("abcd")
    ]
    data_dir = write_tables(
        tmp_path, movies=movies, search_service=stub_responses, search_responses=[]
    )
    calls_df = fetch_title_metadata(spark, data_dir).select(
        "search_key", "attempt", "status", "outcome"
    )
    assert collect_sorted_rows(calls_df) == [
        ("a", 1, 200, "hit"),
        ("b", 1, 429, "bad_body"),
        ("b", 2, None, "bad_body"),
        ("b", 3, 200, "hit"),
        ("c", 1, 414, "bad_body"),
        ("d", 1, 200, "bad_body"),
        ("d", 2, 200, "no_hits"),
    ]


def test_calls_are_rate_limited_and_individually_timestamped(spark):
    keys_df = spark.range(6).selectExpr("string(id) AS search_key", "1L AS attempt")
    service = live_service(
        lambda title: EMPTY_SEARCH_RESPONSE,
        CallPolicy(connections=1, calls_per_second=20),
    )
    timestamps = sorted(call.fetched_at for call in service(keys_df).collect())
    assert all(
        (later - earlier).total_seconds() >= 0.049
        for earlier, later in pairwise(timestamps)
    )


@pytest.mark.parametrize(
    "token, header", [("made-up-token", "Bearer made-up-token"), (None, None)]
)
def test_http_search_url_encodes_title(monkeypatch, token, header):
    # The token and URL are fake, and no network request is made.
    captured_requests = []

    def fake_urlopen(request, timeout):
        captured_requests.append(request)
        return io.BytesIO("{é}".encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_search("https://search.example/movie", token)("Q&A #1") == "{é}"
    assert (
        captured_requests[0].full_url
        == "https://search.example/movie?query=Q%26A+%231&language=es-ES"
    )
    assert captured_requests[0].get_header("Authorization") == header
