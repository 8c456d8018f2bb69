"""A small test dataset covering edge cases in every table.

All data is synthetic, and much of it is intentionally malformed.
"""

import json
import random
from datetime import UTC, datetime, timedelta

import numpy as np

MAX_INT64 = 2**63 - 1
HOT_USER = 1
SATED_USER = 2
ZERO_USER = 3
COLD_USER = 70
UNRATED_USER = 90

USER_IDS = [*range(1, 64), 0, -5, 2**32 + 1, MAX_INT64]
MOVIE_IDS = [*range(1, 80), 0, -9, 2**32 + 1, MAX_INT64]

EDGE_CASE_TITLES = [
    None,
    "",
    " padded  ",
    'Say "Hi", Bob (2001)',
    "Back\\slash\\",
    "Two\nlines\r\n (1999)",
    "Tight(2001)",
    "(5) Summers (2009)",
    "Lamp, The (La Lampe) (1990)  ",
    "Lamp, The (1950)",
    "lamp, the (1951)",
    "Café 🎬 (２０２０)",
    "Trailing break (1988)\n",
    "#" + "long " * 100,
    " (1970)",
]
EDGE_CASE_GENRES = [None, "", "|", "Drama|Drama", "drama", " Drama||Noir|", "(none)"]

EDGE_CASE_RATING_LINES = [
    "userId,movieId,rating,timestamp",
    '"userId","movieId","rating","timestamp"',
    "",
    " ",
    '"4","5","4.50",""',
    "0000000000000000000000004,6,4,",
    f"{MAX_INT64},{MAX_INT64},5,{MAX_INT64}",
    f"{MAX_INT64 + 1},1,3,1",
    f"1,1,3,{MAX_INT64 + 1}",
    "+4,5,3,1",
    "-5,5,3,1",
    "4, 5,3,1",
    "4,5,.5,1",
    "4,5,4.,1",
    "4,5,1e0,1",
    "4,5,NaN,1",
    "4,5,0.49,1",
    "4,5,5.01,1",
    "4,5,3",
    "4,5,3,1,",
    '"4,5,3,1',
    '4,5,3,"',
    '"4,5",3,1',
    "٤,5,3,1",
    "4,5,3,1 ",
    ",,,",
    "4,5,3," + "9" * 5000,
]
EDGE_CASE_MOVIE_LINES = [
    "movieId,title,genres",
    "",
    '1,"Say ""Hi"", Bob (2001)",C',
    '"002","",',
    "3,Back\\slash\\, Drama ",
    '4,"""",""""""',
    '5,"Unclosed,Drama',
    '6,Stray"quote,Drama',
    '7,"Closed"early,Drama',
    "8,Too,many,fields",
    "9,Too few",
    "m10,Bad id,Drama",
    ",No id,Drama",
    f"{MAX_INT64 + 1},Too large,Drama",
    "500,First version,Noir",
    "500,Second version,Noir",
    '501,"' + 'x""' * 20_000 + '",Noir',
    "30,Film 30 (2000),Drama",
]
EDGE_CASE_RESPONSE_BODIES = [
    None,
    "",
    "<html>bad gateway</html>",
    "[1]",
    '"{}"',
    '{"success":false}',
    '{"results":null}',
    '{"results":"[]"}',
    '{"results":{"overview":"not a list"}}',
    '{"results":[]}',
    '{"results":[{"overview":"whole hit, cut body"}]',
    '{"results":[{"overview":"a"}]} trailing',
    '{"results":[{"overview":"a"}]}{"results":[]}',
    "{'results':[{'overview':'single quotes'}]}",
    '{"results":[{}]}',
    ' {"results":[{"poster_path":null,"vote_average":null,"overview":null}]}\n',
    '{"results":[{"poster_path":"","vote_average":0,"overview":""}]}',
    '{"results":[{"vote_average":7.250,"extra":{"overview":"nested"}},{"overview":"second"}]}',
    json.dumps(
        {
            "results": [
                {"poster_path": "/a.jpg", "vote_average": 10, "overview": "🎬" * 120}
            ]
        }
    ),
    json.dumps({"results": [{"vote_average": 0.001, "overview": "é\n🎬" * 40 + "x"}]}),
]
EDGE_CASE_USER_TEXTS = [
    *(
        None,
        "",
        " ",
        " 4 ",
        "+4",
        "004",
        "-5",
        "-0",
        "4.0",
        "4e0",
        "4 4",
        "٤",
        "4\n",
        "\t4",
    ),
    *(
        str(MAX_INT64),
        str(MAX_INT64 + 1),
        str(-MAX_INT64 - 1),
        "0" * 50 + "7",
        str(COLD_USER),
        "12345",
    ),
]


def _make_vectors(
    ids: list[int], np_rng: np.random.Generator
) -> dict[int, list[float]]:
    values = np_rng.normal(0.55, 0.4, (len(ids), 10)).astype(np.float32)
    vectors = dict(zip(ids, values.tolist()))
    vectors[ZERO_USER] = [0.0] * 10
    vectors[5] = [2 * entry for entry in vectors[4]]
    vectors.update({vector_id: vectors[10] for vector_id in range(11, 25)})
    return vectors


def _make_ratings(
    rng: random.Random, user_factors: dict, movie_factors: dict
) -> list[tuple]:
    def make_rating(user: int, movie: int) -> tuple:
        score = np.dot(
            user_factors.get(user, user_factors[6]),
            movie_factors.get(movie, movie_factors[6]),
        )
        rating = min(max(round(2 * score + rng.gauss(0, 0.6)) / 2, 0.5), 5.0)
        return user, movie, rating, rng.randrange(1_660_000_000, 1_704_000_000)

    movie_ids = [*MOVIE_IDS, 200, 201, 300]
    rows = [
        make_rating(user, movie)
        for user in USER_IDS
        for movie in rng.sample(movie_ids, rng.randint(1, 40))
    ]
    rows += [
        make_rating(user, movie)
        for user in (COLD_USER, 71)
        for movie in rng.sample(movie_ids, 30)
    ]
    rows += [make_rating(HOT_USER, rng.choice(MOVIE_IDS[:-7])) for _ in range(1_000)]
    rows += [make_rating(SATED_USER, movie) for movie in MOVIE_IDS]
    rows += [(7, 7, 4.5, 1_680_000_000)] * 40
    rows += [(8, 9, rating, 1_704_000_001) for rating in (2.0, 4.0, 3.0)]
    rows += [
        (9, movie, 4.0, ts) for movie, ts in enumerate([None, -1, 0, 1_672_531_200], 40)
    ]
    rows += [
        (9, 44, 4.0, 1_672_531_199),
        (9, 40, 1.0, None),
        (9, 45, 3.3, 5),
        (9, 45, 3.1, 6),
    ]
    invalid_ratings = [None, float("nan"), float("inf"), 0.0, -1.0, 5.5]
    rows += [
        (30, movie, rating, 1_690_000_000)
        for movie, rating in enumerate(invalid_ratings, 50)
    ]
    rows += [(None, 7, 4.0, 1), (7, None, 4.0, 1), (72, None, 3.0, 1), (73, 5, None, 1)]
    rows += [(None, None, None, None)] * 2
    rows += [
        (80, 400, 4.0, 1),
        (81, 400, 5.0, 1),
        (81, 401, 4.0, 1),
        (400, 402, 1.0, 1),
    ]
    rng.shuffle(rows)
    return rows


def _make_movies(rng: random.Random) -> list[tuple]:
    rows = []
    for index, movie in enumerate([*MOVIE_IDS[:70], *MOVIE_IDS[-4:], *range(200, 206)]):
        title = (
            EDGE_CASE_TITLES[index]
            if index < len(EDGE_CASE_TITLES)
            else f"Film {movie} (2000)"
        )
        genres = "|".join(
            rng.sample(["Drama", "Noir", "Comedy", "Música"], rng.randint(1, 3))
        )
        genres = EDGE_CASE_GENRES[index // 4 % 7] if index % 4 == 0 else genres
        rows.append(
            (movie, title, {30: "Drama", 205: "Unheard|Noir"}.get(movie, genres))
        )
    return rows + rows[:10]


def _lines(prefix: str, lines: list[str]) -> list[tuple]:
    file_names = [f"{prefix}-1.csv", f"{prefix}-2 a+b=100%.csv", f"{prefix}-3.csv"]
    return [
        (file_names[index * 3 // len(lines)], index + 1, line)
        for index, line in enumerate(lines)
    ]


def _make_live_ratings(start: datetime) -> list[tuple]:
    """Generate hour-aligned ratings, so many fall exactly at a request time or one week later."""
    rng = random.Random(8)
    rating_values = [None, 0.0, 0.5, 3.5, 4.0, 5.0]
    rows = [
        (
            rng.choice([None, 1, 1, 2, 4, 9]),
            rng.choice(MOVIE_IDS),
            rng.choice(rating_values),
            None,
            event_time,
        )
        for event_time in (
            start + timedelta(hours=rng.randrange(-5, 300)) for _ in range(4_000)
        )
    ]
    return rows + rows[:400]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    np_rng = np.random.default_rng(7)
    user_factors = _make_vectors([*USER_IDS, UNRATED_USER], np_rng)
    movie_factors = _make_vectors(MOVIE_IDS, np_rng)
    start = datetime(2024, 1, 1, tzinfo=UTC)

    valid_lines = [
        f"{rng.choice([1, 4, 8, 99])},{rng.randint(1, 12)},{rng.randint(1, 10) / 2},{ts}"
        for ts in rng.choices(["", 5, 1_704_000_001, 1_705_000_000], k=60)
    ]
    user_texts = [*EDGE_CASE_USER_TEXTS, *map(str, range(1, 12)), *["1"] * 20]
    requests = [
        (
            request_id,
            start + timedelta(hours=request_id),
            text,
            rng.choice([None, 3, 4, 6, 6, 12, 13]),
        )
        for request_id, text in enumerate(user_texts * 2)
    ]
    responses = [
        (f"Film {movie}", 2, body)
        for movie, body in enumerate(EDGE_CASE_RESPONSE_BODIES, 20)
    ]
    responses += [
        (f"Film {movie}", 1, EDGE_CASE_RESPONSE_BODIES[-2])
        for movie in range(20, 45, 2)
    ]
    responses += [
        ("Lamp, The", rng.randint(1, 2), body) for body in EDGE_CASE_RESPONSE_BODIES
    ]
    responses += [
        ("film 50", 1, EDGE_CASE_RESPONSE_BODIES[-1]),
        ("Film 51 ", 1, EDGE_CASE_RESPONSE_BODIES[-1]),
        ("", 1, "{}"),
    ]
    metadata = {
        "class": "FactorModel",
        "timestamp": 1_672_531_200_999,
        "sparkVersion": "4.0.0",
        "uid": "odd",
        "rank": 10,
        "paramMap": {"userCol": "user_id", "coldStartStrategy": "drop"},
        "defaultParamMap": {"itemCol": "item", "coldStartStrategy": "nan"},
    }
    target_users = [
        None,
        1,
        1,
        2,
        3,
        4,
        9,
        10,
        24,
        30,
        -5,
        MAX_INT64,
        COLD_USER,
        73,
        UNRATED_USER,
        12_345,
    ]
    return {
        "ratings": _make_ratings(rng, user_factors, movie_factors),
        "movies": _make_movies(rng),
        "user_factors": list(user_factors.items()),
        "movie_factors": list(movie_factors.items()),
        "model_metadata": [(json.dumps(metadata),)],
        "target_users": [(user,) for user in target_users],
        "rating_lines": _lines(
            "ratings", EDGE_CASE_RATING_LINES + valid_lines + valid_lines[:5]
        ),
        "movie_lines": _lines("movies", EDGE_CASE_MOVIE_LINES),
        "rec_requests": requests + requests[:30] + requests[40:41] * 30,
        "search_responses": [
            (response_id, search_key, start + timedelta(days=day), body)
            for response_id, (search_key, day, body) in enumerate(responses)
        ],
        "live_ratings": _make_live_ratings(start),
    }
