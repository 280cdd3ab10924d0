"""Small service tables covering edge cases. All data, including the corrupt JSON, is synthetic."""

import math
import random

from tests.helpers import timestamp_at, make_payload, random_triples, with_doc_ids

INVALID_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "userId=7&movieId=17&rating=4",
    '{"userId": "7", "movieId": 17',
    '{"userId": "7", "movieId": 17, "rating": 4} and more',
    "{'userId': '7', 'movieId': 17, 'rating': 4}",
    '[{"userId": "7", "movieId": 17, "rating": 4}]',
    '"{\\"userId\\": \\"7\\"}"',
    '{"userID": "7", "movieId": 17, "rating": 4}',
    '{"userId": "7", "movieId": 17, "rating": 4, "note": null}',
    make_payload(None, 17, 4),
    make_payload(True, 17, 4),
    make_payload(7.5, 17, 4),
    make_payload([7, "x"], 17, 4),
    make_payload("7", 17.5, 4),
    make_payload("7", 2**63, 4),
    make_payload("7", [17], 4),
    make_payload("7", 17, "NaN"),
    make_payload("7", 17, "4,5"),
    make_payload("7", 17, {"stars": 4}),
]


def build() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    triples = random_triples(seed=5, users=30, movies=25, count=160)
    users = sorted({user for user, _, _ in triples})
    movies = sorted({movie for _, movie, _ in triples})

    def random_bodies(count: int) -> list[str | None]:
        valid_bodies = [
            make_payload(
                rng.choice([*users[:12], 7, "new"]),
                rng.choice([*movies, 17, 17.0, "17", 999]),
                rng.choice([0, 1, 2.5, "4", 5]),
            )
            for _ in range(count)
        ]
        return rng.sample(valid_bodies + INVALID_BODIES, count + len(INVALID_BODIES))

    def random_timestamp():
        return timestamp_at(
            minutes=15 * rng.randrange(40),
            seconds=rng.choice([0, 0, 0, 0.5, 1.5, 1e-6]),
        )

    messages = [
        (
            i % 2,
            4080 + i // 2,
            random_timestamp(),
            None if body is None else body.encode(),
        )
        for i, body in enumerate(random_bodies(200))
    ]
    messages += [
        (2, 0, timestamp_at(), b'{"userId": "\xff", "movieId": 17, "rating": 4}'),
        *messages[::9],
    ]
    routes = [
        "/movie",
        "/user/ratings",
        "/unrated-movie",
        "/movie/ratings",
        "/ratings",
        "/Movie",
    ]
    requests = [
        (
            request_id,
            random_timestamp(),
            rng.choice([*routes, "/ratings-avg", "/user/recommend", "/user/recommend"]),
            rng.choice([None, "", "7", "7", "unknown", *users[:14]]),
            rng.choice([None, 17, -3, 999]),
            rng.choice([None, 0, 0, 1, 3, 24, -1, 2**31 - 1]),
            rng.choice([None, 0, 1, 2, 5, -1, 2**31 - 1]),
        )
        for request_id in range(400)
    ]
    raw_movie_ids = [
        None,
        "",
        " 17",
        "17.0",
        "017",
        "+17",
        "x",
        "999",
        *map(str, movies),
    ]
    stored_lists = [
        (users[1], None),
        (users[2], []),
        (None, ["17"]),
        ("listed only", [None]),
    ]
    stored_lists += [
        (user, rng.choices(raw_movie_ids, k=20)) for user in [*users[:10], "7", "7"]
    ]
    catalog = [(movie, f"Title {movie}", "Drama|Fable") for movie in movies[:-3]]
    catalog += [
        (None, "No id", None),
        (17, None, ""),
        (17, " Padded ", None),
        (555, "", "Space"),
    ]
    documents = [body for body in random_bodies(20) if body is not None]
    documents += [
        '{"timestamp": "12.0", "x": [1]}',
        '{"timestamp": "2021-12-24", "x": 1.5}',
    ]
    return {
        "ratings": with_doc_ids(_log_rows(triples, rng)),
        "movies": with_doc_ids(rng.sample(catalog, len(catalog))),
        "stored_lists": with_doc_ids(stored_lists),
        "api_requests": requests,
        "rating_posts": [
            (i, random_timestamp(), body) for i, body in enumerate(random_bodies(60))
        ],
        "rating_messages": messages,
        "rating_documents": with_doc_ids((body,) for body in documents),
    }


def _log_rows(triples: list[tuple], rng: random.Random) -> list[tuple]:
    day_seconds = 86_400
    timestamps = [None, -1, 0, 253_402_300_799, 253_402_300_800, 2**63 - 1]
    timestamps += range(18_000 * day_seconds, 18_090 * day_seconds, 7 * day_seconds)
    rows = [(*triple, rng.choice(timestamps)) for triple in triples]
    rows += [
        ("7", 17, rng.choice([1.0, 1.0, 5.0]), rng.choice(timestamps))
        for _ in range(60)
    ]
    rows += [
        (user, 100, 5.0, 18_020 * day_seconds + 5) for user in [None, *"0123456789"]
    ]
    rows += [(None, 17, 3.0, 5), ("7", None, 3.0, 5), (None, None, None, None)] * 2
    rows += [("0", 555, rating, 5) for rating in (None, math.nan, math.inf, -math.inf)]
    rows += [
        ("island a", 800, 0.0, 5),
        ("island b", 800, 4.0, 5),
        ("alone", 801, 2.0, None),
    ]
    return rng.sample(rows + rows[::10], len(rows) + len(rows[::10]))
