"""Test payload handling against Python's JSON parser. The malformed JSON here is synthetic."""

import json
import math
import random
import re
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelkin import schemas
from reelkin.operators import documents, payloads
from tests.helpers import START, TRIPLES_SCHEMA, make_df, collect_sorted, with_doc_ids
from tests.odd_tables import INVALID_BODIES

KEYS = ["userId", "movieId", "rating"]
VALUES = [
    *[
        "7",
        "-1",
        "4.5",
        "17.0",
        "1e2",
        "1E-1",
        "2147483648",
        "9007199254740993.0",
        "1" * 25,
    ],
    *[
        '"7"',
        '"17.0"',
        '"4,5"',
        '""',
        '" 7"',
        '"true"',
        '"7\'"',
        '"\'7"',
        '"[1]"',
        '"a\\"b, 1}"',
    ],
    *[
        '"\\u00e9\\\\"',
        '"\U0001f3ac"',
        "1e999",
        "true",
        "null",
        "[4]",
        '{"a": [1, "b"]}',
    ],
]


def generate_bodies() -> list[str | None]:
    """Generate JSON objects covering every value type, plus a single-character mutation of each."""
    rng = random.Random(3)
    well_formed = []
    for _ in range(1500):
        keys = rng.sample(KEYS, 3) + rng.choice(
            [[]] * 6 + [["rating"], ["end"], ["\\u0075serId"]]
        )
        space = rng.choice(["", " ", "\n\t"])
        value_pool = rng.choice([VALUES, VALUES[:11]])
        members = (
            f'"{key}"{space}:{space}{rng.choice(value_pool)}{space}' for key in keys
        )
        well_formed.append(f"{space}{{{','.join(members)}}}{space}")
    mutated = []
    for body in well_formed:
        pos = rng.randrange(len(body) + 1)
        mutated.append(
            body[:pos]
            + rng.choice(["", *"\"'\\{}[],:0."])
            + body[pos + rng.randrange(2) :]
        )
    malformed = [
        '{"a": 1}{"a": 1}',
        '{},{"end": ""}]',
        '{},{"\\u0065nd": ""}]',
        "{}]",
        "{},",
        "{1: 2}",
    ]
    long_body = json.dumps({"userId": 'x"' * 100_000, "movieId": 1, "rating": 1})
    return [
        *well_formed,
        *mutated,
        *malformed,
        *INVALID_BODIES,
        '{"rating": NaN}',
        long_body,
    ]


def parse_json_object(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(body, parse_float=Decimal, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return document if isinstance(document, dict) else None


def to_decimal(value):
    if isinstance(value, str) and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value
    ):
        return Decimal(value)
    return Decimal(value) if type(value) in (int, Decimal) else None


def expected_validation(body):
    document = parse_json_object(body)
    if document is None:
        return (None, None, None, "malformed")
    user, movie, rating = document.get("userId"), *(
        to_decimal(document.get(key)) for key in KEYS[1:]
    )
    fields = (
        str(user) if type(user) in (str, int) else None,
        (
            int(movie)
            if movie is not None and abs(movie) < 2**63 and movie == int(movie)
            else None
        ),
        float(rating) if rating is not None and math.isfinite(rating) else None,
    )
    if set(document) - set(KEYS):
        return (*fields, "unknown_key")
    return (*fields, "invalid_field" if None in fields else "ok")


def test_validation_status_and_parsed_values_match_reference(spark):
    bodies = generate_bodies()
    posts = make_df(
        spark, [(i, START, body) for i, body in enumerate(bodies)], schemas.POSTS
    )
    actual = collect_sorted(
        payloads.validate_posts(posts),
        "request_id",
        *payloads.PAYLOAD_COLUMNS,
        "verdict",
    )
    assert [(bodies[row[0]], row[1:]) for row in actual] == [
        (body, expected_validation(body)) for body in bodies
    ]
    assert min(Counter(row[-1] for row in actual).values()) > 100


def test_declared_schema_accepts_only_32_bit_integers(spark):
    def expected_fields(body):
        document = json.loads(body) if parse_json_object(body) is not None else {}
        user, *numbers = map(document.get, KEYS)
        if user is not None and not isinstance(user, str):
            user = json.dumps(user, separators=(",", ":"))
        return (
            user,
            *(n if type(n) is int and abs(n) < 2**31 else None for n in numbers),
        )

    bodies = [
        body
        for body in generate_bodies()
        if "Decimal" not in repr((parse_json_object(body) or {}).get("userId"))
    ]
    rows = [(0, i, START, body and body.encode()) for i, body in enumerate(bodies)]
    actual = collect_sorted(
        payloads.decode_with_declared_schema(make_df(spark, rows, schemas.MESSAGES))
    )
    assert [(bodies[row[1]], row[2:]) for row in actual] == [
        (body, expected_fields(body)) for body in bodies
    ]


def test_infers_field_types(spark):
    type_names = {
        bool: "boolean",
        int: "integer",
        Decimal: "float",
        str: "string",
        list: "array",
    }
    type_names |= {dict: "object", type(None): "null"}
    bodies = generate_bodies()
    expected = Counter(
        (key, type_names[type(value)])
        for body in bodies
        for key, value in (parse_json_object(body) or {}).items()
    )
    field_types = documents.infer_field_types(
        make_df(spark, with_doc_ids(zip(bodies)), schemas.DOCUMENTS)
    )
    assert {
        (row.field, row.kind): row.n_documents for row in field_types.collect()
    } == expected


def test_exploded_fields_preserve_keys_and_values_in_parquet_round_trip(
    spark, tmp_path
):
    bodies = [
        '{"userId": 12345678901234567890, "userID": "it\'s", "doc_id": null, "x": 1, "x": 2.50}',
        '{"flag": true, "nested": {"a\'": [1, "\\"2\'", null]}}',
        "{",
        *(f'{{"key{i}": {i}}}' for i in range(2000)),
    ]
    collection = make_df(spark, with_doc_ids(zip(bodies)), schemas.DOCUMENTS)
    documents.explode_document_fields(collection).write.parquet(
        str(tmp_path / "fields")
    )
    actual = [
        row[1:] for row in collect_sorted(spark.read.parquet(str(tmp_path / "fields")))
    ]
    assert actual == [
        ("doc_id", "null", None),
        ("userID", "string", "it's"),
        ("userId", "integer", "12345678901234567890"),
        ("x", "float", "2.50"),
        ("flag", "boolean", "true"),
        ("nested", "object", '{"a\'":[1,"\\"2\'",null]}'),
        (None, None, None),
        *((f"key{i}", "integer", str(i)) for i in range(2000)),
    ]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.text(), st.integers(-(2**63), 2**63 - 1), st.floats()),
        min_size=40,
        max_size=60,
    )
)
def test_finite_ratings_round_trip_through_encoding(spark, triples):
    encoded = payloads.encode_payloads(make_df(spark, triples, TRIPLES_SCHEMA))
    decoded = payloads.filter_valid(
        payloads.validate_payloads(encoded, encoded["payload"].cast("string"))
    )
    assert collect_sorted(decoded) == sorted(
        triple for triple in triples if math.isfinite(triple[2])
    )
