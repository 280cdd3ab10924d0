"""Tests for the CLI and for single requests against the hand-computed example dataset."""

import inspect
import json

import pytest

from reelkin import cli
from reelkin.plans.answers import ask
from tests.helpers import (
    EXAMPLE_RATINGS,
    EXAMPLE_RECOMMENDATIONS,
    collect_sorted,
    with_doc_ids,
    write_snapshot,
)


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    tables = {
        "ratings": with_doc_ids((*triple, None) for triple in EXAMPLE_RATINGS),
        "movies": with_doc_ids(
            (movie, f"Title {movie}", None) for movie in range(10, 80, 10)
        ),
        "stored_lists": with_doc_ids(EXAMPLE_RECOMMENDATIONS.items()),
    }
    return write_snapshot(tmp_path_factory.mktemp("worked"), tables)


@pytest.mark.parametrize(
    ("route", "parameters", "movies"),
    [
        ("/movie", {"offset": 2, "limit": 3}, [30, 40, 50]),
        ("/user/ratings", {"user_id": "1"}, [10, 20, 50]),
        ("/unrated-movie", {"user_id": "1"}, [30, 40, 60, 70]),
        ("/unrated-movie", {"user_id": "unknown", "offset": 5, "limit": 0}, [60, 70]),
        ("/user/recommend", {"user_id": "1"}, [40, 30]),
        ("/movie/ratings", {"movie_id": 30}, [30, 30]),
        ("/ratings", {"limit": 4}, [10, 20, 50, 10]),
        ("/ratings-avg", {"limit": 4}, [40, 30, 10, 20]),
    ],
)
def test_single_requests(spark, worked_dir, route, parameters, movies):
    assert [
        row.movie_id for row in ask(spark, worked_dir, route, **parameters).collect()
    ] == movies


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_parser_supplies_all_required_job_arguments(job):
    signature = inspect.signature(job)
    required = [p.name for p in signature.parameters.values() if p.default is p.empty][
        1:
    ]
    argv = [
        arg.replace("_", "-")
        for arg in (job.__name__, *(f"--{name}=x" for name in required))
    ]
    options = vars(cli.build_parser().parse_args(argv))
    assert options.pop("job") is job
    signature.bind(
        "spark", **{name: options[name] for name in set(options) - {"conf", "save_to"}}
    )


def test_publish_consume_and_query(spark, worked_dir, tmp_path, capsys):
    topic = json.dumps({"path": f"{tmp_path}/topic", "format": "json"})
    cli.main(
        [
            "publish-ratings",
            f"--source={worked_dir}/ratings.parquet",
            f"--topic={topic}",
        ]
    )
    path_args = [
        f"--log={tmp_path}/ratings.parquet",
        f"--rejects={tmp_path}/bad",
        f"--progress={tmp_path}/progress",
    ]
    cli.main(["stream-append-ratings", f"--topic={topic}", *path_args])
    cli.main(
        [
            "query",
            "--name=rating_triples",
            f"--data-dir={tmp_path}",
            f"--save-to={tmp_path}/out",
        ]
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out")) == EXAMPLE_RATINGS
    cli.main(["ask", f"--data-dir={worked_dir}", "--route=/movie", "--limit=1"])
    assert "Title 10" in capsys.readouterr().out
