import math
import random

import pytest

from tests.llm import corpus
from tests.samples import read_records


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    rng = random.Random(1)
    vectors = [
        (n * 20, [rng.choice([-1, -0.3, 0, 0.5]) for _ in range(3)]) for n in range(60)
    ]
    vectors += [(2000, None), (2100, [1, None, 1])]
    vectors += [(2101, [math.inf, 0, 0]), (2200, [math.nan] * 3)]
    return corpus.write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=corpus.make_edge_case_documents(),
        labels=[
            *((n, 1) for n in range(14, 26)),
            (0, 1),
            (7, 0),
            (8, None),
            (None, 1),
            (20, 1),
        ],
        embeddings=vectors,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return corpus.write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["small_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def records(corpus_dir) -> list[dict]:
    return read_records(corpus_dir, "documents")
