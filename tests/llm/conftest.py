import os
from pathlib import Path

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, Corpus


@pytest.fixture(scope="session")
def corpus(tmp_path_factory: pytest.TempPathFactory) -> Corpus:
    """A thousand documents with their labels and a benchmark, followed by the edge-case texts."""
    base_corpus = Corpus(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
    edge_cases = [
        {"doc_id": 10_000 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    tables = {name: base_corpus.rows(name) for name in ("labels", "benchmark")}
    return Corpus.write(
        tmp_path_factory.mktemp("corpus"),
        documents=[*base_corpus.rows("documents"), *edge_cases],
        **tables,
    )
