import pytest

from chartlake.sources.scratch import BROADCAST_ROWS_SETTING
from tests.llm.corpora import edge_case_records, write_input_tables


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    labels = [(1, 0), (4, 0), (7, None), (9, 0), (9, 0), (None, 1), (99, 1)]
    return write_input_tables(
        tmp_path_factory.mktemp("odd_corpus"), edge_case_records(), labels
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty_corpus"), [], [])


@pytest.fixture
def without_broadcasts(settings):
    """Disable broadcast joins so that small tables use the same join strategies as large ones."""
    with settings(
        {BROADCAST_ROWS_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture(params=["sample", "odd_corpus"])
def corpus_dir(request):
    """Parametrize over the sample corpus and an edge-case corpus with conflicting column names."""
    if request.param == "odd_corpus":
        request.getfixturevalue("without_broadcasts")
    return request.getfixturevalue(f"{request.param}_dir")
