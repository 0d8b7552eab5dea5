import pytest

from tests.llm import samples


@pytest.fixture(scope="session")
def untidy_corpus(tmp_path_factory, sample_dir) -> str:
    return samples.write_dirty_tables(
        sample_dir, tmp_path_factory.mktemp("untidy-corpus")
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory, sample_dir) -> str:
    return samples.write_empty_tables(
        sample_dir, tmp_path_factory.mktemp("empty-corpus")
    )


@pytest.fixture(params=["untidy", "empty"])
def corpus_dir(request) -> str:
    """Parametrize over a dirty corpus (edge-case rows, conflicting columns) and an empty one."""
    return request.getfixturevalue(f"{request.param}_corpus")
