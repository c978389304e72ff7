import pytest
import tiktoken

from signalyard.llm.queries import load_vocabulary
from signalyard.llm.tokens import SPLIT_PATTERN


@pytest.fixture(scope="session")
def corpus_dir(fleet_dir) -> str:
    """Directory with the corpus tables, which are stored alongside the fleet tables."""
    return fleet_dir


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return load_vocabulary()


@pytest.fixture(scope="session")
def merging(ranks) -> tiktoken.Encoding:
    """Reference BPE encoder that applies merges one pair at a time."""
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
