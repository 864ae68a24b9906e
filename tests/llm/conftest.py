import pytest
import tiktoken

from panelmend.llm.bpe import SPLIT_PATTERN, Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def public_encoder(vocabulary: Vocabulary) -> tiktoken.Encoding:
    ranks = vocabulary.ranks()
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
