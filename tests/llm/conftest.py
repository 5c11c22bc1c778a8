import pytest
from hypothesis import HealthCheck, settings
from tokenizers import Tokenizer

from cashloom.llm.tokenizer import Vocabulary

settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.named()


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Return a reference encoder that tokenizes a whole text directly and appends the EOS id."""
    tokenizer = Tokenizer.from_file(vocabulary.file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="session")
def sample(sample_books) -> str:
    return str(sample_books / "sf0.001")
