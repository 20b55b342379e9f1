import os

import hypothesis
import pytest

from docketry.llm.piece_vocabulary import PieceVocabulary

hypothesis.settings.register_profile("repeatable", deadline=None, derandomize=True)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR doesn't name a folder of tokenizers")
    return PieceVocabulary.load()
