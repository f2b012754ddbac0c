import os

import pytest

from chatpulse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("checkpoints")
    session = build_session("local[4]", app="chatpulse-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": str(folder)})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (and odd)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def joy_lexicon(spark):
    """A tiny lexicon: 'hola' is joy, 'rabia' anger, 'claro' ironic, 'bien'/'mal' polarity."""
    rows = [("hola", "emotion", "joy", 1, 2), ("rabia", "emotion", "anger", 1, 1),
            (" Rabia ", "emotion", "anger", 1, 1), ("claro", "irony", "ironic", 1, 1),
            ("bien", "polarity", "POS", 1, 1), ("mal", "polarity", "NEG", -1, 1),
            ("fatal", "polarity", "NEG", -2, 1), (" Fatal ", "polarity", "NEG", -2, 1)]
    return spark.createDataFrame(rows, "term string, task string, label string, weight int, rank int")
