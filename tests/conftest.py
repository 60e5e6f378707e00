import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    """Folder holding the sf0.001 / sf0.01 / sf0.1 / odd table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from tidemark.session import build_session

    s = build_session("local[4]", app_name="tidemark-tests",
                      conf={"spark.sql.shuffle.partitions": "4",
                            "spark.default.parallelism": "4"})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s
    s.stop()
