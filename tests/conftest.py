import os
from pathlib import Path

import pytest

from sheetlake.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    warehouse = tmp_path_factory.mktemp("warehouse")
    session = local_session(
        cores=4, shuffle_partitions=4, checkpoint_dir=f"file://{ckpt}", warehouse_dir=f"file://{warehouse}"
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])
