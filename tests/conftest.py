from __future__ import annotations

import pytest

from panelview.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores="*", shuffle_partitions=8, app="panelview-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s
