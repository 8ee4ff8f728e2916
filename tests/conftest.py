import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
TESTS = os.path.dirname(os.path.abspath(__file__))
for path in (REPO, TESTS):
    if path not in sys.path:
        sys.path.insert(0, path)
# Python workers start from the JVM's environment; make the package importable there too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [REPO, TESTS] + [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p])


@pytest.fixture(scope="session")
def spark():
    from stockflow.session import local_session

    folder = tempfile.mkdtemp(prefix="stockflow-test-")
    session = local_session(app="stockflow-tests", cores=4, shuffle_partitions=4,
                            checkpoint_dir=folder)
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stockflow-scratch-")
