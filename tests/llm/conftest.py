import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql.classic.dataframe import DataFrame

LOAD = "import pickle, sys\nfor path in sys.argv[1:]: pickle.load(open(path, 'rb'))"


@pytest.fixture(scope="session", autouse=True)
def shipped_functions_load_without_the_package(tmp_path_factory):
    """Executors need not have the package: what the tests ship to them loads in a bare process."""
    folder, paths, patch = tmp_path_factory.mktemp("shipped"), {}, pytest.MonkeyPatch()
    for name in ("mapInArrow", "mapInPandas"):
        original = getattr(DataFrame, name)

        def recorded(self, func, *args, original=original, **kwargs):
            if func.__code__ not in paths:
                path = folder / str(len(paths))
                path.write_bytes(cloudpickle.dumps(func))
                paths[func.__code__] = str(path)
            return original(self, func, *args, **kwargs)

        patch.setattr(DataFrame, name, recorded)
    yield
    patch.undo()
    if paths:
        subprocess.run([sys.executable, "-I", "-c", LOAD, *paths.values()], cwd=folder, check=True)
