from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def folder(data_root: Path) -> str:
    return str(data_root / "sf0.01")
