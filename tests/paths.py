"""Where the tests find their tables."""

import os


def data_dir(name: str) -> str:
    """A table folder under TEST_DATA_DIR (which must be set; no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
