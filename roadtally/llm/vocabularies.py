"""Loading of tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path


def read_vocabulary(path: str | os.PathLike | None, default_name: str) -> bytes:
    """Read the file at `path`, or `default_name` under `$TOKENIZER_DIR` if no path is given.

    The file is read on the driver and its contents are shipped to executors with the tasks.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()
