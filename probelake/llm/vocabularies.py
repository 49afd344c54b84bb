"""Locate and read published tokenizer files."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file, resolving relative paths against `$TOKENIZER_DIR` if it is set.

    The contents are serialized with the tasks, so the file need not exist on the executors.
    """
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_bytes()
