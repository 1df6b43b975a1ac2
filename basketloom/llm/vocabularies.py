"""Locate tokenizer vocabulary files, which are read once and serialized with the tasks."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def get_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder, name)
