"""Path resolution for public tokenizer files."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver opens the file. Executors receive its contents by broadcast.
    """
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename)
