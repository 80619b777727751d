"""Resolve paths to tokenizer files."""

from __future__ import annotations

import os

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(file_name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable.

    The file is read on the driver and broadcast, so it doesn't need to exist on the executors.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Name the folder that holds {file_name}, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, file_name)
