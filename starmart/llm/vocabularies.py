"""File names and path resolution for public tokenizer vocabularies."""

import os

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return a file's path in ``directory``, defaulting to the TOKENIZER_DIR environment variable.

    Only the submitting machine reads the file. The loaded vocabulary is broadcast to executors.
    """
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
