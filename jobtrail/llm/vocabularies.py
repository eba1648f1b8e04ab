"""Vocabulary files of public tokenizers, read where the job starts and sent along with its tasks."""

from __future__ import annotations

import os


def vocabulary_bytes(name: str, folder: str | None = None) -> bytes:
    """A file of ``folder``, which defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
