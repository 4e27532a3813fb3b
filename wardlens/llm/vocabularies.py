"""Tokenizer file loading and the packed binary format for token ids."""

import os
from pathlib import Path

import numpy as np
import tokenizers

PACKED_ID = np.dtype("<u4")
MAX_VOCABULARY_BYTES = 2**26


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file, resolving a bare file name against ``TOKENIZER_DIR`` if it is set.

    The file is read on the driver and serialized with the tasks, so executors need no local copy.
    """
    file = (
        Path(path)
        if os.path.dirname(path)
        else Path(os.environ.get("TOKENIZER_DIR", ""), path)
    )
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large for a tokenizer file")
    return file.read_bytes()


def load_json_tokenizer(content: bytes):
    """Load a ``tokenizers`` tokenizer from JSON, single-threaded by default and without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = None
    return tokenizer
