"""Load the vocabulary files of published tokenizers."""

from __future__ import annotations

import os
from pathlib import Path


def read_vocabulary_file(name: str) -> bytes:
    """Read a tokenizer file, resolving a relative name against ``$TOKENIZER_DIR`` if it is set.

    The file is only read on the driver, so executors do not need a copy.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()
