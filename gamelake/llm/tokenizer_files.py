"""Public tokenizer files: read once on the driver, sent to the executors (about a megabyte each)."""

from __future__ import annotations

import os
from collections.abc import Callable, Hashable
from typing import Any

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.tiktoken"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


_made: dict[Hashable, Any] = {}


def once_per_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, made once in each Python worker and kept for its next tasks."""
    if key not in _made:
        _made.clear()
        _made[key] = make()
    return _made[key]
