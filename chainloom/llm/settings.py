"""Operator settings shared by the jobs and the corpus pipeline."""

from __future__ import annotations

import os

NUM_SHARDS = 40
SCORE_THRESHOLD = 0.7
EOD_TOKEN_ID = 2

# Source weights at the start, middle and end of training, averaging 5, 2 and 1. The highest-weighted
# sources decay over time, while the lowest-weighted ones ramp up.
SOURCE_SCHEDULES = ((7, 5, 3), (2, 2, 2), (0.5, 1, 1.5))


def get_tokenizer_path(directory: str | None = None) -> str:
    """Return the path of the byte-level BPE vocabulary in `directory` (default: $TOKENIZER_DIR)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
