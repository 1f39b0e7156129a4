"""Column-level building blocks: missing values, tokens, class scores."""

from textloom.functions.scores import (
    argmax,
    has_nonfinite,
    log_sum_exp,
    row_cross_entropy,
    top_is_tied,
)
from textloom.functions.text import MISSING_TOKENS, as_text, is_missing, missing_to_null
from textloom.functions.tokens import (
    BOS_ID,
    EOS_ID,
    ID_SPACE,
    MAX_LENGTH,
    PAD_ID,
    UNK_ID,
    WORD_PATTERN,
    attention_mask,
    hashed_ids,
    pad_ids,
    token_count,
    token_id,
    truncate_ids,
    word_tokens,
)

__all__ = [
    "MISSING_TOKENS", "as_text", "is_missing", "missing_to_null",
    "WORD_PATTERN", "BOS_ID", "PAD_ID", "EOS_ID", "UNK_ID", "ID_SPACE", "MAX_LENGTH",
    "word_tokens", "token_count", "token_id", "hashed_ids", "truncate_ids", "pad_ids",
    "attention_mask",
    "argmax", "has_nonfinite", "log_sum_exp", "row_cross_entropy", "top_is_tied",
]
