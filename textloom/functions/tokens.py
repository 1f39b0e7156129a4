"""The built-in word tokenizer, stand-in token ids, truncation and padding.

All functions are JVM expressions (regex, md5 and array functions), so they
run inside whole-stage code generation without a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters or digits, or any single other character
# except the separators space, tab, CR and LF.  No case folding and no
# normalisation: a combining mark is a token of its own.
WORD_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N} \t\r\n]"

# Special ids of the encoder vocabulary: start, padding, end and unknown.
BOS_ID, PAD_ID, EOS_ID, UNK_ID = 0, 1, 2, 3
N_SPECIAL = 4
# Size of the stand-in id space; ordinary tokens hash into [4, ID_SPACE).
ID_SPACE = 65536
# Longest sequence the encoder accepts, markers included.
MAX_LENGTH = 512


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text: Column | str) -> Column:
    """Tokens of a text in order; a blank text gives an empty array."""
    return F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0)


def token_count(text: Column | str) -> Column:
    """Number of built-in tokens of a text."""
    return F.size(word_tokens(text))


def token_id(token: Column, id_space: int = ID_SPACE) -> Column:
    """Stand-in id: 4 + (first 8 hex digits of md5(utf-8 token)) mod (id_space - 4)."""
    head = F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("bigint")
    return (F.pmod(head, F.lit(id_space - N_SPECIAL)) + N_SPECIAL).cast("int")


def hashed_ids(tokens: Column | str, id_space: int = ID_SPACE, limit: int | None = None) -> Column:
    """Ids of a token array, one per token; ``limit`` keeps only the first ones."""
    toks = _col(tokens)
    if limit is not None:
        toks = F.slice(toks, 1, limit)
    return F.transform(toks, lambda t: token_id(t, id_space))


def truncate_ids(ids: Column | str, max_length: int = MAX_LENGTH) -> Column:
    """Start marker, the first ``max_length - 2`` ids, end marker."""
    return F.concat(
        F.array(F.lit(BOS_ID)),
        F.slice(_col(ids), 1, max_length - 2),
        F.array(F.lit(EOS_ID)),
    )


def pad_ids(seq: Column | str, length: Column | int = MAX_LENGTH) -> Column:
    """Right-pad a sequence with the padding id up to ``length``."""
    seq = _col(seq)
    length = F.lit(length) if isinstance(length, int) else length
    return F.concat(seq, F.array_repeat(F.lit(PAD_ID), length - F.size(seq)))


def attention_mask(seq: Column | str, length: Column | int = MAX_LENGTH) -> Column:
    """1 on each position of the sequence, 0 on the padding up to ``length``."""
    seq = _col(seq)
    length = F.lit(length) if isinstance(length, int) else length
    return F.concat(
        F.array_repeat(F.lit(1), F.size(seq)),
        F.array_repeat(F.lit(0), length - F.size(seq)),
    )
