"""A user's pretrained subword tokenizer applied across a corpus.

The tokenizer is a ``tokenizers`` JSON document (``tokenizer.json``).  It is
broadcast once and loaded once per Python worker; texts go through it in
Arrow batches.  The ids are bare (no special tokens), so the same
truncation and padding functions serve them and the built-in ids.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.functions.text import as_text

# Largest tokenizer document broadcast to executors.
MAX_TOKENIZER_BYTES = 256 << 20

_LOADED: dict[int, object] = {}


def _tokenizer(doc: str):
    key = hash(doc)
    if key not in _LOADED:
        from tokenizers import Tokenizer

        _LOADED.clear()
        _LOADED[key] = Tokenizer.from_str(doc)
    return _LOADED[key]


def subword_ids(df: DataFrame, tokenizer_json: str, text_col: str = "text", out: str = "ids") -> DataFrame:
    """Add ``out``: the tokenizer's ids of each text (missing texts read as
    'nan'), without start or end markers."""
    if len(tokenizer_json.encode("utf-8")) > MAX_TOKENIZER_BYTES:
        raise ValueError("tokenizer document too large to broadcast")
    bc = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        tok = _tokenizer(bc.value)
        encoded = tok.encode_batch(texts.tolist(), add_special_tokens=False)
        return pd.Series([e.ids for e in encoded])

    text: Column = as_text(text_col)
    return df.withColumn(out, encode(text))
