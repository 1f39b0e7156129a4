"""Subword ids by the tokenizer stored with the data."""

import os

from textloom.plans import inputs, tokens


def test_every_text_gets_the_ids_of_the_saved_tokenizer(spark):
    from tokenizers import Tokenizer

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    model = Tokenizer.from_str(spark.read.parquet(f"{root}/tokenizers.parquet").first()["tokenizer_json"])
    texts = {(r["split"], r["row_pos"]): r["text"] for r in inputs.all_splits(spark, root).collect()}
    got = {(r["split"], r["row_pos"]): r["ids"] for r in tokens.tokenize_subword(spark, root).collect()}
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        if text is not None and len(text.strip()) > 8:  # too long to be a missing-value token
            assert got[key] == model.encode(text, add_special_tokens=False).ids
