"""Subword ids and their files against the tokenizer library and plain Huffman codes."""

import heapq
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from textloom.llm import queries, token_files
from textloom.llm.subwords import SubwordTokenizer, token_ids
from textloom.model.distributed import ship_package

# Texts made up for the tests.
ODD = [None, "", " ", "  \n a\n\n b \t", "one <|endoftext|> two", "a<|endoftext|>b.<|ENDOFTEXT|>", "don't 'S 123 a's b'll!'s", "A\x1cb\x00c",
       "ÀB ΑΣ ΑΣ İ ẞ ß", "e ́x é é ≠", "a\xa0 b c\x85d 　 e", "語 語語。 語", "...!? --x $$$ é., ×.÷,", "x" * 500,
       "plain words and\nmore plain words, with stops. " * 40]


def vocabulary(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name + ".json"), encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_ids_equal_those_of_the_library(name):
    rng = random.Random(1)
    letters = "aB1 \n.'<|>é\xa0́語sS,\t7-\"Ω ×÷àö"
    texts = ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 40))) for _ in range(3000)]
    plain, own = Tokenizer.from_str(vocabulary(name)), SubwordTokenizer(vocabulary(name), remember=500)
    got = []
    for first, ids, sizes in token_ids(own, pa.array(texts), block=300):
        assert first == len(got)
        got += [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
    assert got == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("n", [1, 2, 3, 50, 700])
def test_code_is_as_short_as_huffmans(n):
    rng = np.random.default_rng(n)
    counts = rng.integers(1, 1000, n)
    heap, total = counts.tolist(), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        total += both
        heapq.heappush(heap, both)
    bits = token_files.code_lengths(counts, 32)
    assert int((bits * counts).sum()) == (total or counts[0])
    skewed = 2 ** np.minimum(np.arange(n), 40)
    bits = token_files.code_lengths(skewed, 10)
    assert bits.max() <= 10 and (2.0 ** -bits).sum() <= 1

    code = token_files.Code(np.arange(n) * 3, bits)
    for size in (1, 255, 256, 257, 5000):
        ids = rng.integers(0, n, size) * 3
        assert code.decode(*code.encode(ids), size).tolist() == ids.tolist()


def test_files_give_back_all_documents_in_order(spark):
    ship_package(spark)
    rows = [(i * 7 % 1000, ODD[i % len(ODD)], i) for i in range(200)] + [(5000, "twice", 1), (5000, "twice", 1), (None, "no id", 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start int").repartition(5)
    path = queries.run_dir(spark, "token_files_test")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain = Tokenizer.from_str(vocabulary("word_bpe_49k"))
    want, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    got = sorted(map(tuple, token_files.read_token_files(spark, path).collect()), key=lambda r: r[1])
    assert [(a, b, c, bytes(d)) for a, b, c, d in got] == want
    # Files follow the order of the documents.
    files = spark.read.parquet(f"{path}/segments").selectExpr("_metadata.file_name AS f", "start").collect()
    assert [r["start"] for r in sorted(files)] == sorted(r["start"] for r in files)


def test_no_documents(spark):
    path = queries.run_dir(spark, "token_files_test")
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert token_files.read_token_files(spark, path).count() == 0


def test_query_columns(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = queries.stored_tokens(spark, root)
    assert got.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    plain, start = Tokenizer.from_str(vocabulary("word_bpe_49k")), 0
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    for row in sorted(got.collect()):
        ids = [*plain.encode(texts.pop(row["doc_id"]) or "", add_special_tokens=False).ids, 2]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not texts
