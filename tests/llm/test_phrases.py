"""Phrase counts and collocations against plain counting, on texts made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from textloom.llm import phrases
from textloom.model.distributed import ship_package

SCHEMA = "doc_id bigint, text string, lang string, phrase string, n string, word string"


def plain_counts(rows, longest=5):
    counts, sizes = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, min(longest, len(words) - i) + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + k])] += 1
    return counts, sizes


def plain_collocations(rows, least, top):
    counts, sizes = plain_counts(rows)
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and f[p[i:j]] <= a}
        ranked = []
        for p, a in found.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                     for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, sizes[lang], -score))
    return sorted(out)


def texts(seed=3):
    rng = random.Random(seed)
    words = ["The", "the", "to", "be", "or", "not", "Ä", "ä", "語", "\x01", "a\x00b", "x" * 300, "ice", "cream", "*"]
    rows = [(None, "en"), ("", None), (" \t\n", "en"), ("no no no no no no no no", "en"), ("a\x0bb a\x0cb a\rb a b", None)]
    for i in range(300):
        drawn = [w for _ in range(rng.randint(1, 30)) for w in rng.choice([[rng.choice(words)], ["ice", "cream"],
                                                                            ["to", "be", "or", "not", "to", "be"]])]
        text = "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", " : "]) for w in drawn)
        rows.append((text, rng.choice(["en", "en", "de", None, "und"])))
    return rows + rows[50:60]


@pytest.fixture(scope="module")
def frame(spark):
    ship_package(spark)
    return spark.createDataFrame([(i, t, l, "p", "n", "w") for i, (t, l) in enumerate(texts())], SCHEMA).repartition(4)


@pytest.mark.parametrize("group_suffixes", [1 << 22, 50])
def test_counts_equal_plain_counts(frame, group_suffixes):
    got, sizes = phrases.count_phrases(frame, least=5, group_suffixes=group_suffixes)
    counts, totals = plain_counts(texts())
    want = {(lang, " ".join(p)): a for lang, f in counts.items() for p, a in f.items() if a >= 5}
    rows = got.collect()
    assert {(r["lang"], r["phrase"]): r["f"] for r in rows} == want and len(rows) == len(want)
    assert {r["lang"]: r["n"] for r in sizes.collect()} == {k: n for k, n in totals.items() if n}


@pytest.mark.parametrize("top", [7, 2000])
def test_collocations_equal_plain_ranking(frame, top):
    got = phrases.collocations(frame, least=5, top=top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    assert sorted(map(tuple, got.collect())) == plain_collocations(texts(), 5, top)


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_blocks_overlap_and_forget():
    import pyarrow as pa

    text = " ".join(f"w{i % 37}" for i in range(5000)) + ". end"
    batch = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([text.encode()])], names=["lang", "text"])
    list_words = phrases._word_lists
    phrases._word_lists = lambda t: list_words(t, 500)
    try:
        seen = Counter()
        for table, numbers in phrases._blocks([batch], None, 5, block=300, remember=20):
            for i in range(len(numbers) - 4):
                if numbers[i:i + 5].all():
                    seen[b" ".join(table.words[k] for k in numbers[i:i + 5])] += 1
    finally:
        phrases._word_lists = list_words
    words = text.encode()[:-5].split()
    assert seen == Counter(b" ".join(words[i:i + 5]) for i in range(len(words) - 4))


def test_hot_prefixes_get_groups_of_their_own():
    first, groups, n = phrases._deal(np.array([3, 4, 0, 25, 2, 9]), 10)
    assert first.tolist() == [0, 0, 0, 1, 4, 5] and groups.tolist() == [1, 1, 1, 3, 1, 1] and n == 6
