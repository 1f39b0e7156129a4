"""Each operator against a plain version of itself, on rows made up for the tests."""

import base64
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from textloom.llm import (chat, fingerprints, language_id, mixing, ngram_model, packing, quality_classifier, quality_rules,
                          queries, secret_scan, simhash)
from textloom.llm.components import components
from textloom.llm.words import count_words, split_words, text_chunks
from textloom.model.distributed import ship_package

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i % 700}" for i in range(30_000))
#: Null, empty, blank, odd white space, ties and a very long text.
TEXTS = [None, "", " \t\n", "one", "a b c\x0bd\x0ce\rf  g", "to be or not to be or not to be or not", LONG,
         "the same line\nthe same line\n\nother", "the same line\nthe same line\n\nother", "#$ %&|<> Ünïcode Ä ß 語 語",
         *[f"word{i} stands here with number {i * 7} and {i % 3} others in a row of plain words" for i in range(30)]]
SCHEMA = "doc_id bigint, text string, source string, lang string, size string, copy string, _h string"


@pytest.fixture(scope="module")
def docs(spark):
    ship_package(spark)
    rows = [(i, t, [None, "a", "b", "c"][i % 4], None if i % 5 == 0 else "xy"[i % 2], "s", "c", "h") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return WORD.findall(text or "")


def test_words(docs):
    for r in docs.select("text", split_words(F.col("text")).alias("w"), count_words(F.col("text")).alias("n")).collect():
        assert r["w"] == words_of(r["text"]) and r["n"] == len(r["w"])


def test_array_words_agree_with_text_words():
    seen = {}
    for chunk in text_chunks(pa.array(TEXTS), size=50):
        rows, hashes = chunk.words(lower=False)
        for row in range(len(chunk.offsets) - 1):
            words = words_of(TEXTS[chunk.first + row])
            own = hashes[rows == row].tolist()
            assert len(own) == len(words)
            for w, h in zip(words, own):
                assert seen.setdefault(w, h) == h
    assert len(set(seen.values())) == len(seen)


def statistics(text):
    words = words_of(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if words_of(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_quality_statistics(docs, nothing):
    for r in quality_rules.with_statistics(docs).select("text", *quality_rules.COUNTS).collect():
        assert tuple(r)[1:] == statistics(r["text"])
    assert quality_rules.with_statistics(nothing).count() == 0


def test_rules_find_bad_rows_and_keep_the_rest(spark, nothing):
    good = [(i, f"plain words number {i} with nothing odd in them at all today", 1) for i in range(300)]
    bad = [(i, "## $$ ** " * 5 + str(i), 0) for i in range(300, 400)]
    df = spark.createDataFrame([*good, *bad, (400, None, None)], "doc_id int, text string, quality int")
    rules = quality_rules.learn_rules(quality_rules.with_statistics(df))
    assert rules
    assert sorted(r[0] for r in quality_rules.keep_good(df, rules).select("doc_id").collect()) == list(range(300))
    assert quality_rules.keep_good(df, rules).columns == df.columns
    unlabelled = quality_rules.with_statistics(nothing).withColumn("quality", F.lit(None).cast("int"))
    assert quality_rules.learn_rules(unlabelled) == []


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, seed=42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(docs, nothing):
    got = {r["doc_id"]: r for r in simhash.near_copies(docs).collect()}
    prints = {i: plain_simhash(t) for i, t in enumerate(TEXTS)}
    assert {i: r["fingerprint"] % 2**64 for i, r in got.items()} == prints
    for i in prints:  # smallest id reachable over links of up to four bits
        reached, new = set(), {i}
        while new:
            reached |= new
            new = {b for a in new for b in prints if bin(prints[a] ^ prints[b]).count("1") <= 4} - reached
        assert got[i]["component_id"] == min(reached)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len({r["component_id"] for r in got.values()})
    assert simhash.near_copies(nothing).count() == 0


def test_links_are_all_pairs_within_reach(spark):
    rng = np.random.default_rng(1)
    centre = int(rng.integers(0, 2**62))
    values = sorted({centre ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in range(80)})
    values = [v - 2**64 if v >= 2**63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {tuple(r) for r in simhash.links(prints).collect()}
    near = {(a, b) for a in values for b in values if a < b and bin((a ^ b) % 2**64).count("1") <= 4}
    assert got == near and near
    for bits in (3, 4):  # crowds are connected by fewer pairs, and by right ones only
        some = simhash.links(prints, bits, crowded=3)
        within = {p for p in near if bin((p[0] ^ p[1]) % 2**64).count("1") <= bits}
        assert {tuple(r) for r in some.collect()} <= within
        whole = spark.createDataFrame(sorted(within), "a long, b long")
        assert dict(components(some).collect()) == dict(components(whole).collect())


def test_one_row_stays_of_repeated_rows_and_rows_without_id(spark):
    ship_package(spark)
    one, other, third = (f"{w} " * 3 + f"tells of {w} and nothing else than {w}" for w in ("rain", "bread", "steel"))
    df = spark.createDataFrame([(1, one), (1, one), (2, one), (1, other), (None, third), (None, third)], "doc_id int, text string")
    kept = simhash.keep_one_of_each(df)
    assert kept.schema == df.schema
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one), (1, other), (None, third)], key=str)


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 3)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 160)}}


# The credentials below are made up for the test.
def test_secret_spans_and_redaction(spark, docs):
    ship_package(spark)
    key = "q7Zk29fLx0PvT4mB8sWcYd31"
    texts = [f'é API_KEY = "abcdef123" end', "AKIA" + "A1" * 9, "x" + "0a" * 13, f"the private key is {key} today",
             f"plain {key}", "token: abc", "the secret of getElementByIdentifierName1234", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [r[0] for r in df.orderBy("doc_id").select(secret_scan.spans_text(secret_scan.secret_spans(F.col("text")))).collect()]
    assert got == ["assign:2:22", "access:0:22", "hex:1:27", "novel:19:43", "", "", "", "", ""]
    out = [r[0] for r in secret_scan.redact(df).orderBy("doc_id").select("text").collect()]
    assert out[0] == 'é [secret]" end' and out[3] == "the private key is [secret] today" and out[4:] == texts[4:]
    overlap = spark.createDataFrame([("a token=" + "0f" * 20 + " b",)], "text string")
    assert secret_scan.redact(overlap).first()[0] == "a [secret] b"


# The keys below are random bytes made up for the test.
@pytest.mark.parametrize("size", [1190, 1200, 121, 48])
@pytest.mark.parametrize("wrap", ["\n", "\r\n", "\\n", '\\n" +\n    "'])
def test_all_lines_of_a_private_key_are_one_secret(size, wrap):
    body = base64.b64encode(np.random.default_rng(size).bytes(size)).decode()
    key = wrap.join(body[i:i + 64] for i in range(0, len(body), 64))
    prose = "The server reads this file when it starts and keeps it in memory until it stops. " * 3
    text = f"{prose}\n-----BEGIN RSA PRIVATE KEY-----{wrap}{key}{wrap}-----END RSA PRIVATE KEY-----\n{prose}"
    masked = secret_scan.NoveltyScan().masked(text, "[secret]")
    assert masked.count("[secret]") == 1 and masked.startswith(prose) and masked.endswith(prose)
    assert not any(body[i:i + 4] in masked for i in range(0, len(body), 4))


def test_mix_meets_its_targets(docs, nothing):
    mix = mixing.mix_sources(docs, slot_words=50)
    rows = mixing.words_taken(mix).collect()
    assert len(rows) == len(TEXTS)
    by_source = {}
    for r in rows:
        assert r["size"] == len(words_of(TEXTS[r["doc_id"]])) and r["taken"] <= 3 * r["size"]
        by_source.setdefault((r["doc_id"] % 4 or 4), []).append(r)
    sizes = {k: sum(r["size"] for r in v) for k, v in by_source.items()}
    weights, open_, target = {1: 5, 2: 2, 3: 1, 4: 5}, set(sizes), {}
    while True:  # cap and share again until none is above
        left = sum(sizes.values()) - sum(target.values())
        share = {k: left * weights[k] / sum(weights[j] for j in open_) for k in open_}
        over = {k for k in open_ if share[k] > 3 * sizes[k]}
        if not over:
            break
        target |= {k: 3 * sizes[k] for k in over}
        open_ -= over
    target |= share
    for k, own in by_source.items():
        assert own[0]["target"] == pytest.approx(target[k]) and abs(sum(r["taken"] for r in own) - target[k]) <= 1
    mixed = mixing.mixed_documents(docs, slot_words=50)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(count_words(F.col("text")))).first()[0] == sum(r["taken"] for r in rows)
    assert mixing.words_taken(mixing.mix_sources(nothing)).count() == 0
    twice = docs.unionByName(docs.withColumn("source", F.lit("a")))  # ids repeat, some with another source
    mixed = mixing.mixed_documents(twice, slot_words=50)
    assert mixed.select(F.sum(count_words(F.col("text")))).first()[0] == mixing.words_taken(
        mixing.mix_sources(twice, slot_words=50)).select(F.sum("taken")).first()[0]


def test_slots_hold_the_weights_throughout(spark):
    df = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("w " * 10).alias("text"),
                                  F.element_at(F.array(*map(F.lit, "abc")), (F.col("id") % 3 + 1).cast("int")).alias("source"))
    slices = mixing.mix_sources(df, slot_words=100).slices.select("slot", "source_no").distinct().collect()
    first = [r["source_no"] for r in slices if r["slot"] < 100]
    assert abs(first.count(0) - 62.5) <= 3 and abs(first.count(1) - 25) <= 3


def test_mixed_rows_stand_in_slot_order(spark):
    df = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("w " * 10).alias("text"),
                                  F.element_at(F.array(*map(F.lit, "abc")), (F.col("id") % 3 + 1).cast("int")).alias("source"))
    mixed = [r["source"] for r in mixing.mixed_documents(df, slot_words=100).collect()]
    for k in range(0, len(mixed) - 500, 500):
        part = mixed[k:k + 500]
        assert abs(part.count("a") - 312) <= 25 and abs(part.count("b") - 125) <= 25
    mix = mixing.mix_sources(df, slot_words=100)
    dealt = {(r["doc_id"], r["slot"]) for r in mix.slices.collect()}
    assert {(r["doc_id"], s) for r in mixing.words_taken(mix).collect() for s in r["slots"]} == dealt


def test_sequences_rebuild_every_text(docs, nothing):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = Tokenizer.from_file(file)
    rows = packing.packed_sequences(docs.unionByName(docs), file, capacity=64).collect()
    texts, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        texts.setdefault((r["doc_id"], r["copy"]), {})[r["start"]] = ids
        sequences.setdefault(r["sequence_id"], {})[r["offset"]] = ids
    assert len(texts) == 2 * len(TEXTS)
    for (doc, _), parts in texts.items():
        assert [x for _, ids in sorted(parts.items()) for x in ids] == [
            *model.encode(TEXTS[doc] or "", add_special_tokens=False).ids, 2]
    for parts in sequences.values():
        end = 0
        for offset, ids in sorted(parts.items()):
            assert offset == end
            end += len(ids)
        assert end <= 64
    assert packing.packed_sequences(nothing, file).count() == 0


def test_packing_round_trip(docs, nothing):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = Tokenizer.from_file(file)
    pieces = packing.token_pieces(docs, file, capacity=64)
    got = {}
    for r in pieces.collect():
        assert r["length"] == len(r["ids"]) // 4 <= 64
        got.setdefault(r["doc_id"], {})[r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
    for i, text in enumerate(TEXTS):
        whole = [x for _, ids in sorted(got[i].items()) for x in ids]
        assert whole == [*model.encode(text or "", add_special_tokens=False).ids, 2]
    packed = packing.pack(pieces.drop("ids"), capacity=64, group_rows=20).collect()
    assert len(packed) == sum(map(len, got.values()))
    at = {}
    for r in sorted(packed, key=lambda r: r["offset"]):
        assert r["offset"] == at.get(r["sequence_id"], 0)
        at[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(at.values()) <= 64 and len(at) <= 1.02 * sum(at.values()) / 64 + 2
    assert packing.pack(packing.token_pieces(nothing, file).drop("ids")).count() == 0


def test_best_fit_and_its_bound():
    rng = np.random.default_rng(2)
    for high in (20, 60, 100):
        lengths = rng.integers(1, high + 1, 200)
        bins, _, used = packing.best_fit(lengths, 100)
        assert np.array_equal(np.bincount(bins, lengths), used) and used.max() <= 100
        assert -(-lengths.sum() // 100) <= packing.fewest_bins(lengths, 100) <= len(used)
    assert packing.fewest_bins(np.array([51] * 7), 100) == 7


def test_ngrams_are_made_of_characters():
    texts = [None, "", "aB\u00e9", "\u0436\u0437\u0438\u0439", "\u8a9e", "x\U0001d4b3y", "abcdefgh"]
    chunk, = text_chunks(pa.array(texts))
    rows, codes = language_id.characters(chunk)
    want = [(i, c) for i, t in enumerate(texts) for c in (t or "").replace("B", "b")]
    assert [(r, int(c).to_bytes(4, "little").rstrip(b"\0").decode()) for r, c in zip(rows.tolist(), codes)] == want
    counts = [np.bincount(r, minlength=len(texts)).tolist() for r, _ in language_id.ngram_buckets(chunk)]
    assert counts == [[max(0, len(t or "") - n + 1) for t in texts] for n in (1, 2, 3, 4)]


def test_language_identification(spark, docs):
    ship_package(spark)
    kinds = {"ab": "ba na ab bab ", "cd": "dc ce cd ded "}
    df = spark.createDataFrame([(t * (1 + i), k) for i in range(20) for k, t in kinds.items()] + [(None, "ab"), ("x", None)],
                               "text string, lang string")
    model = language_id.train(df)
    asked = spark.createDataFrame([("bab ab",), ("dec dc",), (None,), ("12\u00bd !?\u00b2",), ("",)], "text string")
    got = [tuple(r[0]) for r in asked.select(language_id.predict(asked, model)).collect()]
    assert [g[0] for g in got] == ["ab", "cd", "und", "und", "und"] and all(0 <= g[1] <= 1 for g in got)
    unlearned = language_id.train(df.limit(0))
    assert {tuple(r[0]) for r in asked.select(language_id.predict(asked, unlearned)).collect()} == {("und", 0.0)}


def test_quality_classifier_on_held_out_rows(spark, docs):
    rows = [(f"w{i % 13} w{i % 7} plain text here {i}" if i % 3 else f"buy$$$ w{i % 13} now### {i}", int(i % 3 > 0), i) for i in range(600)]
    df = spark.createDataFrame(rows, "text string, quality int, n int")
    model = quality_classifier.train(df.select("text", "n"), df.where("n < 400").select("n", "quality"), "quality", id_col="n")
    held = df.where("n >= 400")
    got = held.select("quality", quality_classifier.predict(held, model)).collect()
    assert np.mean([(s >= 0.5) == bool(q) for q, s in got]) > 0.97
    assert all(0 <= r[0] <= 1 for r in docs.select(quality_classifier.predict(docs, model)).collect())


def test_quality_without_labels_is_neutral(docs, spark):
    model = quality_classifier.train(docs, spark.createDataFrame([], "doc_id bigint, quality int"), "quality")
    assert {r[0] for r in docs.select(quality_classifier.predict(docs, model)).collect()} == {0.5}


def test_secrets_of_a_long_text_take_little_time():
    # Check sums made up for the test, ten megabytes of them.
    import hashlib
    import time

    line = "".join(f"{hashlib.sha256(bytes([i])).hexdigest()}  file{i}\n" for i in range(250))
    text = line * (10_000_000 // len(line))
    began = time.monotonic()
    spans = secret_scan.NoveltyScan().spans(text)
    assert len([s for s in spans if s[1] == 2]) == text.count("\n") and time.monotonic() - began < 60


def test_rules_do_not_depend_on_other_columns(spark):
    rows = [(i, f"plain words number {i} with nothing odd in them at all today", 1) for i in range(300)]
    rows += [(1000 + i, f"## $$ %% {i} ** && ## $$ %% ** ## $$ {i}", 0) for i in range(150)]
    df = quality_rules.with_statistics(spark.createDataFrame(rows, "doc_id bigint, text string, quality int"))
    rules = quality_rules.learn_rules(df)
    assert rules and rules == quality_rules.learn_rules(df.withColumn("other", F.xxhash64("text")))


def test_quality_scores_learn_from_metadata(spark, tmp_path):
    rows = [(i, "the same text", 10 if i % 2 else 5000, i % 2) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, quality int")
    df.drop("quality").write.parquet(f"{tmp_path}/documents.parquet")
    df.select("doc_id", "quality").write.parquet(f"{tmp_path}/labels.parquet")
    got = queries.quality_scores(spark, str(tmp_path)).where("held_out").collect()
    assert got and all(r["predicted"] == r["doc_id"] % 2 for r in got)


def test_pairwise_terms_equal_the_sum_over_pairs():
    rng = np.random.default_rng(3)
    model = quality_classifier.FactorisationMachine(0.5, rng.normal(size=6), rng.normal(size=(2, 6)))
    x = rng.normal(size=6)
    got = model.margins(quality_classifier.Features(np.zeros(6, int), np.arange(6), x), 1)[0][0]
    pairs = sum(model.vectors[:, i] @ model.vectors[:, j] * x[i] * x[j] for i in range(6) for j in range(i))
    assert got == pytest.approx(0.5 + model.weights @ x + pairs)


def test_fingerprints_estimate_likeness(spark, docs, nothing):
    words = [f"t{i}" for i in range(400)]
    near = " ".join(words[:300] + [f"u{i}" for i in range(100)])
    df = spark.createDataFrame([(" ".join(words), near)], "a string, b string")
    df = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, "a", "fa"), "b", "fb")
    assert df.select(fingerprints.likeness(F.col("fa"), F.col("fb"))).first()[0] == pytest.approx(296 / 496, abs=0.13)
    rows = fingerprints.with_fingerprint(docs).collect()
    by_words = {}
    for r in rows:
        assert len(r["fingerprint"]) == (256 if words_of(r["text"]) else 0)
        assert by_words.setdefault(tuple(words_of(r["text"])), r["fingerprint"]) == r["fingerprint"]
    assert fingerprints.with_fingerprint(nothing).count() == 0


@pytest.mark.parametrize("frequent", [1 << 20, 5])
def test_ngram_scores(docs, frequent):
    got = {r["doc_id"]: r for r in ngram_model.score_texts(docs, F.col("doc_id") % 4 != 0, max_frequent=frequent).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), b" "] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, own in tokens.items() if i % 4 for w in own)
    total, kinds = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own)
        assert got[i]["base_score"] == pytest.approx(base)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert got[i]["score"] < 0


def test_rare_pairs_of_one_training_text_are_known(spark):
    ship_package(spark)
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(f"w{k}" for k in rng.integers(0, 300, 60))) for i in range(200)]
    rows += [(i + 100, t) for i, t in rows[100:]]  # passages that training texts share show what a known pair is worth
    shuffled = " ".join(rng.permutation(rows[7][1].split()))
    df = spark.createDataFrame([*rows, (1000, rows[7][1]), (1001, shuffled)], "doc_id int, text string")
    got = {r["doc_id"]: r for r in ngram_model.score_texts(df, F.col("doc_id") < 1000).collect()}
    assert got[1000]["base_score"] == pytest.approx(got[1001]["base_score"])
    assert got[1000]["score"] > got[1001]["score"] + 10


def test_scores_do_not_depend_on_ids(spark):
    ship_package(spark)
    texts = [" ".join(f"w{(i // 2 * 7 + k * k) % 90}" for k in range(30 + i % 5)) for i in range(40)]
    scores = []
    for first in (0, 1000):
        df = spark.createDataFrame([(first + i, t) for i, t in enumerate(texts)], "doc_id int, text string")
        scores.append([r["score"] for r in ngram_model.score_texts(df, F.col("doc_id") % 5 != 0).orderBy("doc_id").collect()])
    assert scores[0] == pytest.approx(scores[1])


def test_rows_gathered_for_scores_have_a_fixed_bound(docs, monkeypatch):
    gathered, collect = [], type(docs).collect

    def counted(df):
        rows = collect(df)
        gathered.append(len(rows))
        return rows

    monkeypatch.setattr(type(docs), "collect", counted)
    ngram_model.score_texts(docs, F.col("doc_id") % 4 != 0)
    assert gathered and max(gathered) <= 200  # two lengths of n-grams by 100 levels


def test_filter_keeps_every_key_at_any_size():
    keys = np.random.default_rng(5).integers(1, 1 << 63, 300_000, dtype=np.uint64)
    levels = ngram_model.levels_of(np.arange(len(keys)) % 5 + 1)
    got = ngram_model.LevelFilter.of(keys, levels).levels(keys)
    assert (got >= levels).all() and (got == levels).mean() > 0.97


# Made-up chat turns.
def test_speaker_views(spark):
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi <|end|>"), (1, 2, "bob", None), (1, 3, "ann", "bye"),
             (1, 3, "ann", "bye"), (2, None, None, "alone"), (3, 0, "system", "nobody")]
    rows = chat.speaker_views(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"), part_turns=3).collect()
    by_view = {(r["conv_id"], r["speaker"], r["part"]): r for r in rows}
    assert set(by_view) == {(1, s, p) for s in ("ann", "bob") for p in (0, 1)} | {(2, "unknown", None)}
    view = by_view[1, "ann", 0]
    assert view["text"] == ("<|system|>\nbe kind<|end|>\n<|assistant|>\nhi < |end|><|end|>\n<|user name=bob|>\n<|end|>\n")
    assert [view["text"][a:b] for a, b in view["mask"]] == ["hi < |end|><|end|>\n"]
    assert by_view[1, "bob", 1]["mask"] == []


def test_every_part_of_a_long_dialogue_has_its_context(spark):
    # Turns made up for the test.
    rows = [("c", 0, "system", "be kind")] + [("c", i, "ab"[i % 2], f"t{i}") for i in range(1, 9)] + [("d", 5, "a", "alone")]
    got = chat.speaker_views(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string"), part_turns=4).collect()
    assert sorted((r["conv_id"], r["speaker"], r["part"], r["n_turns"]) for r in got) == [
        *[("c", s, p, n) for s in "ab" for p, n in ((0, 4), (1, 4), (2, 1))], ("d", "a", 1, 1)]
    for r in got:
        assert r["text"].count("be kind") == (r["conv_id"] == "c") and r["text"].startswith("<|system|>") == (r["conv_id"] == "c")
        own = [r["text"][m["start"]:m["end"]] for m in r["mask"]]
        turns = [t for c, i, role, t in rows if c == r["conv_id"] and i // 4 == r["part"] and role == r["speaker"]]
        assert own == [t + "<|end|>\n" for t in turns]
