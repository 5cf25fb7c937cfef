"""Corpus operators against brute force, exact round trips and held-out labels, on small rows that hold odd cases.

All texts, credentials and labels here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import (line_dedup, merkle, mixing, near_dedup, packing, quality_classifier, quality_rules, secrets, sharding,
                         token_ids, token_store)
from tessera.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, component_id int, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[tuple[int | None, str | None, str | None]]:
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 9))) for _ in range(800)]
    base = [draw.choice(words) for _ in range(120)]
    rows = [(i, " ".join(draw.choices(words, k=draw.randint(1, 200))), f"s{i % 3}") for i in range(40)]
    for i in range(40, 80):  # near copies with ever more edits
        copy = list(base)
        for _ in range(draw.randint(0, 9)):
            copy[draw.randrange(120)] = draw.choice(words)
        rows.append((i, " ".join(copy), "s0"))
    rows += [(80, None, None), (81, "", "s1"), (82, " \n\t ", "s1"), (83, "one", "s2"), (84, "One", "s2"), (85, rows[3][1], "s1")]
    rows += [(86, "é ß\n" * 3000, "s1"), (None, "text without an id", "s1"), rows[5], rows[5]]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, s, "x", 1, "y") for i, t, s in _texts()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for i, t, _ in _texts():
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    root = {i: i for i in sets if i is not None}
    for a in sorted(root):
        for b in sorted(root):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]):
                old, new = sorted((root[a], root[b]), reverse=True)
                root = {k: new if v == old else v for k, v in root.items()}
    found = near_dedup.near_duplicates(docs, 3, 85).collect()
    assert len(found) == len(_texts())
    for r in found:
        assert r["n_shingles"] == len(sets[r["doc_id"]])
        if r["doc_id"] is not None:
            assert (r["component_id"], r["kept"]) == (root[r["doc_id"]], root[r["doc_id"]] == r["doc_id"])


def test_components_follow_long_paths(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (7, 7), (None, 3)], "a long, b long")
    found = dict(connected_components(edges).collect())
    assert found == {**{i: 0 for i in range(31)}, 40: 40, 50: 40}


def test_secrets_equal_patterns(spark):
    draw = random.Random(1)
    parts = ["password", "Token", "API_KEY", "secret", "=", ":", " ", '"', "'", "AKIA", "ABCDEF0123456789", "deadbeef01234567", "é", "\n", ".", "tok", "x"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(3000)] + [None, "", "ab12" * 40_000]
    rules = {"assign": r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?(?P<s>[A-Za-z0-9+/_.=-]+)""",
             "access": r"(?P<s>AKIA[A-Z0-9]+)", "hex": r"(?P<s>[0-9a-f]+)"}
    least = {"assign": 6, "access": 20, "hex": 24}
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in found:
        want = {(m.start(), k, m.end()) for k, p in rules.items() for m in re.finditer(p, texts[r["doc_id"]] or "") if len(m["s"]) >= least[k]}
        assert {tuple(s) for s in r["secrets"]} == want


def test_fingerprints_tell_equal_and_edited_texts(spark):
    text = "\n".join(f"Paragraph {i} has its own words. And a second sentence {i * i}." for i in range(40))
    rows = [(0, text, text), (1, text, text.replace("Paragraph 39", "Something else")), (2, None, ""), (3, text, "other"), (4, "a\nb", "a\n\nb")]
    out = spark.createDataFrame(rows, "i int, a string, b string").select("i", merkle.fingerprint(F.col("a")).alias("a"), merkle.fingerprint(F.col("b")).alias("b"))
    out = {r["i"]: r for r in out.select("i", "a", "b", merkle.likeness(F.col("a"), F.col("b")).alias("near"), merkle.changed_sections(F.col("a"), F.col("b")).alias("at")).collect()}
    assert out[0]["a"] == out[0]["b"] and out[0]["near"] == 1 and out[0]["at"] == []
    assert 0.9 < out[1]["near"] < 1 and out[1]["at"][-1] == len(out[1]["a"].split("/")) - 2 and 0 not in out[1]["at"]
    assert out[2]["a"] == out[2]["b"] and out[3]["near"] == 0 and out[4]["a"] != out[4]["b"]


def test_next_document_goes_round(spark):
    rows = spark.createDataFrame([(5, "abcdefgh"), (9, "XY"), (2, "12345678"), (None, "z")], "doc_id long, text string")
    assert {r["doc_id"]: r["head"] for r in merkle.with_next_document(rows).collect()} == {2: "ab", 5: "XY", 9: ""}


def test_shards_are_even_and_keep_copies_together(docs):
    found = sharding.shard_documents(docs.union(docs.withColumn("doc_id", F.col("doc_id") + 1000)), 4).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 2 * len(_texts()) and sizes.max() - sizes.min() <= 2 * found["size"].max()
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_shards_split_only_groups_that_do_not_fit(spark):
    texts = ["a" * 99] * 2000 + [f"{i % 400:099}" for i in range(2000)] + [f"only {i:094}" for i in range(2000)]
    found = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).toPandas()
    spread = found.groupby("text_crc32")["shard"].nunique().sort_values()
    assert spread.iloc[-1] == 3 and spread.iloc[-2] == 1
    assert set(found.groupby("shard")["size"].sum()) <= {74900, 75000, 75100}


def test_shards_where_every_document_is_linked(spark):
    texts = [f"{i % 700:0{20 + i % 700 % 90}}" for i in range(2100)]
    found = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).toPandas()
    sizes, spread = found.groupby("shard")["size"].sum(), found.groupby("text_crc32")["shard"].nunique()
    assert len(found) == 2100 and sizes.max() - sizes.min() <= 2 * found["size"].max()
    assert (spread > 1).sum() < 8


def test_mix_meets_targets(docs):
    found = mixing.mix_sources(docs, (3, 1, 2), 1.5, 2.0)
    rows = found.toPandas()
    assert len(rows) == len(_texts()) and (rows["taken"] <= 2 * rows["size"]).all()
    by = rows.groupby("source", dropna=False)
    assert by["target"].first().sum() == pytest.approx(1.5 * rows["size"].sum())
    assert (abs(by["taken"].sum() - by["target"].first()) <= 60).all()
    assert sorted(found.select("doc_id", "taken").na.fill(-1).collect()) == sorted(mixing.mix_sources(docs).select("doc_id", "taken").na.fill(-1).collect())


def test_token_ids_equal_whole_text_encoding(tokenizer):
    encoder = token_ids.WordEncoder(tokenizer)
    texts = ["", None, "It's DON'T we'll. x's", "ÀÉ É́ é. ﬁ ΟΔΟΣ. ΣΑΣ", "12,5% 3.4. a b", "日本語。x ...!?", "<|endoftext|>! end"] + [t for _, t, _ in _texts()]
    ids, at = encoder.encode(pa.array(texts), 2)
    for i, t in enumerate(texts):
        assert ids[at[i]:at[i + 1]].tolist() == encoder.full.encode(t or "", add_special_tokens=False).ids + [2]


def test_codes_give_any_id():
    ids = np.random.default_rng(3).integers(0, 2**31, 5000) >> np.random.default_rng(4).integers(0, 31, 5000)
    levels = token_store.pack_ids(ids)
    assert (token_store.ids_at(levels, np.arange(5000)) == ids).all()
    assert (token_store.ids_at(levels, np.array([4999, 0, 513])) == ids[[4999, 0, 513]]).all()


def test_token_store_round_trip(spark, docs, tokenizer, tmp_out):
    path = f"{tmp_out}/tokens"
    token_store.write_tokens(docs, path, tokenizer)
    found = token_store.with_start(spark, path, token_store.read_tokens(spark, path)).orderBy("start").collect()
    full = token_ids.WordEncoder(tokenizer).full
    texts, start = {i: t for i, t, _ in _texts()}, 0
    assert len(found) == len(_texts())
    for r in found:
        assert r["start"] == start and np.frombuffer(r["ids"], np.uint32).tolist() == full.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [2]
        start += r["n_tokens"]


def test_packing_places_each_id_once(docs, tokenizer):
    rows = packing.pack_documents(docs, tokenizer, window=512).toPandas()
    for _, part in rows.groupby("sequence_id"):
        part = part.sort_values("offset")
        assert part["length"].sum() <= 512 and (part["offset"] == part["length"].cumsum() - part["length"]).all()
    once = rows[rows["doc_id"] == 86].sort_values("start")
    assert (once["start"] == once["length"].cumsum() - once["length"]).all() and once["length"].sum() == once["doc_tokens"].iloc[0]


def test_lines_that_repeat_go(spark):
    line = "the quick brown fox jumps over the lazy dog near the river bank every single morning"
    rows = [(1, f"first\n{line}\nend"), (2, f"{line.replace('morning', 'evening')}\nonly here: a sentence that no other document has at all"),
            (3, line), (4, None), (5, ""), (6, "short\nshort"), (None, line)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, lines string")
    repeated = line_dedup.repeated_lines(docs)
    assert {r["doc_id"]: r["lines"] for r in repeated.collect()} == {2: [0], 3: [0], 6: [1]}
    left = {r["doc_id"]: r["text"] for r in line_dedup.remove_lines(docs, repeated).collect()}
    assert left == {1: rows[0][1], 2: rows[1][1].split("\n")[1], 4: None, 5: "", 6: "short", None: line}


def test_quality_model_on_held_out_rows(spark, small):
    docs, labels = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality_classifier.fit_quality(docs, labels.where(~held).select("doc_id", F.col("quality").alias("label")))
    scored = quality_classifier.score_quality(docs, model).join(labels.where(held), "doc_id").toPandas()
    assert ((scored["score"] >= 0.5) == (scored["quality"] == 1)).mean() > 0.85


def test_rules_reject_bad_hosts_only(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good, "fine") for i in range(50)] + [(100 + i, "too short" if i < 190 else good, "junk") for i in range(200)] + [(400, "x", "single"), (401, good, "single"), (402, good, None), (403, None, None), (404, "a b c " * 30, "fine")]
    found = {r["doc_id"]: r for r in quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(found[i]["kept"] for i in range(50)) and not any(found[100 + i]["kept"] for i in range(200))
    assert found[401]["kept"] and found[402]["kept"] and not found[403]["kept"] and found[404]["n_repeat_words"] == 90


def test_empty_tables(empty, tokenizer, tmp_out):
    results = [near_dedup.near_duplicates(empty), secrets.find_secrets(empty), merkle.with_next_document(empty), sharding.shard_documents(empty), mixing.mix_sources(empty),
               packing.pack_documents(empty, tokenizer), line_dedup.repeated_lines(empty), quality_rules.judge_documents(empty)]
    assert [r.count() for r in results] == [0] * len(results)
    token_store.write_tokens(empty, f"{tmp_out}/none", tokenizer)
    assert token_store.read_tokens(empty.sparkSession, f"{tmp_out}/none").count() == 0


def test_short_lines_that_repeat_go(spark):
    texts = ["All rights reserved.\nMIT\n{\n\n}", "mit\n{\n\n}\nAll rights reserved", "版权\n--\nMIT.", "--\n版权\n            \n            "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["lines"] for r in line_dedup.repeated_lines(docs).collect()} == {1: [0, 4], 3: [1]}


def test_close_pairs_are_found_among_many_alike(spark):
    draw = random.Random(7)
    base, lines = "".join(draw.choices("abcdefghij ", k=300)), []
    for _ in range(150):  # two close copies each, which resemble all others too little to be linked
        at = draw.randrange(20, 270)
        one = base[:at] + "".join(draw.choices("klmnopqrst", k=28)) + base[at + 28:]
        lines += [one, "".join(draw.choices("uvwxyz", k=12)) + one[12:]]
    sets = [{x[k:k + 12] for k in range(len(x) - 11)} for x in lines]
    root = list(range(len(lines)))
    for i in range(len(lines)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r["doc_id"] for r in line_dedup.repeated_lines(docs).collect()} == {i for i, r in enumerate(root) if r != i}
    assert len(set(root)) == 150


def test_similar_lines_meet_in_mixed_buckets(spark):
    draw = random.Random(3)
    base = "".join(draw.choices("abcdefghij ", k=300))
    lines = []
    for _ in range(25):  # families that resemble each other too little to be linked, each with close copies
        at = draw.randrange(200)
        family = base[:at] + "".join(draw.choices("klmnopqrst", k=35)) + base[at + 35:]
        lines += [family[:k] + "#" + family[k + 1:] for k in draw.sample(range(300), 4)]
    draw.shuffle(lines)
    sets = [{x[k:k + 12] for k in range(len(x) - 11)} for x in lines]
    root = list(range(len(lines)))
    for i in range(len(lines)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r["doc_id"] for r in line_dedup.repeated_lines(docs).collect()} == {i for i, r in enumerate(root) if r != i}
    assert len(set(root)) > 5


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    import corpus_pipeline

    a, b, c = (" ".join(f"{k}{i}" for i in range(90)) for k in "abc")
    rows = [(1, a), (1, a), (1, b), (2, a + " more"), (None, a), (None, c), (None, c), (None, c + " more"), (3, b)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, source string")
    left = [(r["doc_id"], r["text"][0]) for r in corpus_pipeline.distinct_documents(spark, docs, "").collect()]
    assert sorted(left, key=str) == [(1, "a"), (1, "b"), (None, "c")]


def test_pipeline_keeps_columns_and_good_documents(spark, small):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == columns, name
    assert docs.where(F.size(F.split("text", r"\s+")) > 0).count() > 100


def test_lines_are_compared_by_characters(spark):
    """Runs count characters, so what is alike doesn't depend on how many bytes a script takes."""
    draw = random.Random(4)
    letters = [chr(0x4E00 + i) for i in range(3000)]
    line = draw.choices(letters, k=100)
    near, far = list(line), list(line)
    near[50] = "x"
    far[30], far[60] = "x", "y"
    texts = ["".join(line), "".join(near), "".join(far), "=" * 50, "=" * 50, "=" * 5]

    def runs(t):
        return {t[i:i + 12] for i in range(len(t) - 11)}

    alike = {i for i in (1, 2) if len(runs(texts[0]) & runs(texts[i])) >= 0.8 * len(runs(texts[0]) | runs(texts[i]))}
    found = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), percent=75)
    assert alike == set() and {r["doc_id"] for r in found.collect()} == {1}


def test_rows_without_an_id_link_others(spark):
    base = [f"w{i}" for i in range(100)]
    texts = [(1, base), (None, [*base, *[f"v{i}" for i in range(8)]]), (2, [*base[8:], *[f"v{i}" for i in range(8)]])]
    found = near_dedup.near_duplicates(spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string"), 3, 85)
    assert {(r["doc_id"], r["component_id"]) for r in found.collect()} == {(1, 1), (2, 1), (None, 1)}


def test_word_ids_equal_the_library(tokenizer):
    """Letters that the tokenizer takes apart, marks, blanks of all kinds and the names of special tokens."""
    from tokenizers import Tokenizer

    draw = random.Random(6)
    letters = [chr(c) for c in (*range(0x20, 0x600), *range(0x900, 0x980), *range(0x2000, 0x2040), *range(0xFB1D, 0xFB50)) if chr(c).isprintable()]
    texts = ["DAKİ. GELDİ... it's. 1,000.", "<|endoftext|>. x<|startoftext|>,", "", None]
    texts += ["".join(draw.choices(letters if i % 2 else list("abAB .,!?'s1İक़"), k=draw.randint(1, 30))) for i in range(3000)]
    ids, at = token_ids.WordEncoder(tokenizer).encode(pa.array(texts), 2)
    library = Tokenizer.from_file(tokenizer)
    for i, text in enumerate(texts):
        assert ids[at[i]:at[i + 1]].tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 2]


def test_quality_without_both_labels_is_constant(docs, empty, spark):
    """With nothing to compare, all texts get the share of good labels."""
    def score(texts, labels):
        model = quality_classifier.fit_quality(texts, spark.createDataFrame(labels, "doc_id long, label int"))
        return {round(r["score"], 6) for r in quality_classifier.score_quality(docs, model).collect()}

    assert score(docs, [(i, 1) for i in range(8)]) == {0.9}
    assert score(docs, []) == score(empty, [(1, 0), (2, 1)]) == score(docs, [(1, None)]) == {0.5}
