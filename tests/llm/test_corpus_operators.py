"""Each operator against plain Python on small rows: nulls, empty texts, copies, ties, other columns."""

import hashlib
import random
import string
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyspark
import pytest

from dropwise.llm import (imatch, jaccard_join, licenses, mixture, phrase_index, quality, repeats, secret_scan, suffix_array, token_store, toxicity)
from pyspark.sql import functions as F

draw = random.Random(3)
WORDS = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(400)]
BASE = " ".join(draw.choices(WORDS, k=90))
#: (doc_id, text): a base text, a copy, a near copy, one with a shared passage, odd ones and repeated rows.
ROWS = [(1, BASE), (2, BASE), (3, BASE + " tail"), (4, " ".join(draw.choices(WORDS, k=80)) + " " + BASE[:260]), (5, None), (6, ""), (7, "One two"),
        (8, "one TWO"), (9, " \n "), (9, " \n "), (None, "one two"), (10, "é" * 300), (11, "a b " * 3000)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in ROWS], "doc_id long, text string, tokens string, n int").repartition(3)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.limit(0)


def test_jaccard_components(documents, empty):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(documents).collect()}
    assert {i: c for i, (_, c) in found.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, None: None, 10: 10, 11: 11}
    assert found[5][0] == found[9][0] == 0 and found[7][0] == 1 and found[11][0] == 2
    assert jaccard_join.near_duplicates(empty).count() == 0
    assert sorted(r.doc_id or 0 for r in jaccard_join.one_of_each(documents).collect()) == [0, 1, 4, 5, 6, 7, 9, 10, 11]


def test_different_texts_may_share_an_id(spark):
    one, two, three = (" ".join(draw.choices(WORDS, k=90)) for _ in range(3))
    rows = spark.createDataFrame([(1, one + " tail"), (5, one), (5, two), (5, three), (5, three), (6, two + " tail"), (5, "")], "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, jaccard_join.one_of_each(rows).collect())) == sorted([(1, one + " tail"), (5, two), (5, three), (5, "")])
    found = jaccard_join.near_duplicates(rows).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (5, 1), (5, 5), (5, 5), (5, 5), (5, 5), (6, 5)]


def test_secret_spans(spark):
    # keys made up for this test
    texts = ["my Password = 'abcdef123' ok", "token: abc", "AKIA" + "A1B2C3D4E5F6G7H8", "deadbeef" * 4, "see qX7vR2mK9pLw4ZtB8nYc3HdF here", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in secret_scan.scan(rows, secret_scan.train(rows)).collect()}
    assert [found[i].spans for i in range(6)] == ["assign:3:24", "", "access:0:20", "hex:0:32", "random:4:28", ""]
    assert found[0].base_sha256 == hashlib.sha256(b"assign:3:24").hexdigest() and found[4].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_secret_model_learns_every_word(spark):
    words = [f"{a}{b}{c}{d}" for a in "abcdxyz" for b in string.ascii_lowercase for c in string.ascii_lowercase for d in string.ascii_lowercase[:15]]
    rows = spark.createDataFrame([(i, " ".join(words[i::7])) for i in range(7)], "doc_id long, text string")
    expected = secret_scan.MarkovRatio([*secret_scan.random_samples(), *((w, 0) for w in words)]).ratio
    for parts in (1, 5):
        assert np.allclose(secret_scan.train(rows.repartition(parts)).ratio, expected)


def test_fingerprints_follow_edits(documents, empty):
    found = imatch.edit_resistance(documents, imatch.lexicon(documents)).collect()
    texts = [t or "" for _, t in sorted(ROWS, key=lambda r: -(r[0] or 0))]
    edited = sorted(hashlib.sha256(imatch.half_replaced(a, b).encode()).hexdigest() for a, b in zip(texts, texts[1:] + texts[:1]))
    assert sorted(r.edited_sha256 for r in found) == edited
    by_id = {r.doc_id: r.fingerprint for r in found}
    assert by_id[1] == by_id[2] != by_id[4] and by_id[5] == by_id[6]
    assert imatch.edit_resistance(empty, imatch.lexicon(empty)).count() == 0


def test_phrases_and_proximity(spark, documents):
    words = BASE.split()
    items = spark.createDataFrame([(1, " ".join(words[5:25])), (2, "TWO"), (3, None), (4, "nowhere at all")], "item_id long, text string")
    index = phrase_index.build(documents)
    found = {r.doc_id: r for r in phrase_index.contamination(index, items).where("doc_id is not null").collect()}
    assert (found[1].n_words, found[1].n_hit, found[1].n_items, found[1].contaminated) == (90, 20, 1, True)
    assert found[7].n_hit == 1 and found[7].items_sha256 == hashlib.sha256(b"2").hexdigest() and not found[5].contaminated
    near = spark.createDataFrame([(1, f"{words[9]} {words[5]}")], "item_id long, text string")
    assert {1, 2, 3} <= {r.doc_id for r in phrase_index.find(index, near, within=4).collect()}
    assert 1 not in {r.doc_id for r in phrase_index.find(index, near).collect()}


def test_mixture_hands_shortages_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000), (None, "z", 0)], "domain string, source string, tokens long")
    budgets = mixture.leaf_budgets(leaves, ["domain", "source"], [F.lit(1), F.lit(1)], F.lit(400), 1)
    assert {r.leaf: r.budget for r in budgets.collect()} == {'["a","x"]': 10, '["a","y"]': 190, '["b","z"]': 200, '[null,"z"]': 0}
    rows = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit("t" * 40).alias("text"), F.lit(1).alias("copies"))
    taken = mixture.select_mixture(rows, [F.lit(1)], F.lit(5000), ["source"])
    assert taken.agg(F.sum("copies")).first()[0] == 500 and taken.count() == 400


def test_classifiers_handle_odd_rows(documents, spark, empty):
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 0), (3, 0, 1), (4, None, 7), (99, 1, 1)], "doc_id long, quality int, toxic int")
    for module in (quality, toxicity):
        for tables in ((documents, labels), (documents, labels.limit(0))):
            found = module.score(documents, module.train(*tables)).collect()
            assert len(found) == len(ROWS) and all(0 <= r.score <= 1 for r in found)
        assert module.score(empty, module.train(empty, labels)).count() == 0


def test_network_learns_a_word_and_its_gradient():
    texts = pa.array([" ".join(draw.choices(WORDS, k=60) + ["vile"] * (i % 2) + draw.choices(WORDS, k=60)) for i in range(300)])
    network = toxicity.fit(texts, np.arange(300) % 2)
    scores = toxicity.score_texts(network, pa.array(["some vile thing", WORDS[0]]), toxicity.WordHasher(toxicity.NOT_ALPHANUMERIC))
    assert scores[0] > 0.5 > scores[1]


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = spark.createDataFrame([
        ("r/LICENSE", "Released under the MIT License."), ("r/a/b/x.txt", "text"), ("r/a/own.txt", "x\nLicensed under the Apache License, Version 2.0.\ny"),
        ("r/c/COPYING", "Licensed under CC BY 4.0."), ("r/c/d/y.txt", None), ("other/z.txt", ""), (None, "q")], "path string, text string")
    found = {r.path: (r.license, r.origin, r.licensed_by) for r in licenses.scan(files).collect()}
    assert found["r/a/b/x.txt"] == ("MIT", "inherited", "r") and found["r/c/d/y.txt"] == ("CC-BY-4.0", "inherited", "r/c")
    assert found["r/a/own.txt"] == ("Apache-2.0", "own", None) and found["other/z.txt"] == (None, "none", None) == found[None]


def test_licences_of_real_files(spark):
    shipped = Path(pyspark.__file__).parent / "licenses"  # licence files of other projects
    expected = {"jquery": "MIT", "bootstrap": "MIT", "modernizr": "MIT", "cloudpickle": "BSD-3-Clause", "py4j": "BSD-3-Clause", "CC0": "CC0-1.0", "json-formatter": "Apache-2.0"}
    mit = (shipped / "LICENSE-jquery.txt").read_text()
    rows = [(f"{name}/LICENSE", (shipped / f"LICENSE-{name}.txt").read_text()) for name in expected] + [("jquery/src/a.js", "x = 1")]
    # made-up projects that wrap the texts in their own way
    rows += [(f"{name}/COPYING", "Example tool, copyright (c) 2020 Example Authors\n\n" + " ".join(licenses.FULL_TEXTS[name].split()))
             for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0")]
    expected |= {"Apache-2.0": "Apache-2.0", "GPL-2.0": "GPL-2.0", "GPL-3.0": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "MPL-2.0": "MPL-2.0"}
    code = "\nint main() { return total(first, second); }\n" * 50
    heads = {"mit.c": (f"/*\n{mit}\n*/{code}", "MIT"), "mit.py": ("".join(f"# {line}\n" for line in mit.splitlines()) + code, "MIT"),
             "spdx.c": (f"// SPDX-License-Identifier: GPL-2.0-only\n// Copyright 2020 Example Authors{code}", "GPL-2.0"),
             "either.rs": (f"/* SPDX-License-Identifier: Apache-2.0 OR MIT */{code}", "Apache-2.0 OR MIT"),
             "short.cs": (f"// Copyright (c) Example Corporation. All rights reserved.\n// Licensed under the MIT License.{code}", "MIT"),
             "apache.java": ("/*\n" + (shipped / "LICENSE-json-formatter.txt").read_text() + f"*/{code}", "Apache-2.0"),
             "none.c": (f"// Copyright 2020 Example Authors. All rights reserved.{code}", None)}
    rows += [(f"heads/{name}", text) for name, (text, _) in heads.items()]
    found = {r.path: r.license for r in licenses.scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found.pop("jquery/src/a.js") == "MIT"
    assert found == {next(path for path, _ in rows if path.startswith(f"{name}/")): license for name, license in expected.items()} | {
        f"heads/{name}": license for name, (_, license) in heads.items()}


def test_encoder_equals_the_tokenizer_on_any_white_space():
    encoder = token_store.Encoder(token_store.read_tokenizer())
    symbols = [" ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u3000", "a", "B", "é", "中", "1", ".", "'s", "Ġ", "😀", "\x00"]
    texts = ["".join(draw.choices(symbols, k=draw.randint(0, 12))) for _ in range(20_000)]
    assert encoder(texts) == encoder.whole(texts)
    assert encoder(texts[::-1]) == encoder.whole(texts[::-1])


def test_token_store_round_trip(documents, empty):
    encoder = token_store.Encoder(token_store.read_tokenizer())
    texts = ["", " a", "a  b", "a\n b ", "it's 3 o'clock<|endoftext|> x", "  b"]
    assert encoder(texts) == encoder.whole(texts)
    found = sorted(token_store.store_documents(documents).collect(), key=lambda r: r.start)
    start = 0
    for (doc_id, text), row in zip(sorted(ROWS, key=lambda r: r[0] or 0), found):
        ids = np.frombuffer(encoder.whole([text or ""])[0], "<u2").astype("<u4").tolist() + [0]
        assert (row.start, row.n_tokens) == (start, len(ids)) and (doc_id in (7, 8) or row.ids_crc32 == zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
    assert token_store.store_documents(empty).count() == 0


@pytest.mark.parametrize("top", [0, 1, 9999, 1 << 40])
def test_elias_fano_selects(top):
    values = np.sort(np.random.default_rng(1).integers(0, top + 1, 500))
    coded = token_store.EliasFano(token_store.EliasFano.encode(values))
    places = np.random.default_rng(2).permutation(500)
    assert coded.select(places).tolist() == values[places].tolist() and coded.select(places[:0]).tolist() == []
    for wrong in (-1, 500):
        with pytest.raises(IndexError):
            coded.select(np.array([0, wrong]))


def without_repeats(texts):
    """What the operator returns for (doc_id, text), found by looking every string up."""
    seen, rows = {}, [(i, (t or "").encode()) for i, t in texts]
    for _, data in rows:
        for k in range(len(data) - 199):
            seen[data[k:k + 200]] = seen.get(data[k:k + 200], 0) + 1
    expected = []
    for doc_id, data in rows:
        gone = {j for k in range(len(data) - 199) if seen[data[k:k + 200]] > 1 for j in range(k, k + 200)}
        kept = bytes(b for j, b in enumerate(data) if j not in gone)
        expected.append((doc_id or 0, len(data), len(gone), sum(j - 1 not in gone for j in gone), hashlib.sha256(kept).hexdigest()))
    return sorted(expected)


@pytest.mark.parametrize("limit", [1, 1000])
def test_repeated_bytes(documents, monkeypatch, limit):
    monkeypatch.setattr(repeats, "SHARD_BLOCKS", limit)
    assert sorted((r[0] or 0, *r[1:]) for r in repeats.remove_repeats(documents).collect()) == without_repeats(ROWS)


def test_repeated_bytes_beside_many_copies(spark):
    other = " ".join(draw.choices(WORDS, k=90))
    texts = [BASE] * 80 + [BASE[:300] + other, other + BASE[250:], BASE[:199], "x" + BASE[100:300]] + [other[:260]] * 20
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, repeats.remove_repeats(rows).collect())) == without_repeats(enumerate(texts))


def test_copies_are_cut_up_once(spark):
    rows = spark.createDataFrame([(BASE,)] * 50, "text string").withColumns({"text_key": F.lit(1).cast("long"), "text_check": F.lit(2)})
    found = repeats.blocks(rows.select("text_key", "text_check", "text"))
    assert found.select("place").distinct().count() * 50 == found.count()
    listed = repeats.block_texts(rows, found)
    assert listed.count() == found.select("anchor", "block").distinct().count()


def test_suffix_order():
    for size in range(1, 60):
        text = np.array(draw.choices([1, 2, 3], k=size) * 2)
        assert suffix_array.suffix_array(text, 999).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
