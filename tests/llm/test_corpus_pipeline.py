"""The stages of the corpus pipeline on made-up rows with shared, null and repeated ids and clashing columns."""

import hashlib
import random

import numpy as np
import pytest

import corpus_pipeline
from dropwise.llm import imatch, mixture, phrase_index
from dropwise.llm.words import mix

draw = random.Random(2)
WORDS = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(900)]
ITEM = " ".join(draw.choices(WORDS, k=30))
CLEAN = [" ".join(draw.choices(WORDS, k=60)) for _ in range(40)]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, domain string, copies long"


def rows(texts):
    return [(i, text, "en", "web" if n % 3 else None, 1, "news", 77) for n, (i, text) in enumerate(texts)]


def test_contaminated_rows_go_by_text(spark):
    texts = [(1, CLEAN[0]), (1, CLEAN[1] + " " + ITEM), (None, ITEM), (None, CLEAN[2]), (2, None), (2, ""), (3, CLEAN[3]), (3, CLEAN[3])]
    documents = spark.createDataFrame(rows(texts), COLUMNS).repartition(3)
    items = spark.createDataFrame([(7, ITEM), (None, "unseen words here"), (8, None)], "item_id long, text string")
    kept = phrase_index.without_contaminated(documents, items)
    assert kept.columns == documents.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted((i or 0, t or "") for i, t in texts if not (t and ITEM in t))
    found = phrase_index.contamination(phrase_index.build(documents), items)
    assert {r.items_sha256 for r in found.where("n_items = 1").collect()} == {hashlib.sha256(b"7").hexdigest()}


def test_mixture_keeps_columns_of_its_own_names(spark):
    documents = spark.createDataFrame(rows(enumerate(CLEAN)), COLUMNS)
    taken = mixture.mixed_rows(documents)
    assert taken.columns == documents.columns
    assert {(r.domain, r.copies) for r in taken.collect()} == {("news", 77)}


@pytest.mark.parametrize("texts", [[], [*enumerate(CLEAN), (1, CLEAN[5]), (None, CLEAN[6]), (3, CLEAN[3]), (90, CLEAN[7] + " tail"), (91, None), (92, ITEM)]])
def test_pipeline_on_odd_tables(spark, tmp_path, texts):
    spark.createDataFrame(rows(texts), COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(len(texts) // 2)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stored = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(stored) == bool(texts)
    assert 92 not in {r.doc_id for r in stored}
    assert sum(r.n_tokens for r in stored) == max((r.start + r.n_tokens for r in stored), default=0)


def test_every_term_of_the_lexicon_counts():
    lexicon = np.unique(mix(np.arange(1, 4001, dtype=np.uint64)))
    printer = imatch.Fingerprinter(lexicon)
    text = lexicon[::40]
    before = printer.of(text)
    unseen = sum(printer.of(np.delete(text, i)) == before for i in range(len(text)))
    assert unseen <= 3  # one change in 256 leaves the digits equal
    assert imatch.likeness(before, printer.of(text[1:])) > 0.95
