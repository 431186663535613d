"""Ranked search against a plain version of its formula."""

import math
import random
import re
from collections import Counter

import pytest

from dropwise.llm import ranked_search

draw = random.Random(11)
WORDS = ["".join(draw.choices("abcdé", k=3)) for _ in range(60)]
#: Documents with copies, word order changed, nulls, no words, a repeated row, a missing id and a long text.
TEXTS = [" ".join(draw.choices(WORDS, k=draw.randint(1, 40))) for _ in range(80)]
DOCUMENTS = [*enumerate(TEXTS), *((100 + i, TEXTS[3]) for i in range(40)), (200, " ".join(reversed(TEXTS[5].split()))), (201, TEXTS[5].upper().replace("É", "é")),
             (202, None), (203, ""), (204, "-- !"), (205, TEXTS[9]), (205, TEXTS[9]), (None, TEXTS[9]), (206, " ".join(WORDS * 500))]
ITEMS = [(1, TEXTS[3][:30]), (2, TEXTS[5] + " " + TEXTS[5]), (3, None), (4, "nowhere"), (5, "--"), (6, " ".join(WORDS)), (7, TEXTS[9]), (7, TEXTS[9]), (None, TEXTS[8])]


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def expected(documents, items, k):
    bags = [(i, Counter(terms(t))) for i, t in documents]
    n, length = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    found = []
    for item, text in set(items):
        scores = []
        for i, bag in bags:
            m = 10 + 90 * sum(bag.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in set(terms(text)) if t in bag)
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return Counter(found)


@pytest.mark.parametrize(("k", "block"), [(10, 1 << 20), (3, 200)])
def test_search_equals_the_formula(spark, k, block):
    documents = spark.createDataFrame([(i, t, 0) for i, t in DOCUMENTS], "doc_id long, text string, score int").repartition(4)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = ranked_search.search(documents, items, k, block)
    assert Counter(map(tuple, found.collect())) == expected(DOCUMENTS, ITEMS, k)


def test_empty_tables(spark):
    documents, items = spark.createDataFrame(DOCUMENTS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert ranked_search.search(documents.limit(0), items).count() == 0
    assert ranked_search.search(documents, items.limit(0)).count() == 0
