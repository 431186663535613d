"""Token alignment against a plain merge of each text, with counts over the whole corpus."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from dropwise.llm import token_alignment
from dropwise.llm.token_store import read_tokenizer

draw = random.Random(5)
WORDS = ["token", "alignment", "naïve", "x1", "12345", "über", "don't", "日本語", "<|endoftext|>", "<s>", "é", "🙂", "\n\n", "  ", "end."]
#: Made-up texts: null, empty and white-space ones, symbols that a tokenizer rewrites, copies, repeated ids and a long text.
TEXTS = [None, "", " ", "\n", "▁ lower block", "a\x00b", "<|endoftext|>", "<unk><s></s>", "one", "one", " ".join(draw.choices(WORDS, k=9000)),
         *(" ".join(draw.choices(WORDS, k=draw.randint(1, 60))) for _ in range(60))]
ROWS = [(i if i % 7 else 3, text) for i, text in enumerate(TEXTS)] + [(None, "no id")]


def expected(texts):
    first, second = token_alignment.ByteLevel(read_tokenizer()), token_alignment.Pieces(token_alignment.read_pieces())
    found, documents = [], Counter()
    for text in texts:
        a, b = (ids[0].tolist() for ids in (first([text or ""]), second([text or ""])))
        spans = []
        for ids, names in ((a, first.bytes), (b, second.bytes)):
            at, own = 0, []
            for i in ids:
                own.append((at, at + len(names[i])))
                at += len(names[i])
            spans.append(own)
        whole = b" " + (text or "").encode()
        if not text or any(b"".join(names[i] for i in ids) != whole for ids, names in ((a, first.bytes), (b, second.bytes))):
            found.append(([], [], [], ""))
            continue
        links, j = [], 0
        for i, (start, end) in enumerate(spans[0]):
            while spans[1][j][1] <= start:
                j += 1
            k = j
            while k < len(b) and spans[1][k][0] < end:
                links.append((a[i], b[k]))
                k += 1
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups, ends = [], [[e for _, e in own] for own in spans]
        left = [0, 0]
        for cut in cuts:
            parts = []
            for side, ids in enumerate((a, b)):
                stop = ends[side].index(cut, left[side]) + 1
                parts.append(",".join(map(str, ids[left[side]:stop])))
                left[side] = stop
            groups.append("|".join(parts))
        found.append((a, b, links, ";".join(groups)))
        documents.update(set(links))
    most = defaultdict(int)
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    return [(len(a), len(b), groups.count(";") + 1 if groups else 0, len(links), sum(documents[p] == most[p[0]] for p in links),
             sum(documents[p] for p in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "") for a, b, links, groups in found]


@pytest.mark.parametrize("frequent", [0, 50, 400_000])
def test_statistics_equal_a_plain_merge(spark, frequent):
    rows = spark.createDataFrame([(i, t, 1) for i, t in ROWS], "doc_id long, text string, n_a int").repartition(3)
    found = token_alignment.alignment_statistics(rows, read_tokenizer(), token_alignment.read_pieces(), frequent)
    values = [(i, *row) for (i, _), row in zip(ROWS, expected([t for _, t in ROWS]))]
    assert Counter(map(tuple, found.collect())) == Counter(values)


def test_no_documents(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.alignment_statistics(rows, read_tokenizer(), token_alignment.read_pieces()).count() == 0
