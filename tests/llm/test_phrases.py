from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from obsflow.llm import phrases
from obsflow.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, f long"
PIECES = ["the", "The", "of", "new", "york", "times", "square", "a", "b", "É", "x\xa0y", " ", "  ", "\t", ". ", "\n", ",", "\x0b", "!?"]


def plain(rows, least, top):
    """The expected rows, by counting every phrase."""
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = [p for p in f if len(p) > 1 and f[p] >= least]
        absorbed = {p[i : i + n] for p in frequent for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * f[p] >= 80 * f[p[i : i + n]]}
        rows = []
        for p in frequent:
            score, _, left, right = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in absorbed:
                rows.append((-score, -f[p], " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("sampled, top", [(8, 2000), (1000, 15)])
def test_collocations_equal_those_of_plain_counting(spark, monkeypatch, sampled, top):
    monkeypatch.setattr(phrases, "SAMPLED", sampled)
    monkeypatch.setattr(phrases, "SLICE_BYTES", 3000)
    rng = random.Random(sampled)
    rows = [(i, " ".join(rng.choices(PIECES, k=rng.randint(0, 60))), rng.choice(["en", "de", None]), 1) for i in range(600)]
    rows += [(None, None, "en", 1), (7, "", None, 1), (8, "times square " * 3000, "en", 1)] + [(9, "New York Times", "fr", 1)] * 40
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), top=top).collect()
    want = plain(rows, 30, top)
    assert sorted(map(tuple, got)) == want and len(want) > 15


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations(spark.createDataFrame([(1, None, None, 1)], SCHEMA)).collect() == []


def test_two_passes_count_all_phrases_that_the_sample_lacks(spark, monkeypatch):
    passes, count = [], phrases._count
    monkeypatch.setattr(phrases, "SAMPLED", 1 << 40)
    monkeypatch.setattr(phrases, "_count", lambda *given: passes.append(given) or count(*given))
    rows = [(i, "one two three four, two three", "en", 1) for i in range(40)]
    got = collocations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == plain(rows, 30, 2000)
    assert len(passes) == 3  # one over the sample, which is empty, and two over all texts
