from __future__ import annotations

import random
import re
import tracemalloc

import pyarrow as pa

from obsflow.llm import similarity_join
from obsflow.llm.similarity_join import one_per_group, similar_groups

SCHEMA = "doc_id long, text string, component long"


def _set(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} or ({tuple(found)} if found else set())


def brute_force(rows):
    """Components by comparing every pair."""
    sets = [_set(r[1]) for r in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root[top(i)] = top(j)
    groups = {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            groups.setdefault(top(i), []).append(r[0])
    return sorted(((r[0], len(s), r[0] if not s else min(groups.get(top(i), [None]))) for i, (r, s) in enumerate(zip(rows, sets))), key=str)


def made_up_rows(seed, n):
    """Random texts with chains of edited copies near the threshold, a shared passage and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["Alpha", "beta", "gamma", "é", "x1"]) + str(rng.randint(0, 400))
    passage = " ".join(word() for _ in range(30))
    texts = []
    for _ in range(n):
        words = [word() for _ in range(rng.choice([4, 5, 6, 8, 9, 12, 20, 40, 90, 400]))]
        for _ in range(rng.choice([1, 1, 4, 12])):
            texts.append(" ".join(words) + (" " + passage if rng.random() < 0.2 else ""))
            for _ in range(max(1, len(words) // 60)):
                words[rng.randrange(len(words))] = word()
            if rng.random() < 0.5:
                words.append(word())
    texts += ["", None, " \n", "one", "ONE", "one two", "\x85 a\x0bb"]
    rows = [(i * 3 - 20, t, 7) for i, t in enumerate(texts)]
    return rows + rows[:5] + [(None, texts[0], 1), (None, None, 1), (None, "only here without an id", 1), (1000, texts[1], 2), (1000, texts[9], 2)]


def test_components_do_not_depend_on_the_number_of_buckets(spark, monkeypatch):
    rows = made_up_rows(3, 60)
    monkeypatch.setattr(similarity_join, "BUCKET_BYTES", 5000)
    got = similar_groups(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted((tuple(r) for r in got), key=str) == brute_force(rows)


def test_components_equal_brute_force(spark):
    rows = made_up_rows(1, 120)
    got = similar_groups(spark.createDataFrame(rows, SCHEMA).repartition(5), 5, 80).collect()
    # Two rows that share an id but not their text belong to their own text's group.
    assert sorted((tuple(r) for r in got), key=str) == brute_force(rows)


def test_one_document_of_each_group_stays(spark):
    rows = made_up_rows(2, 30)
    rows = [r for r in rows if r[0] is not None and r[0] != 1000]
    kept = one_per_group(spark.createDataFrame(rows, SCHEMA), 5, 80)
    assert kept.columns == ["doc_id", "text", "component"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r[2] for r in brute_force(rows)})


def test_texts_under_one_id_are_judged_apart(spark):
    text = lambda name, n=60: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, text("a")), (2, text("a") + " b"), (2, text("c")), (2, text("c").upper()), (3, text("c") + " d"), (3, " "), (3, ""), (3, ""), (4, text("e")), (4, text("e")), (None, text("a")), (None, text("a"))]
    kept = one_per_group(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).repartition(3))
    got = sorted(((r.doc_id, (r.text or "").lower()) for r in kept.collect()), key=str)
    assert got == sorted([(1, text("a")), (2, text("c")), (3, " "), (3, ""), (4, text("e")), (None, text("a")), (None, text("a"))], key=str)


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_memory_does_not_grow_with_the_batch():
    draw = random.Random(3)
    texts = [" ".join(f"{draw.getrandbits(24):x}" for _ in range(2000)) for _ in range(600)]  # random made-up words
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(600), pa.int64()), "text": texts})
    tracemalloc.start()
    try:
        rows = sum(len(r["doc_id"].drop_null()) for r in similarity_join._hash_documents(5, 80, 4)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 600
    assert peak < 60 << 20
