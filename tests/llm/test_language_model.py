from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from obsflow.llm import language_model
from obsflow.llm.language_model import score_documents

SCHEMA = "doc_id long, text string"


def _ids(held_out: bool):
    return (i for i in itertools.count() if (zlib.crc32(str(i).encode()) % 10 == 0) == held_out)


def test_probabilities_of_all_texts_sum_to_one(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PART_TOKENS", 400)
    rng = random.Random(4)
    taught = [" ".join(rng.choices(["a", "b"], [3, 1], k=rng.choice([0, 0, 1, 1, 2, 3]))) for _ in range(900)]
    # "new" stands for every word that the model was not taught.
    asked = [" ".join(t) for n in range(8) for t in itertools.product(["a", "b", "new"], repeat=n)]
    rows = list(zip(_ids(False), taught)) + list(zip(_ids(True), asked))
    got = score_documents(spark.createDataFrame(rows, SCHEMA).repartition(3)).where("held_out").collect()
    assert len(got) == len(asked)
    assert 0.99 < sum(10**r.score for r in got) < 1.0001


def test_result_does_not_depend_on_layout(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(["the", "of", *map(str, range(80))], k=rng.randint(0, 60)))) for i in range(300)]
    docs = spark.createDataFrame(rows + rows[:20], SCHEMA)
    monkeypatch.setattr(language_model, "PART_TOKENS", 3000)
    first, second = (sorted((r.doc_id, r.n_known, round(r.base_score, 6), round(r.score, 3)) for r in score_documents(docs.repartition(n)).collect()) for n in (1, 5))
    assert first == second


def test_repeated_sweep_gives_the_same_tables(tmp_path):
    folder, part = tmp_path.as_uri(), (pa.scalar(0),)
    rng = np.random.default_rng(1)
    texts = [" ".join(map(str, rng.integers(0, 30, 60))) for _ in range(40)]
    docs = pa.record_batch({"doc_id": list(range(40)), "text": texts, "train": [i % 9 > 0 for i in range(40)]})
    chunks = list(language_model._cut(folder)(iter([docs.slice(0, 25)]))) + list(language_model._cut(folder)(iter([docs.slice(25)])))
    marks = language_model._shared(part, pa.Table.from_batches(language_model._mark(folder, 1)(iter(chunks))))
    sent = [language_model._send(folder, 1)((c["chunk"][0],), marks.filter(pc.equal(marks["chunk"], c["chunk"][0]))) for c in chunks]
    opened = language_model._open(folder, 1)(part, pa.concat_tables(sent))
    state, seen = language_model._link(folder)(part, opened), []
    for sweep in range(1, language_model.JOB_SWEEPS + 1):
        parent = language_model._draw_parent(folder, sweep, 1.0)(part, state)
        seen.append((state, parent, language_model._sweep(folder, sweep, 31)(part, parent)))
        state = seen[-1][2]
    assert any(not after.equals(before) for before, _, after in seen)
    for sweep, (before, parent, after) in enumerate(seen, 1):
        assert language_model._draw_parent(folder, sweep, 1.0)(part, before).equals(parent)
        assert language_model._sweep(folder, sweep, 31)(part, parent).equals(after)
