from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, piece_id string"
LABELS = "doc_id long, quality int, toxic int"


def _run(spark, folder, documents, labels):
    for name, rows, columns in (("documents", documents, DOCUMENTS), ("labels", labels, LABELS)):
        spark.createDataFrame(rows, columns).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_stages_keep_what_they_should(spark, tmp_path):
    # The insult and the credential are made up for the test.
    rng = random.Random(6)
    plain = {i: [f"w{rng.randrange(900)}" for _ in range(rng.randint(100, 250))] for i in range(300)}
    toxic = {i for i in plain if i % 6 == 0}
    for i in toxic:
        plain[i][rng.randrange(90)] = "dunce"
    plain[1][7] = "AKIA" + "Z" * 16
    near = {1000 + i: [*plain[i][:50], "changed", *plain[i][51:]] for i in range(1, 40, 2)}
    texts = {i: " ".join(own) for i, own in (plain | near).items()}
    rows = [*texts.items(), *((i, texts[i]) for i in (1, 1, 5)), (2000, texts[7]), (2001, None), (2002, ""), (2003, " \n"), (None, "a text without an id")]
    documents = [(i, t, "en", "web", len(t or ""), "x") for i, t in rows]
    packed = _run(spark, tmp_path, documents, [(i, 1, int(i in toxic)) for i in plain])

    # Blank texts have no words to mix; each other text is taken once or twice.
    assert {r.doc_id for r in packed} == {None} | (set(plain) - toxic)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found, sequences = defaultdict(list), defaultdict(int)
    for r in packed:
        ids = np.frombuffer(r.ids, "<u2").tolist()
        assert len(ids) == r.length
        found[r.doc_id].append(ids)
        sequences[r.sequence_id] += r.length
    whole = lambda text: tokenizer.encode(text, add_special_tokens=False).ids + [2]
    assert all(whole(texts[i]) in found[i] for i in found if i not in (None, 1))
    assert whole(texts[1].replace("AKIA" + "Z" * 16, "[access]")) in found[1]
    assert max(sequences.values()) <= 4096


def test_empty_tables(spark, tmp_path):
    assert _run(spark, tmp_path, [], []) == []
