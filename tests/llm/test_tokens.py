from __future__ import annotations

import functools
import os
import random
import zlib
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from obsflow.llm.packing import cutting_stock, pack_documents
from obsflow.llm.textbytes import row_slices
from obsflow.llm.token_files import SequenceReader, SequenceWriter, token_file_documents, write_token_files
from obsflow.llm.tokens import ColumnTokenizer

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = ["a", "don't", "É", "é", " ", "  ", "\n", "\xa0", " ", "　", "\x1c", "\x85", "!?", "́", "Σ", "12", "\t", "ſ", "𝒳", "\x00", "the", "Word"]
ODD = [(5, "plain words here", 1), (None, "no id", 1), (7, None, 1), (3, "", 2), (5, "plain words here", 1), (-4, "x y " * 9000, 3), (9, "#2#", 0)]
SCHEMA = "doc_id long, text string, size int"


tokenizer = functools.lru_cache(Tokenizer.from_file)


def _whole(path, text):
    return tokenizer(path).encode(text or "", add_special_tokens=False).ids + [2]


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_column_ids_equal_those_of_whole_texts(path):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 12))) for _ in range(5000)] + [None, ""]
    encoder, whole = ColumnTokenizer(path), Tokenizer.from_file(path)
    for part in (texts[:2000], texts[2000:]):
        ids, borders = encoder.encode(pa.array(part))
        want = [x.ids for x in whole.encode_batch([t or "" for t in part], add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(borders, borders[1:])] == want


def test_cutting_stock_places_every_item_and_wastes_little():
    rng = np.random.default_rng(1)
    sizes = np.arange(3, 257, 5)
    demand = rng.integers(0, 20_000 // sizes) + 1  # short items fill what long ones leave
    patterns, times = cutting_stock(sizes, demand, 256)
    assert (patterns @ times == demand).all()
    assert (sizes @ patterns <= 256).all()
    assert times.sum() <= np.ceil(sizes @ demand / 256) * 1.02


def test_packed_sequences_hold_every_id_once(spark):
    rng = random.Random(2)
    rows = ODD + [(100 + i, "word " * int(rng.paretovariate(0.8) * 40 % 6000), 1) for i in range(300)]
    got = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), WORDS, 4096).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.length, r.ids_crc32) == (len(ids), _crc(ids))
        docs[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, _ in rows:
        whole = [i for start, ids in sorted(docs[doc_id]) for i in ids]
        want = _whole(WORDS, text)
        assert whole == want if doc_id != 5 else len(whole) == 2 * len(want)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) * 4096 < sum(r.length for r in got) * 1.05 + 4096


def test_token_files_round_trip(spark):
    rows = ODD + [(100 + i, f"text {i} " * (i % 50), 1) for i in range(200)]
    files = write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(3), BYTES, length=64)
    got = [tuple(r) for r in token_file_documents(files).orderBy("start").collect()]
    want, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = _whole(BYTES, text)
        want.append((doc_id, start, len(ids), _crc(ids)))
        start += len(ids)
    assert got == want
    first = files.orderBy("part").first()
    ids, mask = SequenceReader(f"{first.path}.arrow").sequence(1)
    stream = [i for d in sorted(rows, key=lambda r: (r[0] is not None, r[0]))[:3] for i in _whole(BYTES, d[1])]
    assert ids.tolist() == stream[64:128] and mask.true_count == 64


def test_any_sequence_of_a_long_file_is_found(tmp_path):
    ids = np.arange(4 * 2000 + 3)
    with pa.OSFile(str(tmp_path / "ids.arrow"), "wb") as sink:
        out = SequenceWriter(sink, 4, pa.uint32())
        for at in range(0, len(ids), 2500):
            out.add(ids[at : at + 2500])
        out.close()
    reader = SequenceReader(str(tmp_path / "ids.arrow"))
    assert [reader.sequence(k)[0].tolist() for k in range(2000)] == ids[:8000].reshape(-1, 4).tolist()
    last, mask = reader.sequence(2000)
    assert last.tolist() == [8000, 8001, 8002, 0] and mask.to_pylist() == [True, True, True, False]


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert pack_documents(none, WORDS).collect() == []
    assert token_file_documents(write_token_files(none, BYTES)).collect() == []


def test_unused_memory_is_returned_after_a_batch(monkeypatch):
    returned = []
    monkeypatch.setattr(pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: returned.append(True)))
    assert list(row_slices(pa.array(["ab", None, "c"]), 2)) == [slice(0, 2), slice(2, 3)]
    assert returned == [True]
