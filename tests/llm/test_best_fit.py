from __future__ import annotations

import functools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from obsflow.llm.best_fit import dominating, pack_best_fit, plan

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fewest(sizes, length):
    """The least number of sequences, by trying every set that can share one with the longest piece."""

    @functools.cache
    def solve(rest):
        if not rest:
            return 0

        def fill(start, room, left):
            yield 1 + solve(left)
            for i in range(start, len(left)):
                if left[i] <= room:
                    yield from fill(i, room - left[i], left[:i] + left[i + 1 :])

        return min(fill(0, length - rest[0], rest[1:]))

    return solve(tuple(sorted(sizes, reverse=True)))


def contents(histogram, runs):
    """(offset, size) of the pieces in each sequence."""
    by_size, out = defaultdict(list), defaultdict(list)
    for run in sorted(runs):
        by_size[run.size].append(run)
    for size, count in histogram.items():
        for rank in range(count):
            run = [r for r in by_size[size] if r.rank <= rank][-1]
            turn, place = divmod(rank - run.rank, run.each)
            out[run.sequence + turn].append((run.offset + place * size, size))
    return out


def test_reduction_keeps_a_best_packing_and_small_plans_are_best():
    rng = random.Random(3)
    for turn in range(400):
        length = rng.choice([8, 12, 20])
        sizes = [rng.randint(1 if turn % 2 else length // 4, length) for _ in range(rng.randint(1, 8))]
        best = fewest(sizes, length)
        counts = np.bincount(sizes, minlength=length + 1)
        for size in set(sizes):
            others = dominating(counts, size)
            if others is not None:
                assert 1 + fewest((Counter(sizes) - Counter([size, *others])).elements(), length) == best
        runs, used = plan(Counter(sizes), length)
        sequences = contents(Counter(sizes), runs)
        assert len(sequences) == used == best
        for pieces in sequences.values():
            ends = np.cumsum([size for _, size in sorted(pieces)])
            assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= length


def test_large_plan_fills_nearly_every_sequence():
    sizes = np.minimum((np.random.default_rng(0).pareto(1.1, 100_000) * 150 + 3).astype(int), 1024)
    _, used = plan(Counter(sizes.tolist()), 1024)
    assert used <= np.ceil(sizes.sum() / 1024) * 1.001


def test_packed_documents_hold_every_id_once(spark):
    rng = random.Random(2)
    rows = [(5, "plain words here", 1), (None, "no id", 1), (7, None, 1), (3, "", 2), (5, "plain words here", 1), (-4, "x y " * 9000, 3)]
    rows += [(100 + i, "word " * int(rng.paretovariate(0.8) * 10 % 900), 1) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)
    got = pack_best_fit(docs, BYTES, 256).collect()
    own, sequences, tokenizer = defaultdict(list), defaultdict(list), Tokenizer.from_file(BYTES)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4")
        assert (r.length, r.ids_crc32) == (len(ids), zlib.crc32(r.ids))
        own[r.doc_id].append((r.start, r.piece, ids.tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, _ in rows:
        pieces = sorted(own[doc_id])
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        if doc_id == 5:
            assert [p[2] for p in pieces] == [want, want]
        else:
            assert [i for p in pieces for i in p[2]] == want
            assert [p[1] for p in pieces] == list(range(len(pieces))) and all(len(p[2]) == 256 for p in pieces[1:])
    for pieces in sequences.values():
        ends = np.cumsum([size for _, size in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= np.ceil(sum(r.length for r in got) / 256) + 1
    assert pack_best_fit(docs.limit(0), BYTES).collect() == []
