import zlib
from collections import Counter

import numpy as np
import pytest

from jobtrail.llm import sharding


@pytest.mark.parametrize("n", [1, 2, 3, 5, 64, 65, 1000, 4097])
def test_permutation_is_one_to_one_and_can_be_undone(n):
    places = sharding.permute(np.arange(n), n, seed=7)
    assert sorted(places) == list(range(n))
    assert (sharding.unpermute(places, n, seed=7) == np.arange(n)).all()


def test_seed_decides_the_order():
    a, b = (sharding.permute(np.arange(500), 500, seed=s) for s in (1, 2))
    assert (a != b).sum() > 450


def test_shards_are_even_gapless_and_do_not_depend_on_partitions(table):
    rows = [(i * 3, f"text {i % 50}") for i in range(500)]
    results = []
    for partitions in (1, 7):
        got = sharding.shuffled_shards(table(rows, partitions), shards=24, seed=5).collect()
        results.append(sorted((r.doc_id, r.shard, r.slot) for r in got))
        counts = Counter(r.shard for r in got)
        assert set(counts) == set(range(24)) and max(counts.values()) - min(counts.values()) <= 1
        for shard, n in counts.items():
            assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    assert results[0] == results[1]


def test_odd_rows(odd, table):
    got = sharding.shuffled_shards(odd, shards=4).collect()
    assert len(got) == odd.count()
    by_text = {(r.doc_id, r.size, r.text_crc32) for r in got}
    assert (1, 8, 0) in by_text and (6, 8 + len("ünïcode 漢字 😀 \x00 end".encode()),
                                     zlib.crc32("ünïcode 漢字 😀 \x00 end".encode())) in by_text
    assert sharding.shuffled_shards(table([])).collect() == []
