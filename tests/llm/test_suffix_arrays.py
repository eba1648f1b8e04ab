import random

import numpy as np
import pytest

from jobtrail.llm.suffix_arrays import shared_with_previous, suffix_array


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"abc", bytes(range(256)), b"\x00\xff"])
def test_same_as_sorting_suffixes(alphabet):
    rng = random.Random(len(alphabet))
    for n in [0, 1, 2, 3, 5, 17, *(rng.randrange(200) for _ in range(60))]:
        text = bytes(rng.choices(alphabet, k=n))
        text += text[:n // 2]
        letters = np.frombuffer(text, np.uint8)
        order = suffix_array(letters)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:]), text
        for length in (3, 8, 13):
            before = {int(b): int(a) for a, b in zip(order, order[1:])}
            expected = [i in before and i + length <= len(text) and text[i:i + length] ==
                        text[before[i]:before[i] + length] for i in range(len(text))]
            assert shared_with_previous(letters, order, length).tolist() == expected
