"""Every piece goes where the sum of squared counts of partly filled windows grows least."""

import random
from collections import Counter

from clicktrail.llm.packing import Packer


def test_each_placement_gives_the_least_sum_of_squares():
    rng, size = random.Random(2), 24
    packer, levels = Packer(size), Counter()

    def squares(counts):
        return sum(n * n for level, n in counts.items() if 0 < level < size)

    for number in range(3000):
        length = min(rng.choice([1, 2, 5, 7, 11, 12, 23]), size - 1)
        options = [levels - Counter([h]) + Counter([h + length]) for h in [0, *(h for h, n in levels.items() if n)] if h + length <= size]
        packer.place((number, 0, bytes(4 * length)))
        levels = Counter({h: int(n) for h, n in enumerate(packer.counts) if n and 0 < h < size})
        assert squares(levels) == min(map(squares, options))
