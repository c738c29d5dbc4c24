"""Made-up prose for the tests."""

from __future__ import annotations

import random

SYLLABLES = "ba ce di fo gu ha ji ko lu me ni po ra se ti vu wa xe yo zu".split()


def prose(seed: int, words: int) -> str:
    """Made-up prose that is the same for the same seed."""
    own = random.Random(seed)
    return " ".join("".join(own.choices(SYLLABLES, k=own.randint(1, 3))) for _ in range(words))
