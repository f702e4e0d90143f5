"""Made-up text for tests."""

from __future__ import annotations

import random


def prose(seed: int, n: int) -> str:
    """n made-up words from a seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeimnorst") for _ in range(rng.randint(2, 7))) for _ in range(n))
