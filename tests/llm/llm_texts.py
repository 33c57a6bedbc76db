"""Invented words for the corpus tests."""

from __future__ import annotations

import random


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [f"{rng.choice('bcdfglmnprst')}{rng.choice('aeiou')}{rng.randrange(400)}" for _ in range(n)]
