"""Selection of banding parameters for MinHash LSH."""

from __future__ import annotations

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class LshBanding:
    """LSH banding parameters. Two sets collide if all `rows` MinHash values match in any band."""

    bands: int
    rows: int

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def for_recall(
        cls, similarity: float, recall: float, max_hashes: int
    ) -> LshBanding:
        """Return the most selective banding that meets `recall` at this Jaccard `similarity`."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError(
                "The similarity must be in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).collision_chance(similarity) >= recall:
                miss_prob = 1 - similarity**rows
                return cls(
                    math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1, rows
                )
        raise ValueError(
            f"{max_hashes} hashes cannot find {similarity=} with {recall=}"
        )
