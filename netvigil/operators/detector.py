"""The detector model: centres, a global threshold, and how its features are built."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from netvigil.schema import DEFAULT_BUCKETS


@dataclass
class Detector:
    """Fitted k-means centres plus one global squared-distance threshold.

    ``buckets`` holds the slots of each categorical column.  A one-hot detector also
    has the table of its vocabulary: column_name, value and index.
    """

    centers: list[list[float]]
    threshold: float | None = None
    encoding: str = "hash"
    buckets: dict[str, int] = field(default_factory=lambda: dict(DEFAULT_BUCKETS))
    vocabulary: DataFrame | None = None
    detector_id: int | None = None
    settings: dict[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.centers:
            raise ValueError("a detector needs at least one centre")
        width = len(self.centers[0])
        if any(len(c) != width for c in self.centers):
            raise ValueError("centres of one detector must have the same width")
        if self.encoding not in ("hash", "onehot"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        if self.encoding == "onehot" and self.vocabulary is None:
            raise ValueError("a one-hot detector needs its fitted vocabulary")

    @property
    def k(self) -> int:
        return len(self.centers)

    def with_threshold(self, threshold: float) -> "Detector":
        return Detector(
            self.centers, float(threshold), self.encoding, dict(self.buckets), self.vocabulary,
            self.detector_id, dict(self.settings),
        )
