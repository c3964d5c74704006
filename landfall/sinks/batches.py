"""Batch identifiers that let sinks detect replays and write idempotently."""

from __future__ import annotations

import uuid
from dataclasses import dataclass


@dataclass(frozen=True)
class Batch:
    """A batch identifier. Numbers restart for each checkpoint, so are unique only per stream id."""

    stream_id: str
    number: int

    @classmethod
    def unique(cls) -> Batch:
        """Create a unique identifier for a one-off write that is never replayed."""
        return cls(str(uuid.uuid4()), 0)

    @property
    def key(self) -> str:
        return f"{self.stream_id}-{self.number:010d}"
