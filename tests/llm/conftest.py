from __future__ import annotations

import pytest

from reelgrid.llm import parcels


@pytest.fixture
def small_blocks(monkeypatch):
    """Reduce the block size so that each task processes multiple blocks."""
    monkeypatch.setattr(parcels, "BLOCK_BYTES", 3000)
