"""Fixtures for the corpus operators."""

import pytest

from airstrata.llm.frames import BLOCK_BYTES_KEY


@pytest.fixture
def small_blocks(setting) -> None:
    """Simulate a large corpus by splitting a tiny one into many blocks, groups, slabs and tiles."""
    setting(BLOCK_BYTES_KEY, 2048)
