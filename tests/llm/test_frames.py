"""Tests for driver memory cleanup after materializing an intermediate DataFrame."""

from __future__ import annotations

from modelyard.llm import frames
from modelyard.session import release_freed_memory


def test_materialize_releases_freed_memory(spark, monkeypatch):
    results = []
    monkeypatch.setattr(
        frames,
        "release_freed_memory",
        lambda session: results.append(release_freed_memory(session)),
    )
    assert sorted(
        row.id for row in frames.materialize(spark.range(3), "numbers").collect()
    ) == [0, 1, 2]
    assert results == [True]
