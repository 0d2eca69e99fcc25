"""Shared fixtures for the training-data operator tests."""

from __future__ import annotations

import pytest

from quadrat.llm import arrays
from quadrat.llm.corpus import BUCKET_BYTES
from quadrat.session import temporary_settings


@pytest.fixture
def small_buckets(spark, monkeypatch):
    """Lower the size limits so small inputs are split into many slices and buckets, like large inputs."""
    monkeypatch.setattr(arrays, "SLICE_BYTES", 2_000)
    with temporary_settings(spark, {BUCKET_BYTES.key: "20000"}):
        yield
