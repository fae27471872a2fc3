"""Shared fixtures for the library tests."""

from __future__ import annotations

import pytest

from oracle_compare import spark_session


@pytest.fixture(scope="session")
def spark():
    yield spark_session()
