"""The session of the other tests, and small tables made up for each test."""

from tests.conftest import spark

__all__ = ["spark"]
