"""Analytics, integrity checks and maintenance for a machine-learning experiment registry."""

from runledger.session import build_session
from runledger.sources.registry import Registry, load_registry

__all__ = ["Registry", "build_session", "load_registry"]
