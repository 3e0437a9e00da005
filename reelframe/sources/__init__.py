"""Readers for the raw tables and the lake the jobs write to."""

from reelframe.sources.lake import Lake, lake_for
from reelframe.sources.schemas import SCHEMAS
from reelframe.sources.tables import RawTables

__all__ = ["Lake", "lake_for", "RawTables", "SCHEMAS"]
