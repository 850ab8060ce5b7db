"""Ingest files from multiple teams into governed, queryable tables with Apache Spark."""

from zonekit.lake import Lake
from zonekit.session import build_session

__all__ = ["Lake", "build_session"]
