"""Phishing-risk analytics for mail corpora on Apache Spark."""

from lurewatch.factors import AddedFactor, FactorRegistry
from lurewatch.session import build_session
from lurewatch.sources.buckets import read_stored as read_table
from lurewatch.sql_functions import register_functions

__all__ = [
    "AddedFactor",
    "FactorRegistry",
    "build_session",
    "read_table",
    "register_functions",
]
