"""Movie recommendations on Apache Spark, from ingesting raw ratings to serving results."""

from reelrank.model import FactorModel

__all__ = ["FactorModel"]
