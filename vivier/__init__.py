"""Vivier: job-offer collection, screening, reporting and alerting on Apache Spark."""

from vivier.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
