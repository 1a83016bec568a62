"""Composed jobs: report jobs over the tables, the gated batch load and the gold build."""
