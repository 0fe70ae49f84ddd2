"""Audits, constraint checks, reconciliations and repairs: whether the warehouse can be trusted."""
