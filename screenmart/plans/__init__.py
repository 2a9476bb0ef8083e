"""Logical plans of the mart: staging models, facts, reports, checks and analytics."""
