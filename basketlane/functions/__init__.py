"""Reusable Column rules and small DataFrame helpers shared by the operators."""
