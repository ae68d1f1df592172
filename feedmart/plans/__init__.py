"""Staging views, marts, serving queries, reports and load jobs built from the operators."""
