"""Configurations and jobs built from the operators."""
