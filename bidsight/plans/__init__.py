"""Batch jobs: read the tables of a data folder and chain the operators."""
