"""Batch jobs, with one package per domain.

In each package, plain functions are DataFrame transformations, ``run_*`` functions take paths and
write their results, and ``queries`` applies both to a directory of input tables.
"""
