"""Batch entry points that read inputs, write to an output folder and return the written data.

Each job owns a few fixed paths in its output folder and overwrites or republishes only those, so
any job is safe to rerun after an interruption. Reports go to ``reports/`` in the same folder.
"""
