"""Batch jobs and reports.

Each takes a session and a data folder and returns a DataFrame. Those that also store tables or
models take an ``output_dir``; without it they write to a scratch folder.
"""
