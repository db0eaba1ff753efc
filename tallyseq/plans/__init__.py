"""Batch jobs. Each validates its inputs, writes tables to an output folder, and returns the folder's ``TableStore``.

A job commits its tables atomically on completion. If it fails before the commit, readers still see the previous
state and the job can safely be rerun.
"""
