"""Batch jobs that read from input paths and write tables under an output directory.

Rerunning a job with the same output overwrites its tables atomically. Invalid rows are written to
the job's `quarantine` table with a `reason` and never fail the job.
"""
