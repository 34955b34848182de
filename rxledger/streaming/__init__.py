"""Structured Streaming versions of the claim jobs.

Claims, reversals and raw claim files arrive as files in a folder. Every job keeps
its progress in a checkpoint under the shared folder, so a restart after a stop
neither loses nor repeats rows, and the job's result, once all files have arrived,
equals the batch job over the same rows.
"""
