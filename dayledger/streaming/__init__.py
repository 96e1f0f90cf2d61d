"""Structured Streaming versions of the incremental jobs.

Every job reads a folder of files as a stream with a declared schema, keeps
its progress in a checkpoint folder, and runs with an ``availableNow``
trigger: it processes whatever has arrived since the last run and stops. A
stopped or failed run is resumed by running it again with the same
checkpoint; nothing is processed twice or skipped.
"""
