"""Structured Streaming jobs for the change feed and for a landing directory of CSV files.

Each job processes the available data, updates its tables under ``output_dir`` and returns their
contents. Rerunning with the same ``output_dir`` resumes from the checkpoint. Results are
independent of arrival order, batch boundaries and restarts.

Watermarks are deliberately omitted so that corrections apply no matter how late they arrive.
"""
