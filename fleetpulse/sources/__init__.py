"""Declared input schemas and readers, report views, and stored tables that can be
rewritten safely (partition replacement, completion markers, versions)."""
