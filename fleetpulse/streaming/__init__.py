"""Incremental and streaming maintenance of the flagged feed, its daily summary and the
running backlog, restartable from markers and stream checkpoints."""
