"""Reusable DataFrame operators: reconciliation steps, snapshots, ranking,
HTML item extraction and graph clustering."""
