"""Composed jobs: text in to file out, table writes, merges and restarts."""
