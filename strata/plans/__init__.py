"""Runnable jobs: layer refreshes, gated runs, monitors and logs, plus one entry per
report so every computation can be run by name over a folder of input tables."""
