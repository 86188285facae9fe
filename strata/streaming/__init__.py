"""Structured Streaming jobs: landing files into Bronze, and Bronze rows downstream."""
