"""Streaming jobs over deposits and enrolments."""
