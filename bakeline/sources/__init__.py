"""Readers and writers at the edges of the jobs: uploads, weather responses, tables."""
