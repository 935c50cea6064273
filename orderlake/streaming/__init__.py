"""Incremental jobs: silver and daily revenue kept current from newly landed
files, and the latest-version order table merged batch by batch."""
