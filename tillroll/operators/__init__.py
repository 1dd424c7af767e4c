"""Reusable DataFrame operators: key resolution, audited joins, ranked answers, time series."""
