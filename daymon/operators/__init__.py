"""Monitoring operators over DataFrames: gaps, metrics, audit rows, the log, alerts."""
