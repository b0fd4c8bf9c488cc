"""Runnable jobs: each reads the input tables from a folder and returns the
job's result as a DataFrame (see ``vidsnap.plans.jobs``)."""
