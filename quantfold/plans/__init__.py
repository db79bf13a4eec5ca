"""Runnable jobs: each takes a session and the folder holding the stored tables
and returns the job's result as a DataFrame (lazy unless the job writes tables).
"""
