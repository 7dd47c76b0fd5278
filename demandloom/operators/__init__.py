"""Reusable ``DataFrame -> DataFrame`` operators.

Each operator takes the columns that identify a series or group as ``keys`` and processes all groups
in one query plan. Series operators expect one row per key and time step, so even a hot key's row
count is bounded by the calendar length before it reaches a window or Python task.
"""
