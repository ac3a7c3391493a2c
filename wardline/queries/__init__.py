"""Predefined queries. Each takes a session and an input table directory and returns a DataFrame.

Queries run the library's jobs and plans starting from the raw tables. Any writes go to a new
warehouse in scratch space, so queries never modify their input and require no setup.
"""
