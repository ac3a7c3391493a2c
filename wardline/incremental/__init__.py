"""Incremental table updates, applied one batch at a time without a full rebuild.

Every function here takes a :class:`~wardline.sources.loads.Load` and can be retried with the same
load after a failure at any point. Call them from a batch job, or let :mod:`wardline.streaming`
call them for each micro-batch. Each table must have a single writer job.

Tables are named ``live_*`` so they can share a warehouse with the daily rebuild.
"""
