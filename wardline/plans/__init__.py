"""DataFrame transformations that build the hospital tables and reports.

Parameter names indicate the expected input table:

* ``admissions``, ``bed_deliveries``, ``diagnoses``: bronze rows, one per delivery.
* ``stays``, ``bed_events``, ``records``: facts, one per event (see :mod:`wardline.plans.silver`).

Plans that sort events by patient or bed scan their input more than once. Pass them materialized
(stored or staged) fact tables, not a lazily deduplicated bronze table.
"""
