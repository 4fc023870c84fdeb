"""The warehouse's daily jobs.

Each job is a function ``(spark, root, day=None, ...) -> DataFrame`` over the
raw tables below ``root``. ``day`` is the business day; when omitted it is
the newest load day of the job's driving table, which is what a scheduled
run after the nightly load processes. Jobs are lazy: they return the plan,
and the caller (or :mod:`tessera.plans.daily_run`) writes it with a sink.
"""
