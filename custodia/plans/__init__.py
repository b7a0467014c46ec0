"""Jobs over a folder of source tables.

Every public job takes ``(spark, base_dir)``, where ``base_dir`` holds the
delivered tables as ``<name>.parquet`` (claim_loads, policy_loads,
ae_reports, drug_catalog, claim_feed, ae_feed, raw_objects, object_notices,
run_audit), and returns a DataFrame.  Jobs that write datasets write them
under a new folder in the shared work root (see :mod:`custodia.session`)
and return what they wrote, read back.

Modules holding a ``*_SQL`` constant carry the same report written in
DuckDB SQL over the tables as views; the test suite compares the two.
"""
