"""End-to-end jobs: over a folder of Parquet tables (one ``<name>.parquet`` per
table), or path-to-path over raw files (see :mod:`gristmill.plans.cli`)."""
