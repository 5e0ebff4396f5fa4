"""wardflow: ICU stay features, outcome model and evaluation as Spark jobs.

Subpackages: `functions` (column expressions), `sources` (readers and
writers), `operators` (DataFrame-to-DataFrame steps), `plans` (one function
per job) and `streaming` (incremental and streaming jobs).
"""
