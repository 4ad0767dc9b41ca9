"""Dimensional analytics for a professional-services firm, on PySpark.

The package turns the raw operational tables of a consulting firm (projects,
deliverables, time entries, expenses, payroll, title events) into three star
schemas -- finance, project delivery and HR -- plus data-quality checks,
reconciliations, reports, streaming maintenance jobs and two small models.

Layout:

* ``sources``    declared raw-table schemas and a lazy loader.
* ``functions``  column expressions (lenient date parsing, hash keys, date keys).
* ``operators``  generic DataFrame operators: gapless sequence keys, interval
                 and as-of joins, month spines, type-2 history capture,
                 data-quality checks.
* ``plans``      the staging layer, the three marts, reports and models.
* ``streaming``  Structured Streaming versions of the incremental jobs.
* ``jobs``       one function per named job, taking ``(spark, source_dir)``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
