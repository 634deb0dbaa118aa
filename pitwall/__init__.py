"""Motorsport results analytics on PySpark.

The library turns landed result sheets, name-to-code maps and timing feeds
into coded facts, race documents and a long table of classified slots, and
answers championship questions over them with DataFrame operations.

Subpackages:

* ``sources``   - readers for the landed tables, CSV sheets and JSON feeds
* ``functions`` - column expressions (file-name years, integer checks, points)
* ``operators`` - reusable DataFrame -> DataFrame building blocks
* ``plans``     - loader, season builder, entries, reports and audits
* ``streaming`` - Structured Streaming versions of the incremental jobs
* ``sinks``     - table writers (append with ids, insert-only-new, JDBC)
* ``jobs``      - one function per job taking ``(spark, tables_dir)``
"""

__all__ = ["session"]
