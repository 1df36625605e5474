"""catalog_spark: Spark jobs that turn captured marketplace traffic into a product catalogue.

The package works on tables of already-captured pages, API responses and work-queue
entries. Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and distributes the work.
"""

from catalog_spark.profiles import BELANJAKU, PASARNUSA, PROFILES, Profile

__all__ = ["BELANJAKU", "PASARNUSA", "PROFILES", "Profile"]
