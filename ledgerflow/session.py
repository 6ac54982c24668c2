"""A SparkSession configured for the jobs: UTC, adaptive execution and skew handling."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "ledgerflow") -> SparkSession:
    """Create or reuse a session with the settings the jobs are planned for.

    Adaptive execution re-plans joins from runtime sizes (broadcasting a side only
    when it is measured small), coalesces small shuffle partitions and splits skewed
    ones. Times are UTC so dates from timestamps do not move with the cluster's zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Workbooks reach Python whole; bound each Arrow batch by bytes, not rows.
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``ledgerflow`` importable in local executor Python workers, once per application.

    Jobs that run Python inside tasks (delivery, workbook decoding) need the package
    there. In a local session a zip of it is added with ``addPyFile``; on a cluster
    it must be deployed with the job (``--py-files`` or an installed package), so
    nothing is staged on the driver's own disk.
    """
    import os
    import shutil
    import tempfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="ledgerflow-pkg-")
    archive = shutil.make_archive(
        os.path.join(staging, "ledgerflow"), "zip", os.path.dirname(package), os.path.basename(package)
    )
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
