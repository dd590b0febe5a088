"""SparkSession factory with recommended defaults. The library also works with any other session."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # ASCII text cleaning doesn't need the ICU tables, which take several seconds to load per JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def get_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without ``local_cores``, spark-submit determines the master."""
    builder = SparkSession.builder.appName("topicmill").config(map=DEFAULT_SPARK_CONF)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
    return builder.config(map=settings or {}).getOrCreate()
