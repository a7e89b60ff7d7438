"""SparkSession builder with the library's recommended configuration."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Join keys are long IRIs with common prefixes, which are cheaper to hash than to sort.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Jobs run many similar stages. These three settings let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Rendering a large query plan after every stage and capturing the Python call site of every
    # expression both take longer than running a small job.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def local_settings(cores: int | str, memory: str) -> dict[str, str]:
    """Return settings for local mode, where tasks are short and share one JVM heap."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": (
            f"-Xms{memory} -XX:+UseParallelGC -XX:+UseTransparentHugePages "
            "-XX:ReservedCodeCacheSize=1g"
        ),
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(
    name: str = "quadweave", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Precedence: `settings`, spark-submit, then recommended settings."""
    settings = dict(settings or {})
    # spark-submit options only appear in a SparkConf once the JVM is connected.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(settings.items())))
    submit_settings = dict(SparkConf().getAll())
    merged_settings = {**RECOMMENDED_SETTINGS, **submit_settings, **settings}
    return SparkSession.builder.config(map=merged_settings).appName(name).getOrCreate()
