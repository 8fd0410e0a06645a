"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.features import queries as features
from marquee.plans.feedback import queries as feedback
from marquee.plans.ingest import queries as ingest
from marquee.plans.model import queries as model
from marquee.plans.monitoring import queries as monitoring
from marquee.plans.profiling import queries as profiling
from marquee.plans.serving import queries as serving
from marquee.plans.traffic import queries as traffic
from marquee.streaming import queries as streaming

_QUERY_MODULES = (
    ingest,
    features,
    profiling,
    model,
    serving,
    feedback,
    monitoring,
    traffic,
    streaming,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: getattr(module, name) for module in _QUERY_MODULES for name in module.__all__
}
