"""Registry of jobs by topic and name. A job takes ``(spark, tables_dir)`` and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from milewright import streaming
from milewright.plans import (
    curation,
    learning,
    members,
    parsing,
    programme,
    quality,
    sketches,
)

Job = Callable[..., DataFrame]

TOPICS = (parsing, quality, curation, members, programme, sketches, learning, streaming)

JOBS: dict[str, Job] = {
    name: getattr(topic, name) for topic in TOPICS for name in topic.__all__
}


def get_description(job_or_topic: object) -> str:
    """Return the first line of a job's or topic's docstring."""
    return inspect.getdoc(job_or_topic).splitlines()[0]
