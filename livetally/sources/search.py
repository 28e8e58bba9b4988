"""Reading a search index (Elasticsearch) as a table, with the query pushed to the index.

Needs the elasticsearch-spark connector on the class path; nothing here runs without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SEARCH_FORMAT = "org.elasticsearch.spark.sql"


def search_index_options(nodes: str, resource: str, query: str | None = None, *, port: int = 9200,
                         extra: dict[str, str] | None = None) -> dict[str, str]:
    """Connector options: cluster nodes, index resource, an optional query, filter pushdown on."""
    opts = {"es.nodes": nodes, "es.port": str(port), "es.resource": resource, "pushdown": "true"}
    if query is not None:
        opts["es.query"] = query
    opts.update(extra or {})
    return opts


def read_search_index(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """The index as a DataFrame; filters on it are pushed down to the index as queries."""
    return spark.read.format(SEARCH_FORMAT).options(**options).load()
