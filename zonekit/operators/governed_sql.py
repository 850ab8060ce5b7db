"""Run a user's SQL against their views, rejecting queries that access anything else."""

import json
import re
from collections.abc import Mapping
from uuid import uuid4

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from zonekit.functions.columns import quoted

# The only leaf nodes allowed in a query plan once its views are replaced by constant stubs.
_ALLOWED_LEAF_NODES = {
    "CTERelationRef",
    "LocalRelation",
    "OneRowRelation",
    "Range",
    "UnionLoopRef",
}
# Block access to other views, external programs, arbitrary JVM methods and session state.
_FORBIDDEN_NODES = {
    "View",
    "ScriptTransformation",
    "CallMethodViaReflection",
    "VariableReference",
}


class AccessDenied(PermissionError):
    """Raised when the SQL is not a query on the user's own views."""


def extract_candidate_names(sql: str) -> set[str]:
    """Return a query's lowercased words and quoted identifiers, a superset of its table names."""
    quoted_names = (
        name.replace("``", "`") for name in re.findall("`((?:[^`]|``)+)`", sql.lower())
    )
    return {*re.findall(r"\w+", sql.lower()), *quoted_names}


def run_sql(spark: SparkSession, sql: str, views: Mapping[str, DataFrame]) -> DataFrame:
    """Validate and run a single query, resolving its table names to the given views."""
    query = sql.strip().rstrip(";")
    _validate_query(spark, query, views)
    temp_names = {name: f"view_{uuid4().hex}" for name in views}
    try:
        for name, view in views.items():
            view.createTempView(temp_names[name])
        return spark.sql(
            _wrap_with_ctes(
                query, {name: f"TABLE {temp_names[name]}" for name in views}
            )
        )
    finally:
        for name in temp_names.values():
            spark.catalog.dropTempView(name)


def _wrap_with_ctes(query: str, definitions: Mapping[str, str]) -> str:
    ctes = ", ".join(
        f"{quoted(name)} AS ({body})" for name, body in definitions.items()
    )
    return f"WITH {ctes} (\n{query}\n)" if ctes else query


def _validate_query(
    spark: SparkSession, query: str, views: Mapping[str, DataFrame]
) -> None:
    """Analyze the query with its views stubbed out, and reject it if it reads any other source."""
    if "${" in query:
        raise AccessDenied("the query reads a setting or an environment variable")
    view_stubs = {
        name: f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{view.schema.toDDL()}>>))"
        for name, view in views.items()
    }
    sandbox = spark._jsparkSession.cloneSession()
    sandbox.conf().set("spark.sql.runSQLOnFiles", "false")
    try:
        sandbox.sessionState().sqlParser().parseQuery(query)
        plan = (
            sandbox.sql(_wrap_with_ctes(query, view_stubs)).queryExecution().analyzed()
        )
    except PySparkException as error:
        # Suppress Spark's message, which may list the columns of a table the user can't access.
        raise AccessDenied(
            f"not a query on {', '.join(views)}: {error.getCondition()}"
        ) from None
    json.loads(plan.toJSON(), object_hook=_validate_node)


def _validate_node(node: dict) -> dict:
    package, _, node_type = node.get("class", "").rpartition(".")
    is_leaf = node.get("num-children") == 0 and ".expressions" not in package
    if node_type in _FORBIDDEN_NODES or (
        is_leaf and node_type not in _ALLOWED_LEAF_NODES
    ):
        raise AccessDenied(f"the query reaches around the user's views ({node_type})")
    return node
