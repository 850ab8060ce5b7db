"""Compile data stewards' row-level predicates so they can't fail a job or access other tables.

Predicates are resolved in a cloned session with ANSI mode off, so an invalid cast or a division by
zero returns null. The caller's session, which other threads may be using, is not modified.
"""

import json
import logging
import re
from collections.abc import Collection

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import AtomicType, StructField, StructType

from zonekit.functions.columns import quoted

# Expressions that can't throw with ANSI mode off. Predicates using only these can be pushed down.
_NON_THROWING_EXPRESSIONS = {
    *(
        "AttributeReference",
        "Literal",
        "Cast",
        "And",
        "Or",
        "Not",
        "IsNull",
        "IsNotNull",
        "In",
    ),
    *("EqualTo", "EqualNullSafe", "LessThan", "LessThanOrEqual"),
    *("GreaterThan", "GreaterThanOrEqual"),
}
# Matches Spark's error messages for an invalid constant pattern, format or time zone.
_INVALID_CONSTANT_ERROR = re.compile(
    r"(?i)pattern|regex|INVALID_FORMAT\.ESC|INVALID_TIMEZONE"
)
# A string literal that can be cast to a number, a date and a timestamp.
_SAMPLE_VALUE = "'2000'"

_log = logging.getLogger(__name__)


def compile_predicates(
    table: DataFrame, name: str, predicates: Collection[str]
) -> dict[str, Column]:
    """Compile valid predicates to Columns keyed by their SQL text. Log and skip invalid ones.

    A valid predicate is a deterministic SQL condition that references only the table's columns,
    optionally qualified by the table's ``name``. A constant pattern or format that doesn't compile
    makes a predicate invalid. A predicate that throws on a row's values doesn't match that row.
    """
    if not predicates:
        return {}
    binder = _PredicateBinder(table, name)
    conditions = {}
    for predicate in sorted(predicates):
        if (condition := binder.bind(predicate)) is None:
            _log.warning(
                "a row grant covers nothing because its predicate is invalid: %s",
                predicate,
            )
        else:
            conditions[predicate] = condition
    return conditions


def _is_non_throwing(node: dict) -> bool:
    return node["class"].rpartition(".")[2] in _NON_THROWING_EXPRESSIONS


def _sample_column(column: StructField) -> str:
    if isinstance(column.dataType, AtomicType):
        value_sql = f"try_cast({_SAMPLE_VALUE} AS {column.dataType.simpleString()})"
    else:
        value_sql = f"CAST(NULL AS STRUCT<{StructType().add('it', column.dataType).toDDL()}>).it"
    return f"{value_sql} AS {quoted(column.name)}"


class _PredicateBinder:
    def __init__(self, table: DataFrame, name: str):
        self._sql = table.sparkSession._jvm.org.apache.spark.sql
        self._name = quoted(name)
        self._as_column = self._sql.classic.ExpressionUtils.column
        self._session = table.sparkSession._jsparkSession.cloneSession()
        self._session.conf().set("spark.sql.ansi.enabled", "false")
        self._session.conf().set("spark.sql.runSQLOnFiles", "false")
        plan = table.select("*")._jdf.queryExecution().analyzed()
        self._sql.classic.Dataset.ofRows(self._session, plan).createOrReplaceTempView(
            "governed"
        )
        self._sample = ", ".join(map(_sample_column, table.schema))

    def bind(self, predicate: str) -> Column | None:
        try:
            # Parsing it alone rejects unbalanced parentheses; parenthesizing it rejects an alias.
            self._session.sessionState().sqlParser().parseExpression(predicate)
            filter_plan = self._filter("governed", predicate)
            if (
                filter_plan.nodeName() != "Filter"
                or not filter_plan.subqueries().isEmpty()
            ):
                return None
        except PySparkException:
            return None
        condition = filter_plan.condition()
        if all(map(_is_non_throwing, json.loads(condition.toJSON()))):
            return Column(self._as_column(condition))
        if not condition.deterministic() or self._has_bad_constant(predicate):
            return None
        return Column(
            self._as_column(self._sql.catalyst.expressions.TryEval(condition))
        )

    def _filter(self, source: str, predicate: str):
        query = self._session.sql(
            f"SELECT * FROM {source} AS {self._name} WHERE ({predicate}\n)"
        )
        return query.queryExecution().analyzed().children().head()

    def _has_bad_constant(self, predicate: str) -> bool:
        """Return whether the predicate has an invalid constant pattern, format or time zone.

        Calls with a constant second argument are evaluated separately, as AND and OR short-circuit.
        """
        filter_plan = self._filter(f"(SELECT {self._sample})", predicate)
        sample_jdf = self._sql.classic.Dataset.ofRows(
            self._session, filter_plan.child()
        )
        for index, node in enumerate(json.loads(filter_plan.condition().toJSON())):
            if node["num-children"] < 2 or _is_non_throwing(node):
                continue
            call = filter_plan.condition().p(index)
            try:
                if call.children().apply(1).foldable():
                    sample_jdf.withColumn(
                        "it", self._as_column(call)
                    ).queryExecution().optimizedPlan()
            except (PySparkException, Py4JJavaError) as error:
                if _INVALID_CONSTANT_ERROR.search(
                    str(getattr(error, "_origin", error))
                ):
                    return True
        return False
