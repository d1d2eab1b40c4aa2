"""Validate and run read-only SQL written by analysts or a language model.

Statements are classified by Spark's own parser, so comments, quoting and keyword case need no
handling here. This guards against writes and out-of-scope reads; it does not replace access control.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Any, NamedTuple

from py4j.java_gateway import JavaObject, JVMView
from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import WAREHOUSE_NAMESPACE
from tillhouse.operators.frames import quote_identifier
from tillhouse.runtime.jobs import SPARK_ERRORS, summarize_error

# Constructs that can execute arbitrary code, as they appear in SQL text and in a plan's JSON.
_JAVA_REFLECTION_FUNCTIONS = {"reflect", "try_reflect", "java_method"}
_CODE_EXECUTION_PATTERN = re.compile(
    r'"class":"[\w.]*\.(CallMethodViaReflection|ScriptTransformation)"'
)

_DYNAMIC_IDENTIFIER_NODES = {
    "PlanWithUnresolvedIdentifier": "UnresolvedRelation",
    "ExpressionWithUnresolvedIdentifier": "UnresolvedFunction",
}
_CATALOG_ENTRY_GETTERS = {
    "LogicalRelation": lambda node: next(
        _iter_scala_collection(node.catalogTable()), None
    ),
    "HiveTableRelation": lambda node: node.tableMeta(),
    "View": lambda node: node.desc(),
    "DataSourceV2Relation": lambda node: None,
}
_LEAF_NODE_TYPES = {
    "Literal",
    "UnresolvedAttribute",
    "UnresolvedRelation",
    "Nil$",
    "None$",
}


class UnsafeSqlError(ValueError):
    """Raised when SQL text is not a single read-only query."""


class SqlIdentifier(NamedTuple):
    """A multipart identifier and its character offsets in the SQL text."""

    start: int
    end: int
    parts: tuple[str, ...]

    def inside(self, namespace: str) -> tuple[str, ...]:
        """Return the parts after the namespace prefix, or an empty tuple if it does not match."""
        for prefix in ((namespace.lower(),), ("spark_catalog", namespace.lower())):
            if tuple(part.lower() for part in self.parts[: len(prefix)]) == prefix:
                return self.parts[len(prefix) :]
        return ()


@dataclass(frozen=True)
class ReadOnlyQuery:
    """A query validated by `check_query`, with its relations and fully qualified columns."""

    text: str
    relations: frozenset[SqlIdentifier]
    columns: frozenset[SqlIdentifier]

    def tables_in(self, namespace: str) -> list[str]:
        names = (relation.inside(namespace) for relation in self.relations)
        return sorted({name[0].lower() for name in names if len(name) == 1})

    def moved(self, namespace: str, target: str) -> str:
        """Return the SQL with table and column references rewritten from `namespace` to `target`."""
        text = self.text
        tables = self.tables_in(namespace)
        for identifier in sorted(self.relations | self.columns, reverse=True):
            parts = identifier.inside(namespace)
            if parts and parts[0].lower() in tables:
                replacement = ".".join(
                    part if part == "*" else quote_identifier(part)
                    for part in (target, *parts)
                )
                text = (
                    f"{text[: identifier.start]} {replacement} {text[identifier.end :]}"
                )
        return text


def check_query(spark: SparkSession, text: str) -> ReadOnlyQuery:
    """Parse `text`, raising `UnsafeSqlError` unless it is exactly one valid read-only query.

    Comments and a trailing semicolon are allowed. Nothing is executed, identifiers are not
    resolved, and `${...}` variables are not substituted.
    """
    parser = spark._jvm.org.apache.spark.sql.catalyst.parser.CatalystSqlParser()
    relations, columns = set(), set()
    try:
        for node_type, node, cte_names in _walk_plan(spark, _parse_query(parser, text)):
            parts, node_type = _name_parts(
                parser, node_type, node
            ), _DYNAMIC_IDENTIFIER_NODES.get(node_type, node_type)
            if node_type == "UnresolvedFunction":
                if parts[-1].lower() in _JAVA_REFLECTION_FUNCTIONS:
                    raise UnsafeSqlError("the query calls Java code")
            elif node_type == "UnresolvedRelation":
                if len(parts) > 1 or parts[0].lower() not in cte_names:
                    relations.add(_locate_identifier(node, parts))
            elif node_type == "ScriptTransformation":
                raise UnsafeSqlError("the query runs a script")
            elif len(parts) > 2:
                columns.add(_locate_identifier(node, parts))
    except (*SPARK_ERRORS, RecursionError) as error:
        raise UnsafeSqlError(summarize_error(error)) from None
    return ReadOnlyQuery(text, frozenset(relations), frozenset(columns))


def run_sql(
    spark: SparkSession,
    query: str | ReadOnlyQuery,
    params: Mapping[str, Any] | Sequence[Any] | None = None,
    namespace: str = WAREHOUSE_NAMESPACE,
    stored_in: str | None = None,
) -> DataFrame:
    """Run a read-only query, binding `params` as literals to its `:name` or `?` placeholders.

    Reads from files or other namespaces are rejected, and query errors propagate. If `stored_in`
    is set, tables referenced as `<namespace>.<table>` are read from that namespace instead.
    """
    if isinstance(query, str):
        query = check_query(spark, query)
    for relation in sorted(query.relations):
        _require_qualified_table(relation, namespace)
    text = query.moved(namespace, stored_in) if stored_in else query.text
    if "${" in text:
        spark = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
        spark.conf.set("spark.sql.variable.substitute", "false")
    result_df = spark.sql(
        text, dict(params) if isinstance(params, Mapping) else list(params or ())
    )
    _validate_analysed_plan(
        result_df._jdf.queryExecution().analyzed(), stored_in or namespace
    )
    return result_df


def _validate_analysed_plan(plan: JavaObject, namespace: str) -> None:
    """Reject a resolved plan that executes code or reads outside `namespace`, before it runs."""
    if _CODE_EXECUTION_PATTERN.search(plan.toJSON()):
        raise UnsafeSqlError("the query runs a script or calls Java code")
    stack = [plan]
    while stack:
        node = stack.pop()
        if get_entry := _CATALOG_ENTRY_GETTERS.get(node.nodeName()):
            entry = get_entry(node)
            parts = (
                ("a file",)
                if entry is None
                else _to_string_tuple(entry.identifier().nameParts())
            )
            _require_qualified_table(SqlIdentifier(0, 0, parts), namespace)
        else:
            stack += _iter_scala_collection(node.children().concat(node.subqueries()))


def _require_qualified_table(identifier: SqlIdentifier, namespace: str) -> None:
    if len(identifier.inside(namespace)) != 1:
        raise PermissionError(
            f"{'.'.join(identifier.parts)} is not written {namespace}.<table>"
        )


def _parse_query(parser: JavaObject, statement: str) -> JavaObject:
    """Parse a single query into a plan, allowing the trailing semicolon that `parseQuery` rejects."""
    plan = parser.parsePlan(statement)
    semicolon_offsets = [match.start() for match in re.finditer(";", statement)]
    for end in [len(statement), *reversed(semicolon_offsets)]:
        try:
            parser.parseQuery(statement[:end])
            parser.parsePlan("SELECT 1" + statement[end:])
        except SPARK_ERRORS:
            continue
        return plan
    raise UnsafeSqlError("the statement is not a read-only query")


def _walk_plan(
    spark: SparkSession, plan: JavaObject
) -> Iterator[tuple[str, JavaObject, frozenset]]:
    """Yield every object in a plan with its type name and the CTE names in scope.

    All fields are traversed because a node's children exclude subqueries and named windows.
    """
    stack = [(plan, frozenset())]
    while stack:
        node, cte_names = stack.pop()
        java_class = node.getClass().getName()
        node_type = java_class.rpartition(".")[2]
        yield node_type, node, cte_names
        if node_type in _LEAF_NODE_TYPES or "$$Lambda" in node_type:
            continue
        if node_type == "UnresolvedWith":
            for cte in _iter_scala_collection(node.cteRelations()):
                extended_names = cte_names | {cte._1().lower()}
                stack.append(
                    (cte._2(), extended_names if node.allowRecursion() else cte_names)
                )
                cte_names = extended_names
            fields = [node.child()]
        elif _is_java_subclass(spark._jvm, java_class, "scala.collection.Iterable"):
            fields = _iter_scala_collection(node)
        elif _is_java_subclass(spark._jvm, java_class, "scala.Product"):
            fields = map(node.productElement, range(node.productArity()))
        else:
            fields = []
        stack += [
            (field, cte_names) for field in fields if isinstance(field, JavaObject)
        ]


@cache
def _is_java_subclass(jvm: JVMView, java_class: str, parent: str) -> bool:
    load_class = jvm.java.lang.Class.forName
    return load_class(parent).isAssignableFrom(load_class(java_class))


def _name_parts(
    parser: JavaObject, node_type: str, node: JavaObject
) -> tuple[str, ...]:
    if node_type in _DYNAMIC_IDENTIFIER_NODES:
        identifier_expr = node.identifierExpr()
        if identifier_expr.nodeName() != "Literal":
            raise UnsafeSqlError("the query computes a name")
        return _to_string_tuple(
            parser.parseMultipartIdentifier(identifier_expr.toString())
        )
    if node_type == "UnresolvedRelation":
        return _to_string_tuple(node.multipartIdentifier())
    if node_type in ("UnresolvedFunction", "UnresolvedAttribute"):
        return _to_string_tuple(node.nameParts())
    if node_type == "UnresolvedStar" and node.target().isDefined():
        return (*_to_string_tuple(node.target().get()), "*")
    return ()


def _locate_identifier(node: JavaObject, parts: tuple[str, ...]) -> SqlIdentifier:
    origin = node.origin()
    start, stop = (
        next(_iter_scala_collection(index), 0)
        for index in (origin.startIndex(), origin.stopIndex())
    )
    return SqlIdentifier(start, stop + 1, parts)


def _to_string_tuple(collection: JavaObject) -> tuple[str, ...]:
    return tuple(map(collection.apply, range(collection.size())))


def _iter_scala_collection(collection: JavaObject) -> Iterator:
    iterator = collection.iterator()
    while iterator.hasNext():
        yield iterator.next()
