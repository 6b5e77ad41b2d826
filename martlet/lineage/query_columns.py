"""Which input columns feed each output column of a query, read from the query itself.

Spark resolves every query to a tree in which each column carries an id, and each
computed column names the ids that it reads.  Following these ids from the result to
the named inputs gives the column mapping of a job, so none is written by hand.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

#: A column of a named input: (dataset, column).
Source = tuple[str, str]


def column_sources(query: DataFrame, datasets: Collection[str] = ()) -> dict[str, set[Source]]:
    """The input columns whose values enter each column of ``query``.

    An input is a catalog table, or a frame given a name by ``alias``, if it is one
    of ``datasets`` or directly a file source.  Conditions of a CASE count as values;
    columns used only to join, filter, group, sort or number rows don't.  Where Python code makes the
    rows, each of its columns may hold any column it is given.
    """
    walk = _Walk(datasets)
    plan = query._jdf.queryExecution().analyzed()
    walk.visit(plan)
    return {column.name(): walk.sources[column.exprId().id()] for column in _each(plan.output())}


def _each(found: JavaObject) -> Iterator[JavaObject]:
    """The members of a Scala sequence."""
    return (found.apply(i) for i in range(found.size()))


class _Walk:
    """Sources of each column id met so far, from the inputs up."""

    def __init__(self, datasets: Collection[str]):
        self.datasets = datasets
        self.sources: dict[int, set[Source]] = {}
        self.common: dict[int, list[set[Source]]] = {}

    def visit(self, plan: JavaObject) -> None:
        kind = plan.nodeName()
        if kind == "SubqueryAlias" and (name := self._input_name(plan)):
            for column in _each(plan.output()):
                self.sources[column.exprId().id()] = {(name, column.name())}
            return
        children = list(_each(plan.children()))
        for child in children:
            self.visit(child)
        if kind == "CTERelationDef":
            self.common[plan.id()] = self._output(plan.child())
        for expression in _each(plan.expressions()):
            self._name(expression)
        unknown = [(i, c.exprId().id()) for i, c in enumerate(_each(plan.output()))
                   if kind == "Union" or c.exprId().id() not in self.sources]
        for place, column in unknown:
            self.sources[column] = self._of_new(plan, kind, children, place)

    def _of_new(self, plan: JavaObject, kind: str, children: list[JavaObject], place: int) -> set[Source]:
        """Sources of a column that no expression of ``plan`` names."""
        if kind == "CTERelationRef":
            return self.common[plan.cteId()][place]
        if kind in ("Union", "Intersect", "Except"):
            return set().union(*(self._output(child)[place] for child in children))
        if kind == "Expand":
            return set().union(*(self._read(row.apply(place)) for row in _each(plan.projections())))
        if kind == "Generate":
            return self._read(plan.generator())
        return set().union(*(found for child in children for found in self._output(child)))

    def _input_name(self, alias: JavaObject) -> str | None:
        parts = [*_each(alias.identifier().qualifier()), alias.identifier().name()]
        name = ".".join(parts[1:] if parts[0] == "spark_catalog" else parts)
        below = alias.child()
        is_input = not below.isTempView() if below.nodeName() == "View" else not below.children().size() and \
            below.nodeName() not in ("LocalRelation", "OneRowRelation", "CTERelationRef")
        return name if name in self.datasets or is_input else None

    def _output(self, plan: JavaObject) -> list[set[Source]]:
        return [self.sources[column.exprId().id()] for column in _each(plan.output())]

    def _name(self, expression: JavaObject) -> None:
        """Note what the named columns in ``expression`` read."""
        if expression.nodeName() == "Alias":
            self.sources[expression.exprId().id()] = self._read(expression.child())
        else:
            for child in _each(expression.children()):
                self._name(child)

    def _read(self, expression: JavaObject) -> set[Source]:
        """Sources of the values that ``expression`` is computed from."""
        kind = expression.nodeName()
        if kind in ("AttributeReference", "OuterReference"):
            return self.sources.get(expression.exprId().id(), set())
        if kind == "WindowSpecDefinition":
            return set()
        found = set().union(*map(self._read, _each(expression.children())))
        if kind in ("ScalarSubquery", "scalar-subquery"):
            self.visit(expression.plan())
            found |= self._output(expression.plan())[0]
        return found
