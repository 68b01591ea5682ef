"""Where the columns of a DataFrame come from, read from the plan that Spark made of it."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

SYMBOLS = {"Add": "+", "Subtract": "-", "Multiply": "*", "Divide": "/", "EqualTo": "=", "LessThan": "<", "GreaterThan": ">",
           "LessThanOrEqual": "<=", "GreaterThanOrEqual": ">=", "And": "and", "Or": "or"}
#: Conditions that only ask whether a value can be used; they add nothing to a formula.
VALUE_TESTS = {"IsNotNull", "IsNaN", "Not", "And"}


class Lineage:
    """The stored columns behind each column of ``df``, and its formula.

    Steps on the way that ``df`` itself does not return are written out in the
    formulas that use them. Filters, join keys and groups do not count as inputs.
    """

    def __init__(self, df: DataFrame):
        plan = df._jdf.queryExecution().analyzed()
        self._stored, self._defined = {}, {}
        for node in _tree(plan):
            if not node.children().size():
                self._stored |= {a.exprId().id(): a.name() for a in _items(node.output())}
            for expression in _items(node.expressions()):
                if _kind(expression) == "Alias":
                    self._defined[expression.exprId().id()] = expression.child()
        self._columns = {a.name(): a.exprId().id() for a in _items(plan.output())}

    def inputs(self, column: str) -> list[str]:
        """The stored columns that the value of ``column`` is computed from, in ascending order."""
        found, seen, waiting = set(), set(), [self._columns[column]]
        while waiting:
            one = waiting.pop()
            if one in self._stored:
                found.add(self._stored[one])
            elif one not in seen:
                seen.add(one)
                waiting += [a.exprId().id() for a in _items(self._defined[one].references().toSeq())]
        return sorted(found)

    def formula(self, column: str) -> str | None:
        """How ``column`` is computed, None if it is stored."""
        own = self._defined.get(self._columns[column])
        if own is None:
            return None
        text = self._text(own)
        return text[1:-1] if text.startswith("(") else text

    def _text(self, e) -> str:
        kind, parts = _kind(e), _items(e.children())
        if kind == "AttributeReference":
            step = None if e.name() in self._columns else self._defined.get(e.exprId().id())
            return self._text(step) if step else e.name()
        if kind == "Literal":
            return e.sql().removesuffix("D").removesuffix(".0")
        if kind in ("Cast", "AggregateExpression"):
            return self._text(parts[0])
        if kind == "Divide" and _kind(parts[0]) == "Rint":
            return f"round({self._text(_items(_items(parts[0].children())[0].children())[0])}, {len(self._text(parts[1])) - 1})"
        if kind in SYMBOLS:
            return f"({self._text(parts[0])} {SYMBOLS[kind]} {self._text(parts[1])})"
        if kind == "CaseWhen":
            cases = [(parts[i], self._text(parts[i + 1])) for i in range(0, len(parts) - 1, 2)]
            if len(parts) == 2 and _only_tests_values(parts[0]):
                return cases[0][1]
            rest = [f"else {self._text(parts[-1])}"] if len(parts) % 2 else []
            return f"({' '.join([f'if {self._text(c)} then {value}' for c, value in cases] + rest)})"
        if not parts or kind in ("GetStructField", "GetArrayItem"):
            return e.sql().replace("`", "")
        return f"{e.prettyName()}({', '.join(map(self._text, parts))})"


def _only_tests_values(condition) -> bool:
    kind = _kind(condition)
    return kind in VALUE_TESTS and (kind in ("IsNotNull", "IsNaN") or all(map(_only_tests_values, _items(condition.children()))))


def _items(seq) -> list:
    return [seq.apply(i) for i in range(seq.size())]


def _kind(expression) -> str:
    return expression.getClass().getSimpleName()


def _tree(plan) -> Iterator:
    yield plan
    for child in _items(plan.children()):
        yield from _tree(child)
