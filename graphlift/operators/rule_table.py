"""Parse user-defined rules from a table of ``rule_id``, ``rule_head`` and a ``rule_body`` array.

The head has ``s``, ``p`` and ``o`` fields. Body patterns also have a ``datatype``, which marks the
object as a literal when set. Terms that start with ``?`` are variables.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from graphlift.operators.patterns import Literal, Node, Pattern, Term
from graphlift.operators.reasoning import Rule


class RuleSet(NamedTuple):
    """The distinct valid ``rules``, with ``faults`` mapping invalid rule IDs to error messages."""

    rules: list[Rule]
    faults: dict[int, str]


def read_rules(rules_df: DataFrame) -> RuleSet:
    """Collect and parse the rules on the driver, where they are used to build Spark plans.

    Invalid rules are reported without affecting the others.
    """
    rules, errors = {}, {}
    for row in rules_df.orderBy("rule_id").collect():
        try:
            rules[_parse_rule(row.rule_head, row.rule_body)] = None
        except ValueError as error:
            errors[row.rule_id] = str(error)
    return RuleSet(list(rules), errors)


def _parse_rule(head: Row, body: list[Row]) -> Rule:
    if not body or any(row is None or None in row[:3] for row in (head, *body)):
        raise ValueError("the body is empty or a term is missing")
    node_terms = {term for row in (head, *body) for term in (row.s, row.p)}
    var_ids: dict[str, int] = {}

    def parse_term(
        text: str, datatype: str | None = None
    ) -> str | Literal | Node | Term:
        if not text.startswith("?"):
            return text if datatype is None else Literal(text, datatype)
        if datatype is not None:
            raise ValueError(f"the variable {text} has a datatype")
        # Number the variables so that rules differing only in variable names compare equal.
        return (Node if text in node_terms else Term)(
            f"v{var_ids.setdefault(text, len(var_ids))}"
        )

    patterns = [
        Pattern(parse_term(row.s), parse_term(row.p), parse_term(*row[2:]))
        for row in (head, *body)
    ]
    return Rule(patterns[0], tuple(patterns[1:]))
