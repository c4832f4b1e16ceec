"""Schema validation rules for the event collection, and the SQL expressions that enforce them.

Rules check only field presence and types. Undeclared fields are allowed at every nesting level, and
a null in a required field is a type violation.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from shoptrail.functions.json_values import elements, has_type
from shoptrail.schemas import to_ddl


@dataclass(frozen=True)
class Rule:
    """Allowed types for a field. If ``elements`` is set, array elements must be objects that satisfy those rules."""

    types: tuple[str, ...]
    required: bool
    elements: Mapping[str, "Rule"] | None = None


Rules = Mapping[str, Rule]


def required(*types: str) -> Rule:
    """Create a rule for a required field."""
    return Rule(types, required=True)


def optional(*types: str, elements: Rules | None = None) -> Rule:
    """Create a rule for a field that may be missing or null."""
    return Rule((*types, "null"), required=False, elements=elements)


# Validation rules for selected product options, cart items and events.
OPTION_RULES = {
    "option_label": optional("string"),
    "option_id": optional("int", "string"),
    "value_label": optional("string"),
    "value_id": optional("int", "string"),
}
CART_ITEM_RULES = {
    "product_id": required("int", "string"),
    "amount": required("int"),
    "price": required("string"),
    "currency": required("string"),
    "option": optional("array", elements=OPTION_RULES),
}
EVENT_RULES = {
    "_id": required("objectId", "string"),
    "time_stamp": required("int", "long"),
    "ip": optional("string"),
    "user_agent": optional("string"),
    "resolution": optional("string"),
    "user_id_db": optional("string"),
    "device_id": optional("string"),
    "api_version": optional("string"),
    "store_id": optional("string"),
    "local_time": optional("string"),
    "show_recommendation": optional("string", "bool"),
    "current_url": required("string"),
    "referrer_url": optional("string"),
    "email_address": optional("string"),
    "recommendation": optional("bool"),
    "utm_source": optional("string", "bool"),
    "utm_medium": optional("string", "bool"),
    "collection": required("string"),
    "product_id": optional("string"),
    "option": optional("array", elements=OPTION_RULES),
    "cart_products": optional("array", elements=CART_ITEM_RULES),
}


def build_variant_schema(rules: Rules) -> str:
    """Build struct DDL with one variant per declared field. A field is SQL null only when it is missing."""
    return f"struct<{to_ddl(dict.fromkeys(rules, 'variant'))}>"


@dataclass(frozen=True)
class RuleCheck:
    """SQL builder that validates the struct ``fields``, typed by :func:`build_variant_schema`, against ``rules``.

    Violations are returned as arrays of ``struct<path, value>``, with a null value for missing fields.
    ``path`` is a SQL expression for the prefix of the reported paths.
    """

    rules: Rules
    fields: str
    tagged_longs: bool = False
    path: str = "''"
    depth: int = 0

    def passes(self) -> str:
        """Build a predicate that checks all rules recursively. It short-circuits without collecting violations."""
        checks = [self._field_passes(name) for name in self.rules]
        for name, child_check in self._arrays().items():
            lambda_sql = f"{self._element} -> {self._is_object(child_check)} AND {child_check.passes()}"
            checks.append(
                f"coalesce(forall({self._elements(name)}, {lambda_sql}), true)"
            )
        return " AND ".join(checks)

    def field_faults(self) -> str:
        """Build SQL that collects violations in the object's top-level fields."""
        violations = [
            f"if({self._field_passes(name)}, NULL, {_violation_struct(self._field_path(name), self._field(name))})"
            for name in self.rules
        ]
        return f"array_compact(array({', '.join(violations)}))"

    def element_faults(self) -> str:
        """Build SQL that recursively collects violations in arrays. A non-object element counts as one violation."""
        array_violations = []
        for name, child_check in self._arrays().items():
            nested_violations = (
                f"concat({child_check.field_faults()}, {child_check.element_faults()})"
            )
            type_violation = f"array({_violation_struct(self._element_path(name), f'{self._element}.value')})"
            lambda_sql = f"({self._element}, {self._index}) -> if({self._is_object(child_check)}, {nested_violations}, {type_violation})"
            array_violations.append(
                f"coalesce(flatten(transform({self._elements(name)}, {lambda_sql})), array())"
            )
        return (
            f"concat({', '.join(array_violations)})" if array_violations else "array()"
        )

    @property
    def _element(self) -> str:
        return f"element_{self.depth}"

    @property
    def _index(self) -> str:
        return f"index_{self.depth}"

    def _field(self, name: str) -> str:
        return f"{self.fields}.{name}"

    def _field_passes(self, name: str) -> str:
        rule, value = self.rules[name], self._field(name)
        return f"if({value} IS NULL, {not rule.required}, {has_type(value, rule.types, self.tagged_longs)})"

    def _elements(self, name: str) -> str:
        """Pair each array element's raw ``value`` with its declared ``fields``, so they are extracted only once."""
        fields_sql = (
            f"try_cast(value AS {build_variant_schema(self.rules[name].elements)})"
        )
        return f"transform({elements(self._field(name))}, value -> named_struct('value', value, 'fields', {fields_sql}))"

    def _is_object(self, child_check: "RuleCheck") -> str:
        """Check whether an element is an object. Finding any declared field skips the slower type check."""
        has_declared_field = f"coalesce({', '.join(map(child_check._field, child_check.rules))}) IS NOT NULL"
        return f"({has_declared_field} OR {has_type(f'{self._element}.value', ['object'], self.tagged_longs)})"

    def _field_path(self, name: str) -> str:
        return f"concat({self.path}, '{name}')"

    def _element_path(self, name: str) -> str:
        return f"concat({self._field_path(name)}, '[', {self._index}, ']')"

    def _arrays(self) -> dict[str, "RuleCheck"]:
        """Return a child ``RuleCheck`` for each array field that has element rules."""
        return {
            name: replace(
                self,
                rules=rule.elements,
                fields=f"{self._element}.fields",
                path=f"concat({self._element_path(name)}, '.')",
                depth=self.depth + 1,
            )
            for name, rule in self.rules.items()
            if rule.elements
        }


def _violation_struct(path: str, value: str) -> str:
    return f"named_struct('path', {path}, 'value', {value})"
