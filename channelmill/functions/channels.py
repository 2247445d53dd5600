"""Ordered rules that assign a marketing channel to a source/medium."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from channelmill.functions.columns import ColumnOrName, json_literal, let
from channelmill.functions.text import NOT_SET, fill_not_set, match_terms


@dataclass(frozen=True)
class Rule:
    """A rule that assigns `channel` to values matching `terms` under the given match `mode`."""

    number: int
    mode: str
    terms: tuple[str | None, ...]
    channel: str

    def matches(self, source_medium: ColumnOrName) -> Column:
        """Return whether this rule matches, regardless of rule precedence."""
        return match_terms(source_medium, self.terms, self.mode)


# Default match terms and channel labels, in order of precedence. Rule 5 intentionally uses the
# default label: it prevents values such as "whatsapp / paid" from matching later rules.
CRM_TOOLS = ("insider", "pushnews", "firebase")
DEFAULT_RULES = (
    Rule(1, "equals", (NOT_SET, "none"), "Not Set"),
    Rule(2, "any", ("(direct) / (none)",), "Direct"),
    Rule(3, "all", ("insider", "insite"), "Organic"),
    Rule(4, "any", CRM_TOOLS, "CRM"),
    Rule(5, "any", ("insite", "emkt", "whatsapp"), "Others"),
    Rule(6, "any", ("cpc", "display", "paid"), "Paid"),
    Rule(7, "any", ("organic",), "Organic"),
    Rule(8, "any", ("referral",), "Referral"),
    Rule(9, "any", ("blog",), "Blog"),
)
DEFAULT_CHANNEL = "Others"

# Rule lists up to this size are compiled to generated code. Longer lists would take more time to
# compile than to run, so they are evaluated as an array literal.
_MAX_COMPILED_RULES = 50
_RULE_LIST_TYPE = (
    "array<struct<number: bigint, mode: string, terms: array<string>, channel: string>>"
)


def channel_group(
    source_medium: ColumnOrName,
    rules: Sequence[Rule] = DEFAULT_RULES,
    default: str = DEFAULT_CHANNEL,
) -> Column:
    """Return the first matching rule's channel, treating null and empty values as `(not set)`."""
    return _first_match(source_medium, rules, "channel", default)


def winning_rule(
    source_medium: ColumnOrName, rules: Sequence[Rule] = DEFAULT_RULES
) -> Column:
    """Return the number of the first matching rule, or null if none matches."""
    return _first_match(source_medium, rules, "number")


def detect_crm_tool(source_medium: ColumnOrName) -> Column:
    """Return the first entry of `CRM_TOOLS` that the value contains, or null."""
    return F.coalesce(
        *(F.when(match_terms(source_medium, [tool], "any"), tool) for tool in CRM_TOOLS)
    )


def normalize_terms(terms: ColumnOrName) -> Column:
    """Lowercase a rule's terms and drop null and empty ones."""
    return F.transform(
        F.filter(terms, lambda term: term != ""), lambda term: F.lower(term)
    )


def find_first_matching_rule(
    source_medium: ColumnOrName, rules: ColumnOrName
) -> Column:
    """Return the first match in an array of rule structs with a `mode` and normalized `terms`."""

    def matches(text: Column, rule: Column) -> Column:
        mode, terms = rule["mode"], rule["terms"]
        return (F.size(terms) > 0) & (
            F.when(mode == "equals", F.array_contains(terms, text))
            .when(mode == "any", F.exists(terms, lambda term: text.contains(term)))
            .when(mode == "all", F.forall(terms, lambda term: text.contains(term)))
        )

    return let(
        F.lower(fill_not_set(source_medium)),
        lambda text: F.get(F.filter(rules, lambda rule: matches(text, rule)), 0),
    )


def _first_match(
    source_medium: ColumnOrName,
    rules: Sequence[Rule],
    field: str,
    default: str | None = None,
) -> Column:
    if len(rules) > _MAX_COMPILED_RULES:
        rule_dicts = [
            asdict(r) | {"terms": [term.lower() for term in r.terms if term]}
            for r in rules
        ]
        matched_rule = find_first_matching_rule(
            source_medium, json_literal(rule_dicts, _RULE_LIST_TYPE)
        )
        return F.coalesce(matched_rule[field], F.lit(default))
    filled_source_medium = fill_not_set(source_medium)
    case_expr = F.when(F.lit(False), None)
    for rule in rules:
        case_expr = case_expr.when(
            rule.matches(filled_source_medium), getattr(rule, field)
        )
    return case_expr.otherwise(default)
