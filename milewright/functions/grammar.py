"""Declarative grammar for transaction logs, so supporting a new dialect takes new rules rather than new code.

Patterns are Java regular expressions. They run with Unicode character classes and search the whole record.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace

# Regex patterns for the supported value formats.
DIGITS = r"\d+"
WORD = r"[\p{L}\p{N}_]+"
CODE = r"[A-Za-z0-9]+"
AIRPORT = r"[A-Z]{3}"
ISO_DATE = r"\d{4}-\d{2}-\d{2}"
REFERENCE = r"TXN-\d+-[A-Z]+"
PHRASE = r"[^,\n]+"
PHRASE_BEFORE_PIPE = r"[^,\n|]+"

# Marks a record as a correction of an earlier one. This is not a record delimiter.
CORRECTION_MARKER = "*RECORD MODIFIED*"

# Matches a label at the start of a line, even if no rule defines it. Group 1 captures the label.
LINE_LABEL = r"\A[ \t]*+([A-Za-z](?: *+[A-Za-z_-]++)*+)[ \t]*+[:=|]"


@dataclass(frozen=True)
class RecordDelimiter:
    """A record delimiter: ``phrase`` enclosed in ``fence``, matched case-insensitively anywhere in a line."""

    phrase: str
    fence: str
    padded: bool = True

    @property
    def usual_spelling(self) -> str:
        """The canonical form of the delimiter, as most senders write it."""
        return (" " if self.padded else "").join([self.fence, self.phrase, self.fence])


@dataclass(frozen=True)
class Rule:
    """An extraction rule that captures a value in group 1 of ``pattern``. Flag rules need no capture group.

    Labelled rules also store their ``label``, ``separators`` and value pattern (``form``) for use in audits.
    """

    pattern: str
    label: str | None = None
    ignore_case: bool = False
    separators: str = ""
    form: str = ""

    @property
    def regex(self) -> str:
        """The pattern prefixed with its inline flags."""
        return ("(?iU)" if self.ignore_case else "(?U)") + self.pattern


def build_labelled_rule(
    label: str,
    separators: str,
    value_pattern: str,
    *,
    gap: bool = True,
    ignore_case: bool = False,
) -> Rule:
    """Build a ``Label: value`` rule accepting any of ``separators``; ``gap`` allows whitespace before the separator."""
    gap_pattern = r"\s*" if gap else ""
    pattern = (
        rf"{re.escape(label)}{gap_pattern}[{re.escape(separators)}]\s*({value_pattern})"
    )
    return Rule(pattern, label, ignore_case, separators, value_pattern)


def prose(
    prefix: str, value_pattern: str, suffix: str = "", *, ignore_case: bool = False
) -> Rule:
    """Build a rule for a value in free text, preceded by the word ``prefix`` and optionally followed by ``suffix``."""
    parts = (re.escape(prefix), f"({value_pattern})", re.escape(suffix))
    return Rule(r"\s+".join(filter(None, parts)), ignore_case=ignore_case)


@dataclass(frozen=True)
class LogGrammar:
    """The delimiters and rules used to split logs into records and parse them.

    Rules for a field or attribute are tried in order. The attribute map lists attributes, then flags, as declared.
    """

    markers: tuple[RecordDelimiter, ...]
    fields: Mapping[str, tuple[Rule, ...]]
    attributes: Mapping[str, tuple[Rule, ...]]
    flags: Mapping[str, Rule]

    @property
    def rules(self) -> list[Rule]:
        """All field, attribute and flag rules."""
        value_rules = [
            rule
            for rules in (*self.fields.values(), *self.attributes.values())
            for rule in rules
        ]
        return [*value_rules, *self.flags.values()]

    @property
    def marker_regex(self) -> str:
        """A pattern that matches any record delimiter.

        It starts with a character class of the delimiters' first characters. The regex engine scans for that several
        times faster than it can try an alternation at every position.
        """
        alternatives = []
        for marker in self.markers:
            first, rest, phrase = map(
                re.escape, (marker.fence[0], marker.fence[1:], marker.phrase)
            )
            pad = r"\s*" if marker.padded else ""
            alternatives.append(f"(?<={first}){rest}{pad}{phrase}{pad}{first}{rest}")
        first_chars = re.escape(
            "".join(sorted({marker.fence[0] for marker in self.markers}))
        )
        return f"[{first_chars}](?iU:{'|'.join(alternatives)})"

    def extended(
        self,
        fields: Mapping[str, Rule] | None = None,
        attributes: Mapping[str, Rule] | None = None,
    ) -> "LogGrammar":
        """Return a copy with the given rules appended as fallbacks, so values that already parse are unchanged."""
        if unknown_fields := dict(fields or {}).keys() - self.fields.keys():
            raise ValueError(f"No such field: {', '.join(sorted(unknown_fields))}")

        def merge_rules(
            rules: Mapping[str, tuple[Rule, ...]], new_rules: Mapping[str, Rule] | None
        ) -> dict:
            return {
                **rules,
                **{
                    name: (*rules.get(name, ()), rule)
                    for name, rule in (new_rules or {}).items()
                },
            }

        return replace(
            self,
            fields=merge_rules(self.fields, fields),
            attributes=merge_rules(self.attributes, attributes),
        )


# The delimiters, labels, separators and value formats used by current senders.
STANDARD_GRAMMAR = LogGrammar(
    markers=(
        RecordDelimiter("End of Transaction", "---"),
        RecordDelimiter("Loyalty Transaction Log Start", "---"),
        RecordDelimiter("PARTIAL DATA", "*", padded=False),
    ),
    fields={
        "customer_id": (
            build_labelled_rule("Customer ID", "=:", DIGITS),
            prose("Customer", DIGITS),
        ),
        "flight_no": (
            build_labelled_rule("Flight No", "=:", CODE, gap=False, ignore_case=True),
            prose("flight", CODE, ignore_case=True),
        ),
        "departure": (build_labelled_rule("Departure", "=:", AIRPORT, gap=False),),
        "arrival": (build_labelled_rule("Arrival", "=:", AIRPORT, gap=False),),
        "transaction_date": (
            build_labelled_rule("Date", "=:", ISO_DATE, gap=False),
            prose("on", ISO_DATE),
        ),
        "earned_points": (
            build_labelled_rule(
                "Earned Points", "=:", DIGITS, gap=False, ignore_case=True
            ),
            prose("Earned", DIGITS, "points", ignore_case=True),
        ),
        "transaction_ref": (
            build_labelled_rule("Transaction Ref", "=:", REFERENCE, gap=False),
            build_labelled_rule("TXREF", "=", REFERENCE),
        ),
        "channel": (
            build_labelled_rule("Channel", "=:", WORD, gap=False),
            build_labelled_rule("Source", "=", WORD),
        ),
    },
    attributes={
        "tier_status": (build_labelled_rule("Tier Status", ":", WORD),),
        "additional_miles": (build_labelled_rule("Additional Miles", "=", DIGITS),),
        "special_request": (build_labelled_rule("Special Request", ":", PHRASE),),
        "seat_location": (build_labelled_rule("Seat Location", ":", PHRASE),),
        "co_branded_card": (build_labelled_rule("Co-branded Card Used", ":", WORD),),
        "booking_class": (build_labelled_rule("Booking Class", ":", PHRASE),),
        "fare_paid": (build_labelled_rule("Fare Paid", "=", PHRASE),),
        "miles_multiplier": (build_labelled_rule("Miles Multiplier", ":", PHRASE),),
        "special_service": (
            build_labelled_rule("Special_Service_Request", ":", PHRASE),
        ),
        "premium_membership": (build_labelled_rule("Premium Membership", "=", WORD),),
        "seat_changed": (build_labelled_rule("Seat Changed", ":", PHRASE),),
        "wifi_package": (build_labelled_rule("WiFi Package", "|", PHRASE),),
        "feedback_rating": (build_labelled_rule("Feedback Rating", ":", PHRASE),),
        "partner": (build_labelled_rule("PARTNER", ":", PHRASE_BEFORE_PIPE),),
        "booking_notes": (build_labelled_rule("Booking Notes", ":", PHRASE),),
        "status_match": (build_labelled_rule("Status Match Request", "|", PHRASE),),
        "agent_comment": (build_labelled_rule("Agent Comment", ":", PHRASE),),
    },
    flags={
        "lounge_access": Rule(r"lounge access\s*\."),
        "anniversary_bonus": Rule("anniversary bonus"),
    },
)

# Rules for senders that use the "Card Holder" and "Receipt" labels, and for routes written in free text.
DIALECT_RULES = {
    "customer_id": build_labelled_rule("Card Holder", "=:", DIGITS),
    "departure": Rule(rf"from\s+({AIRPORT})\s+to\s+{AIRPORT}"),
    "arrival": Rule(rf"from\s+{AIRPORT}\s+to\s+({AIRPORT})"),
    "transaction_ref": build_labelled_rule("Receipt", "=:", REFERENCE, gap=False),
}
