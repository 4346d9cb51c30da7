"""Scan a single text for PII, producing rule-based matches and candidate spans with weak labeler votes.

Offsets are in code points, and end offsets are exclusive. Every search runs in time linear in the text length.
"""

import re
import string
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
# Prior accuracy of each labeler, in vote order.
LABELERS = {
    "pattern": 0.9,
    "checksum": 0.98,
    "gazetteer": 0.85,
    "cue": 0.85,
    "counter_cue": 0.97,
}
NUM_FEATURES = 2**16

_EMAIL_LOCAL = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@([A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9][0-9]*(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_LETTERS = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARS, _CONTEXT_WORDS = 60, 4

# Common given and family names in English, German, French and Spanish.
_NAMES = """
    alice ana andrea andreas anna anne antonio barbara bob camille carlos carmen charles claire daniel david elena
    elizabeth emily emma francisco hans helen isabel jacques james jane javier jean jennifer john jose josé juan julia
    klaus laura linda lucia luis manuel maria marie mary michael michel miguel monika nicolas olivia patricia paul
    pedro peter petra philippe pierre richard robert sabine sarah sofia sophie stefan susan thomas ursula william
    becker bernard brown davis dubois dupont durand fernandez fischer garcia garcía gonzalez johnson jones lopez
    martin martinez meyer miller moreau müller rodriguez sanchez schmidt schneider smith taylor wagner weber wilson
"""
# Capitalised words that indicate a place, an organisation or the start of a sentence rather than a person.
_NOT_NAMES = """
    airport avenue bank church city college company county hospital hotel inc lake ltd new north river road saint san
    school south states street the this united university
"""
_STREETS = "allee ave avenida avenue blvd boulevard calle drive lane platz rd road rue st strasse straße street weg"
# Words indicating that the following number or code is a non-personal identifier.
_COUNTER_CUES = "checksum commit hash invoice isbn item md order part serial sha sku ticket tracking version"


class Span(NamedTuple):
    """A text span that contains PII."""

    kind: str
    start: int
    end: int


class Candidate(NamedTuple):
    """A possible PII span with each labeler's vote (1, -1, or 0 to abstain) and its hashed features."""

    kind: str
    start: int
    end: int
    votes: list[int]
    features: list[int]


class _PiiKind:
    """Candidate regex and labeler rules for one kind of PII. Word lists are whitespace-separated strings."""

    def __init__(
        self,
        name: str,
        candidate_pattern: str,
        cues: str,
        typical: str | None = None,
        untypical: str | None = None,
        checksum: Callable[[str], bool] | None = None,
        listed: str = "",
        excluded: str = "",
        needs: re.Pattern | None = _DIGIT,
    ):
        self.name = name
        self.candidate = re.compile(candidate_pattern)
        self.checksum = checksum
        self.needs = needs
        self.typical, self.untypical = (
            re.compile(pattern or "(?!)") for pattern in (typical, untypical)
        )
        self.cues, self.listed, self.excluded = (
            set(words.split()) for words in (cues, listed, excluded)
        )
        self.counter_cues = set(_COUNTER_CUES.split())

    def votes(self, value: str, words: list[str], left_context: list[str]) -> list[int]:
        """Return each labeler's vote on a value, given its words and the words preceding it."""
        return [
            (
                1
                if self.typical.fullmatch(value)
                else -bool(self.untypical.fullmatch(value))
            ),
            0 if self.checksum is None else 1 if self.checksum(value) else -1,
            (
                int(not self.listed.isdisjoint(words))
                if self.excluded.isdisjoint(words)
                else -1
            ),
            int(not self.cues.isdisjoint(left_context)),
            -(not self.counter_cues.isdisjoint(left_context[-2:])),
        ]


def _passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled_sum) % 10 == 0


def _passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


_TITLES = (
    "dear dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra"
)
_NAME_PART = r"[A-ZÀ-Ý][a-zß-ÿ]{1,30}"
_NOT_A_TITLE = "".join(rf"(?<!\b{title.capitalize()})" for title in _TITLES.split())
_OBFUSCATED_AT = r"[\[({](?:at|AT)[\])}]"

_PII_KINDS = (
    _PiiKind(
        "person",
        rf"[A-ZÀ-Ý](?<!\w.)[a-zß-ÿ]{{1,30}}(?= [A-ZÀ-Ý]){_NOT_A_TITLE}(?: {_NAME_PART}){{1,2}}\b",
        cues=f"{_TITLES} name named nom nombre patient regards signed sincerely",
        listed=_NAMES,
        excluded=_NOT_NAMES,
        needs=None,
    ),
    _PiiKind(
        "address",
        rf"\b[0-9]{{1,5}},? (?:rue |avenue |calle )?{_NAME_PART}(?: {_NAME_PART}){{0,3}}\b",
        cues="address adresse anschrift dirección domicilio habite live lives resides wohnt",
        untypical=r"(?:19|20)[0-9]{2}\W+\w+",
        listed=_STREETS,
    ),
    _PiiKind(
        "birth_date",
        r"\b(?:[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}|[0-9]{1,2}\.? [^\W\d]{3,10} [0-9]{4})\b",
        cues="birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance né née",
    ),
    _PiiKind(
        "national_id",
        r"(?<![\w-])[0-9]{3}[- ]?[0-9]{2}[- ]?[0-9]{4}(?![\w-])",
        cues="passport security ssn taxpayer",
        typical=r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
        untypical=r"(?:000|666).*",
    ),
    _PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        cues="account compte cuenta iban konto",
        checksum=_passes_mod_97,
    ),
    _PiiKind(
        "account",
        r"(?<![\w-])[0-9](?:[ -]?[0-9]){7,18}(?![\w-])",
        cues="account acct card carte compte cuenta konto kontonummer kreditkarte tarjeta",
        untypical=r"([0-9])(?:[ -]?\1)+|[0-9]{4}-[0-9]{2}-[0-9]{2}",
    ),
    _PiiKind(
        "local_phone",
        r"(?<![\w.+-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}(?![\w-])",
        cues="call cell fax handy mobile móvil phone tel telefon telephone teléfono tél téléphone",
        typical=r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}|0[1-9](?:[ .][0-9]{2}){4}",
        untypical=r".{0,7}|[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}",
    ),
    _PiiKind(
        "spelled_email",
        rf"(?<![\w.+-])[\w.+-]{{1,64}} ?{_OBFUSCATED_AT} ?[\w-]{{1,63}}(?:(?:\.| ?[\[({{](?:dot|DOT)[\])}}] ?)[\w-]+)+",
        cues="contact correo courriel email mail write",
        typical=r".*\W[a-z]{2,6}",
        needs=re.compile(_OBFUSCATED_AT),
    ),
    _PiiKind(
        "secret",
        r"(?a)(?<![\w+/-])(?=[\w+/-]{20})(?=[\w+/-]*[0-9])(?=[\w+/-]*[A-Za-z])[\w+/-]+={0,2}",
        cues="apikey bearer credential key passwd password secret token",
        typical=r"AKIA[A-Z0-9]{16}|gh[pousr]_\w+|[sr]k[-_].+|xox[abprs]-.+|AIza.+",
        untypical=r"[a-z0-9]{1,12}(?:[-/_][a-z0-9]{1,12})+",
    ),
)


def scan(text: str) -> tuple[list[Span], list[Candidate]]:
    """Return the rule-based spans, ordered by kind and then start, and the candidates that overlap none of them."""
    prefilter_hits = {
        None: True,
        **{
            pattern: pattern.search(text)
            for pattern in {kind.needs for kind in _PII_KINDS} - {None}
        },
    }
    rule_spans = [
        *_find_emails(text),
        *(_find_numeric_pii(text) if prefilter_hits[_DIGIT] else ()),
    ]
    covered = bytearray(len(text))
    for _, start, end in rule_spans:
        covered[start:end] = b"\1" * (end - start)
    matches = (
        (kind, match)
        for kind in _PII_KINDS
        if prefilter_hits[kind.needs]
        for match in kind.candidate.finditer(text)
    )
    return rule_spans, [
        _build_candidate(kind, match)
        for kind, match in matches
        if covered.find(1, *match.span()) < 0
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by expanding from each @, since trying every start position takes quadratic time on a long word."""
    search_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL)
        )
        is_address = domain[1] and start < domain.start()
        if is_address:
            yield Span("email", start, domain.end())
        search_start = domain.end() if is_address else domain.start() + 1


def _find_numeric_pii(text: str) -> Iterator[Span]:
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if 13 <= len(
            digits := match[0].replace(" ", "").replace("-", "")
        ) <= 19 and _passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            yield Span("phone", *match.span())


def _build_candidate(kind: _PiiKind, match: re.Match) -> Candidate:
    text, (start, end) = match.string, match.span()
    words = _LETTERS.findall(match[0].lower())
    left_context = _LETTERS.findall(
        text[max(0, start - _CONTEXT_CHARS) : start].lower()
    )[-_CONTEXT_WORDS:]
    right_context = _LETTERS.findall(text[end : end + _CONTEXT_CHARS].lower())[:1]
    shape = re.sub(r"[0-9]", "9", _LETTERS.sub("a", match[0]))[:24]
    features = [
        f"shape {shape}",
        f"first {words[:1]}",
        f"after {right_context}",
        *(f"before {word}" for word in set(left_context)),
    ]
    feature_indices = sorted(
        zlib.crc32(f"{kind.name} {feature}".encode()) % NUM_FEATURES
        for feature in features
    )
    return Candidate(
        kind.name,
        start,
        end,
        kind.votes(match[0], words, left_context),
        feature_indices,
    )
