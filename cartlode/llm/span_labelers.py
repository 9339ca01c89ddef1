"""Candidate PII span extraction and the weak-supervision labeling functions that vote on spans.

A labeling function returns 1 for PII, -1 for not PII, or 0 to abstain. Every search runs in time
linear in the text length, for any input.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "national_id", "address", "name")

# Gazetteers: common given and family names in English, German, French and Spanish, street
# suffixes, capitalised words that are not part of a person's name, and card issuer prefixes.
_GIVEN_NAMES = frozenset(
    """alice andreas anna antonio barbara carlos carmen charles claire daniel david elizabeth emily
    emma francisco hans isabel jacques james jane javier jean jennifer jessica john josé joseph juan
    julia jürgen karen klaus laura linda lisa luis manuel maria marie mary michael michel monika
    nathalie patricia paul peter philippe pierre richard robert sabine sarah sophie stefan susan
    thomas ursula william wolfgang""".split()
)
_FAMILY_NAMES = frozenset(
    """anderson becker bernard brown clark davis doe dubois dupont durand fernández fischer garcia
    garcía gonzález harris hernández hoffmann jackson johnson jones laurent lee lefebvre lópez
    martin martínez meyer miller moore moreau müller pérez petit robinson rodríguez sánchez schmidt
    schneider schulz smith taylor thompson wagner walker weber williams wilson""".split()
)
_STREET_WORDS = frozenset(
    "ave avenue blvd boulevard court drive lane place rd road square street terrace way".split()
)
_OTHER_CAPITALISED = frozenset(
    """a bank city college company contact corporation das dear der die dr el general hello herr inc
    institute la le les license limited los ltd mr mrs ms national new north public saint school
    south states street the this united university version""".split()
)
_ISSUER_PREFIXES = (
    "34",
    "35",
    "36",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)

# Context words preceding a span: positive cues per PII kind, and negative cues for numeric kinds.
_CUES = {
    "email": frozenset("contact correo courriel email mail reach write".split()),
    "ip": frozenset("address client connected host ip login server".split()),
    "card": frozenset(
        "amex card carte credit kreditkarte mastercard tarjeta visa".split()
    ),
    "phone": frozenset(
        "call cell fax mobile phone tel telefon teléfono téléphone".split()
    ),
    "national_id": frozenset("security social ssn taxpayer".split()),
    "address": frozenset("address deliver lives living resides ship".split()),
    "name": frozenset(
        "dear dr frau herr madame monsieur mr mrs ms name señor señora".split()
    ),
}
_NEGATIVE_CUES = frozenset(
    "build doi invoice isbn order release serial sku version".split()
)

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile("[0-9]")
# The lookbehind skips start positions inside a number, which would only retry a failed match.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CAPITAL = "[A-ZÀ-ÖØ-Þ]"
_SMALL = "[a-zß-öø-ÿ]"
_NAME = re.compile(
    rf"{_CAPITAL}(?<!\w.){_SMALL}{{1,20}}(?=( {_CAPITAL}{_SMALL}{{1,20}})\b)"
)
_OBFUSCATED_DOMAIN = re.compile(
    r"[\[(]at[\])] ?[\w-]{1,63}(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63}){1,8}"
)
# These also catch numbers that the validated patterns miss by greedily matching into the next one.
_NUMBER_REGEXES = {
    "card": r"[0-9](?<![0-9-].)[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
    "phone": r"[(0-9](?<![0-9(].)[0-9]{1,4}\)?(?:[ ./-][0-9]{2,8}){1,4}(?![0-9])",
    "national_id": r"[0-9](?<![0-9]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9])",
    "address": rf"[0-9](?<![\w.-].)[0-9]{{0,4}}(?: {_CAPITAL}{_SMALL}{{1,20}}\b){{2,4}}",
}
_NUMBER_PATTERNS = {kind: re.compile(regex) for kind, regex in _NUMBER_REGEXES.items()}
_STANDARD_FORMATS = {
    "email": re.compile(r".+\W[A-Za-z]{2,6}"),
    "ip": re.compile(r"(?:(?:0|[1-9][0-9]{0,2})(?:\.|$)){4}"),
    "card": re.compile(
        r"[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})"
    ),
    "phone": re.compile(
        r"\+.+|(?:\([0-9]{3}\) |[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}|0[1-9].{8,13}"
    ),
    "national_id": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
}
_WORD = re.compile(r"\w+")
_CONTEXT_CHARACTERS = 40
_CONTEXT_WORDS = 4


class Candidate(NamedTuple):
    """A span (in code points) and its context. `certain` means it matched a validated pattern."""

    kind: str
    start: int
    end: int
    certain: bool
    text: str
    before: str
    after: str

    def words(self) -> list[str]:
        return _WORD.findall(self.text.lower())

    def words_before(self) -> list[str]:
        return _WORD.findall(self.before.lower())[-_CONTEXT_WORDS:]

    def votes(self) -> list[int]:
        return [labeler(self) for labeler in LABELERS]


def candidates(text: str) -> list[Candidate]:
    """Return all `certain` spans and any others not contained in one, sorted by start and kind."""
    spans = sorted(
        set(_spans(text)), key=lambda span: (span[1], -span[2], not span[3], span[0])
    )
    results, max_certain_end = [], 0
    for kind, start, end, certain in spans:
        if certain or end > max_certain_end:
            before = text[max(0, start - _CONTEXT_CHARACTERS) : start]
            after = text[end : end + _CONTEXT_CHARACTERS]
            results.append(
                Candidate(kind, start, end, certain, text[start:end], before, after)
            )
        max_certain_end = max(max_certain_end, end * certain)
    return sorted(
        results, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _spans(text: str) -> Iterator[tuple[str, int, int, bool]]:
    if "@" in text:
        yield from (
            ("email", *span, True) for span in _find_email_spans(_DOMAIN, text, "")
        )
    if "at]" in text or "at)" in text:
        yield from (
            ("email", *span, False)
            for span in _find_email_spans(_OBFUSCATED_DOMAIN, text, " ")
        )
    yield from (
        ("name", match.start(), match.end(1), False) for match in _NAME.finditer(text)
    )
    if not _DIGIT.search(text):
        return
    for kind, pattern in (
        ("ip", _IP),
        ("card", _CARD),
        ("phone", _PHONE),
        *_NUMBER_PATTERNS.items(),
    ):
        for match in pattern.finditer(text):
            if len(_extract_digits(match[0])) >= {"card": 13, "phone": 7}.get(kind, 0):
                certain = pattern in (_IP, _CARD, _PHONE) and _is_valid(kind, match[0])
                yield kind, *match.span(), certain


def _find_email_spans(
    domain_pattern: re.Pattern, text: str, separator: str
) -> Iterator[tuple[int, int]]:
    """Yield leftmost, non-overlapping email spans by scanning backwards from each domain match."""
    search_start = 0
    for match in domain_pattern.finditer(text):
        prefix = text[search_start : match.start()].removesuffix(separator)
        local_part_start = len(prefix.rstrip(_LOCAL_PART_CHARS))
        if local_part_start < len(prefix):
            yield search_start + local_part_start, match.end()
        search_start = match.end() if local_part_start < len(prefix) else match.start()


def _extract_digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _is_valid(kind: str, text: str) -> bool:
    """Validate an IP address (octet range), phone number (length) or card (length, Luhn check)."""
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in text.split(".")]
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digits = _extract_digits(text)
    if kind == "phone":
        return 10 <= len(digits) <= 15
    luhn_terms = (int(digit) << i % 2 for i, digit in enumerate(reversed(digits)))
    return (
        14 <= len(digits) <= 19
        and sum(sum(divmod(n, 10)) for n in luhn_terms) % 10 == 0
    )


def usual_form(span: Candidate) -> int:
    pattern = _STANDARD_FORMATS.get(span.kind)
    return 0 if pattern is None else 1 if pattern.fullmatch(span.text) else -1


def valid_number(span: Candidate) -> int:
    if span.kind not in ("ip", "card", "phone"):
        return 0
    return 1 if _is_valid(span.kind, span.text) else -1


def inside_longer_token(span: Candidate) -> int:
    return -bool(
        re.search(r"\w[./-]?\Z", span.before[-2:]) or re.match(r"[./-]?\w", span.after)
    )


def known_beginning(span: Candidate) -> int:
    if span.kind == "card":
        return 0 if _extract_digits(span.text).startswith(_ISSUER_PREFIXES) else -1
    return int(span.kind == "name" and span.words()[0] in _GIVEN_NAMES)


def known_ending(span: Candidate) -> int:
    gazetteer = {"name": _FAMILY_NAMES, "address": _STREET_WORDS}.get(span.kind, ())
    return int(span.words()[-1] in gazetteer)


def ordinary_word(span: Candidate) -> int:
    return -(span.kind == "name" and not _OTHER_CAPITALISED.isdisjoint(span.words()))


def cue_before(span: Candidate) -> int:
    return int(not _CUES[span.kind].isdisjoint(span.words_before()))


def counter_cue_before(span: Candidate) -> int:
    is_numeric = span.kind not in ("email", "name")
    return -(is_numeric and not _NEGATIVE_CUES.isdisjoint(span.words_before()[-2:]))


def capitals_explained(span: Candidate) -> int:
    """Vote against an unrecognised name that starts a sentence or only repeats a single word."""
    if (
        span.kind != "name"
        or known_beginning(span)
        or known_ending(span)
        or cue_before(span)
    ):
        return 0
    return -(span.before.rstrip(" ")[-1:] in ".!?\n" or len(set(span.words())) == 1)


LABELERS = (
    usual_form,
    valid_number,
    inside_longer_token,
    known_beginning,
    known_ending,
    ordinary_word,
    cue_before,
    counter_cue_before,
    capitals_explained,
)
