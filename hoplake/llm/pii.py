"""PII detection and redaction using anchor expansion.

A single Aho-Corasick pass finds the anchors for every PII kind: at-signs, digits, URL schemes and
keywords such as "IBAN". A small parser per kind then expands from its anchor to the boundaries of
the value and validates it. Text without anchors is not rescanned and no parser revisits consumed
input, so runtime is linear in the text length. Rows are processed independently, with no shuffle.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

import ahocorasick
from pyspark.sql import Column

from hoplake.llm.spans import Span, replace_non_ascii, find_spans, mask_spans

# These kinds are detected by pattern alone, regardless of context.
PATTERN_KINDS = ("email", "ip", "card", "phone")


class Anchor(NamedTuple):
    """An anchor's position in a text. ``floor`` is the leftmost offset its parser may expand to."""

    text: str
    start: int
    end: int
    floor: int

    def reach_left(self, characters: str, position: int) -> int:
        """Return the start of the run of ``characters`` ending at ``position``, bounded by ``floor``."""
        while position > self.floor and self.text[position - 1] in characters:
            position -= 1
        return position


class ParseResult(NamedTuple):
    """The range a parser consumed. Scanning for its kind resumes at ``end`` even if the value is invalid."""

    start: int
    end: int
    valid: bool = True


type Parser = Callable[[Anchor], ParseResult | None]

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++", re.I)
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| dot | ?[\[({]dot[\])}] ?)[a-z0-9-]++)++", re.I
)
_URL_CREDENTIALS = re.compile(r"[\w.%+~-]++(?::[^\s/@]*+)?(?=@[\w\[])")
_HEX_GROUPS = re.compile(r"[0-9a-f:]*+", re.I)
_KEYWORD_SEPARATOR = re.compile(
    r"(?![a-z])[ .]{0,2}(?:(?:number|num|no|nr|id)\b)?(?: ?is\b)?[\s.:#=\"']{0,4}", re.I
)
_IBAN = re.compile(r"[a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30}", re.I)
_HOUSE_NUMBER_AND_STREET = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][A-Za-z?'.-]*|[0-9]+(?:st|nd|rd|th))){1,4}\Z"
)
_MAX_ADDRESS_LENGTH = 80


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn checksum."""
    digits = _extract_digits(value)
    if not 13 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def _is_iban(value: str) -> bool:
    """Check ISO 13616: with the first four characters moved to the end and letters as numbers, mod 97 must be 1."""
    compact = value.replace(" ", "")
    return (
        len(compact) >= 15
        and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_social_security_number(value: str) -> bool:
    return not re.match(r"000|666|9|...00|.....0000", _extract_digits(value))


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _make_anchored_parser(pattern: str, is_valid: Callable[[str], bool]) -> Parser:
    """Build a parser for values that start at their anchor."""
    match_at = re.compile(pattern).match

    def parse(anchor: Anchor) -> ParseResult | None:
        match = match_at(anchor.text, anchor.start)
        return match and ParseResult(*match.span(), is_valid(match[0]))

    return parse


def _match_after_keyword(anchor: Anchor, pattern: re.Pattern) -> re.Match | None:
    """Match the value after a keyword and a separator such as " no.: ", unless the keyword is inside another word."""
    if anchor.start and anchor.text[anchor.start - 1].isalpha():
        return None
    separator = _KEYWORD_SEPARATOR.match(anchor.text, anchor.end)
    return separator and pattern.match(anchor.text, separator.end())


def _make_keyword_parser(pattern: str, is_valid: Callable[[str], bool]) -> Parser:
    """Build a parser for values that follow a keyword."""
    compiled = re.compile(pattern, re.I)

    def parse(anchor: Anchor) -> ParseResult | None:
        match = _match_after_keyword(anchor, compiled)
        return match and ParseResult(*match.span(), is_valid(match[0]))

    return parse


def _parse_email_parts(
    anchor: Anchor, local_part_end: int, domain_pattern: re.Pattern
) -> ParseResult | None:
    start = anchor.reach_left(_LOCAL_PART_CHARACTERS, local_part_end)
    domain = domain_pattern.match(anchor.text, anchor.end)
    return (
        ParseResult(start, domain.end()) if domain and start < local_part_end else None
    )


def _parse_email(anchor: Anchor) -> ParseResult | None:
    return _parse_email_parts(anchor, anchor.start, _DOMAIN)


def _parse_obfuscated_email(anchor: Anchor) -> ParseResult | None:
    return _parse_email_parts(
        anchor, anchor.reach_left(" ", anchor.start), _OBFUSCATED_DOMAIN
    )


def _parse_url_credentials(anchor: Anchor) -> ParseResult | None:
    credentials = _URL_CREDENTIALS.match(anchor.text, anchor.end)
    return credentials and ParseResult(*credentials.span())


def _parse_ipv6(anchor: Anchor) -> ParseResult | None:
    """Parse a standalone IPv6 address. At least three groups are required, to exclude ``a::b`` in source code."""
    text = anchor.text
    start = anchor.reach_left(string.hexdigits, anchor.start)
    end = _HEX_GROUPS.match(text, anchor.end).end()
    groups = [group for group in text[start:end].split(":") if group]
    if (
        len(groups) < 3
        or text[start - 1 : start].isalnum()
        or text[end : end + 1].isalnum()
    ):
        return ParseResult(start, end, False)
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return ParseResult(start, end, False)
    return ParseResult(start, end)


def _parse_iban(anchor: Anchor) -> ParseResult | None:
    """Parse the longest prefix of groups with a valid checksum, since trailing words can look like IBAN groups."""
    match = _match_after_keyword(anchor, _IBAN)
    candidate = match[0] if match else ""
    while candidate and not _is_iban(candidate):
        candidate = candidate.rpartition(" ")[0]
    return (
        ParseResult(match.start(), match.start() + len(candidate))
        if candidate
        else None
    )


def _parse_street_address(anchor: Anchor) -> ParseResult | None:
    """Parse a house number and capitalised street name before a capitalised suffix such as "Street"."""
    text = anchor.text
    if text[anchor.start + 1].islower() or text[anchor.end : anchor.end + 1].isalnum():
        return None
    match = _HOUSE_NUMBER_AND_STREET.search(
        text, max(anchor.floor, anchor.start - _MAX_ADDRESS_LENGTH), anchor.start
    )
    return match and ParseResult(match.start(), anchor.end)


# Maps each PII kind to its lowercase anchors and its parser.
_RULES: dict[str, tuple[Sequence[str], Parser]] = {
    "email": (["@"], _parse_email),
    "ip": (
        string.digits,
        _make_anchored_parser(r"[0-9]++(?:(?:\.[0-9]++){3})?", _is_ip),
    ),
    "card": (string.digits, _make_anchored_parser(r"[0-9](?:[ -]?[0-9])++", _is_card)),
    "phone": (
        ["+"],
        _make_anchored_parser(
            r"\+[0-9][ ().0-9-]+[0-9]", _make_digit_count_validator(9, 15)
        ),
    ),
    "spelt_email": (["[at]", "(at)", "{at}"], _parse_obfuscated_email),
    "url_login": (["://"], _parse_url_credentials),
    "ipv6": ([":"], _parse_ipv6),
    "local_phone": (
        ["tel", "telephone", "phone", "mobile", "fax"],
        _make_keyword_parser(
            r"\(?[0-9][ ()./0-9-]+[0-9]", _make_digit_count_validator(7, 15)
        ),
    ),
    "street_address": (
        [" street", " avenue", " road", " boulevard", " lane", " drive"],
        _parse_street_address,
    ),
    "iban": (["iban"], _parse_iban),
    "ssn": (
        ["ssn", "social security"],
        _make_keyword_parser(
            r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}\b", _is_social_security_number
        ),
    ),
    "account": (
        ["account", "acct", "routing", "passport"],
        _make_keyword_parser(
            r"[a-z]{0,3}[0-9](?:[ -]?[0-9])++\b", _make_digit_count_validator(6, 20)
        ),
    ),
}
KINDS = tuple(_RULES)


@cache
def _build_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for kind, (anchors, parse) in _RULES.items():
        for anchor in anchors:
            parsers_by_anchor[anchor].append((kind, parse))
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def scan_personal_data(text: str) -> list[Span]:
    """Return the PII spans in a text, sorted by kind (in ``KINDS`` order) and then by start offset."""
    text = replace_non_ascii(text)
    cursors = dict.fromkeys(KINDS, 0)
    spans = []
    for last_index, (length, parsers) in _build_automaton().iter(text.lower()):
        start = last_index + 1 - length
        for kind, parse in parsers:
            if start >= cursors[kind] and (
                result := parse(Anchor(text, start, last_index + 1, cursors[kind]))
            ):
                cursors[kind] = result.end
                if result.valid:
                    spans.append(Span(kind, result.start, result.end))
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


def find_pii_spans(text: Column | str = "text") -> Column:
    """Return the PII spans in each full text as an array of ``kind``, ``start`` and ``end`` (code point offsets).

    Within a kind the leftmost match takes precedence, and a match that fails validation is dropped
    without retrying its substrings. Spans of different kinds may overlap or coincide, and all are
    returned. Null or empty text has no spans. The result depends only on the row's text, so duplicate
    rows get identical results.
    """
    return find_spans(text, scan_personal_data)


def redact_pii(text: Column | str = "text") -> Column:
    """Replace each span from ``find_pii_spans`` with a placeholder such as ``<EMAIL>``. Nulls are preserved."""
    return mask_spans(text, scan_personal_data)
