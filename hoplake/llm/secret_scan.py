"""Secret detection using pattern matching and token efficiency.

A BPE vocabulary encodes natural language and code at three or four characters per token, but has no
long tokens for random strings. A long run of key-like characters with only one or two characters
per token is therefore treated as a secret, unless it is a digest or an id in a known format, which
are equally high-entropy but public. Rows are processed independently, with no shuffle.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column

from hoplake.llm.spans import Span, replace_non_ascii, find_spans, mask_spans
from hoplake.llm.vocabulary import Vocabulary

# These kinds are detected by pattern alone; the "random" kind uses the token-efficiency test.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([a-z0-9+/_.=-]+)"""
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
_KEY_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}

# Translating every key character to "k" turns a long run into a literal, which is many times faster to search for.
_KEY_CHARACTERS = (string.ascii_letters + string.digits + "+/_-").encode()
_KEY_CHARACTER_TRANSLATION = bytes.maketrans(
    _KEY_CHARACTERS, b"k" * len(_KEY_CHARACTERS)
)
_MIN_RUN_LENGTH = 20
_LONG_RUN = re.compile(b"k" * _MIN_RUN_LENGTH + b"k*={0,2}")

_DIGEST_NAME = r"(?:md5|sha-?(?:1|224|256|384|512)|blake[23][bs]?|checksum|digest|commit|etag|integrity)(?:sum)?"
_DIGEST_KEYWORD = re.compile(rf"\b{_DIGEST_NAME}\W{{1,4}}\Z", re.I)
_MAX_KEYWORD_LENGTH = 16
_KNOWN_FORMATS = re.compile(
    rf"""
      (?i:{_DIGEST_NAME})-.+                                        # a digest that names its algorithm
    | (?:0x)?(?i:[0-9a-f]{{32}}|[0-9a-f]{{40}}|[0-9a-f]{{56}}|[0-9a-f]{{64}}|[0-9a-f]{{96}}|[0-9a-f]{{128}})
    | [0-7][0-9A-HJKMNP-TV-Z]{{25}}                                 # a ULID
    | Qm[1-9A-HJ-NP-Za-km-z]{{44}}                                  # an IPFS content id
    """,
    re.X,
)
_UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.I)
_IDENTIFIER_PART = re.compile(
    r"[0-9]*+(?:[A-Z]++|[a-z]*+(?:[A-Z]{1,5}[a-z]{2,}+)*+[A-Z]{0,3})[0-9]*+"
)
_SEPARATOR = re.compile("[+/_-]")

# A run shorter than this after removing separators is mostly separators, such as a table border.
_MIN_JOINED_LENGTH = _MIN_RUN_LENGTH // 2


@dataclass(frozen=True)
class SecretScanner:
    """Detects assignments to names such as ``password``, cloud access keys, long hex strings and random strings.

    A run of 20 or more key characters is random if it averages at most ``max_chars_per_token`` under the
    vocabulary (preferably a tiktoken one). Random Base64 averages about 1.3; words and identifiers, 2.5
    or more. A run that looks like an identifier or path is tested without its separators, since each
    costs a token. UUIDs within a run are excluded from both its length and its token count.

    Within a kind the leftmost match takes precedence. Spans of different kinds may overlap, but a random
    span is omitted if others fully cover it. Texts are scanned in full, and null or empty text has no
    spans. The result depends only on the row's text, so duplicate rows get identical results.
    """

    vocabulary: Vocabulary
    max_chars_per_token: float = 1.9

    def spans(self, text: Column | str = "text") -> Column:
        """Return an array of ``kind``, ``start`` and ``end`` (code point offsets). Assignments include the name."""
        return find_spans(text, self.scan)

    def masked(self, text: Column | str = "text") -> Column:
        """Replace each span with a placeholder such as ``<RANDOM>``. Nulls are preserved."""
        return mask_spans(text, self.scan)

    def scan(self, text: str) -> list[Span]:
        """Return the secret spans in a text, sorted by start offset and then by kind (in ``KINDS`` order)."""
        text = replace_non_ascii(text)
        runs = [
            run.span()
            for run in _LONG_RUN.finditer(
                text.encode().translate(_KEY_CHARACTER_TRANSLATION)
            )
        ]
        spans = list(_find_pattern_spans(text, runs))
        covered = bytearray(len(text))
        for _, start, end in spans:
            covered[start:end] = b"\1" * (end - start)
        spans += [
            Span("random", *run)
            for run in runs
            if 0 in covered[slice(*run)] and self._is_random(text, *run)
        ]
        return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))

    def _is_random(self, text: str, start: int, end: int) -> bool:
        run = text[start:end].rstrip("=")
        if _KNOWN_FORMATS.fullmatch(run) or _DIGEST_KEYWORD.search(
            text, max(0, start - _MAX_KEYWORD_LENGTH), start
        ):
            return False
        run = _UUID.sub("", run)
        if len(run) < _MIN_RUN_LENGTH:
            return False
        parts = _SEPARATOR.split(run)
        if all(map(_IDENTIFIER_PART.fullmatch, parts)):
            run = "".join(parts)
        return (
            _MIN_JOINED_LENGTH
            <= len(run)
            <= self.max_chars_per_token * len(self.vocabulary.encode([run])[0])
        )


def _find_pattern_spans(text: str, long_runs: list[tuple[int, int]]) -> Iterator[Span]:
    for match in _ASSIGNMENT.finditer(text.lower()):
        if len(match[1]) >= _MIN_ASSIGNED_VALUE_LENGTH:
            yield Span("assign", *match.span())
    for run in long_runs:
        for kind, pattern in _KEY_PATTERNS.items():
            yield from (
                Span(kind, *match.span()) for match in pattern.finditer(text, *run)
            )
