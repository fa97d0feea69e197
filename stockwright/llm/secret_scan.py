"""Detect and redact credentials in text.

Regexes match the common formats. Keys in unknown formats are detected with a tokenizer: its vocabulary
consists of fragments of real words and names, so a random string needs far more tokens per character.
Digests and identifiers also look random, so they are excluded before that check. No shuffle is
required.
"""

import base64
import re
from collections.abc import Iterator
from functools import partial
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from stockwright.llm.arrays import records
from stockwright.llm.batches import with_kernel_columns, sanitize_utf8
from stockwright.llm.documents import wrap_rows, unwrap_rows

MAX_CHARS_PER_TOKEN = 1.9
REDACTION = "[REDACTED]"

# Maps each kind to (regex, minimum secret length). The full match is the finding and the capture group
# is the secret. Findings with the same start are reported in this order. Matches of the last kind must
# also pass the characters-per-token check.
PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
    "random": (r"([A-Za-z0-9+/_-]{16,}={0,2})", 16),
}
BASE_KINDS = ("assign", "access", "hex")

# Pre-tokenization regex for byte-level BPE rank files, applied before the merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BENIGN_VALUE_PATTERN = re.compile(
    r"""sha(?:1|256|384|512)-.+                                  # subresource integrity
      | (?<![A-Za-z0-9])(?:
            [0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}  # UUID
          | (?:0x)?(?:[0-9A-Fa-f]{8}){4,16}                       # MD5 to SHA-512
          | [0-7][0-9A-HJKMNP-TV-Z]{25}                           # ULID
        )(?![A-Za-z0-9])""",
    re.VERBOSE,
)
_IDENTIFIER_PART = re.compile(r"(?:[A-Z]+|[a-z]*(?:[A-Z][a-z]{2,})*)[0-9]*|.{1,3}")
_LONG_SINGLE_CASE = re.compile(r"[a-z]{16}|^(?=.{16})(?:[a-z]+|[A-Z]+)[0-9]*$")
_MIN_DISTINCT_CHARS = (
    8  # 16 random letters rarely have fewer, but gene sequences and elongated words do
)
_IDENTIFIER_SEPARATOR = re.compile(r"[/_+=-]")
_DIGEST_LABEL = re.compile(
    r"(?i)(?:base64,|(?:md5|sha-?[0-9]+|checksum|digest|etag|h1)\W{1,4})$"
)
_LABEL_LOOKBEHIND_CHARS = 16
_FINDINGS_SCHEMA = (
    "secrets ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>, redacted STRING"
)


def _is_identifier_part(part: str) -> bool:
    """Return whether ``part`` looks like a segment of an identifier.

    A regex cannot tell whether a long single-case string is a word, so those are left to the tokenizer.
    """
    if not _IDENTIFIER_PART.fullmatch(part):
        return False
    return len(set(part)) < _MIN_DISTINCT_CHARS or not _LONG_SINGLE_CASE.search(part)


def is_digest_or_identifier(candidate: str, preceding: str = "") -> bool:
    """Return whether a string is labelled as a digest or has only digests, numbers and short words."""
    parts = _IDENTIFIER_SEPARATOR.split(_BENIGN_VALUE_PATTERN.sub("", candidate))
    return bool(_DIGEST_LABEL.search(preceding)) or all(map(_is_identifier_part, parts))


class _SecretScanner:
    def __init__(self, rank_data: bytes, max_chars_per_token: float, replacement: str):
        entries = map(bytes.split, rank_data.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = Encoding(
            "scan", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._max_chars_per_token = max_chars_per_token
        self._replacement = replacement

    def _looks_random(self, text: str, start: int, end: int) -> bool:
        candidate = text[start:end]
        if is_digest_or_identifier(
            candidate, text[max(start - _LABEL_LOOKBEHIND_CHARS, 0) : start]
        ):
            return False
        return len(candidate) <= self._max_chars_per_token * len(
            self._encoding.encode_ordinary(candidate)
        )

    def _scan(self, text: str, kinds: list[str]) -> Iterator[tuple[str, int, int, int]]:
        """Yield (kind, start, end, secret start) for each finding."""
        is_covered = np.zeros(len(text), bool)
        for kind in kinds:
            pattern, min_length = PATTERNS[kind]
            for match in re.finditer(pattern, text, re.ASCII):
                start, end = match.span(1)
                if (
                    end - start < min_length
                    or kind not in BASE_KINDS
                    and is_covered[start:end].all()
                ):
                    continue
                if kind in BASE_KINDS or self._looks_random(text, start, end):
                    is_covered[start:end] = True
                    yield kind, match.start(), end, start

    def _redact(self, text: str, spans: list[tuple[int, int]]) -> str:
        parts, cursor = [], 0
        for start, end in sorted(spans):
            if start >= cursor:
                parts += [text[cursor:start], self._replacement]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        # Prefilter with Arrow's vectorized regex so that only matching texts are scanned for spans.
        masks = [
            pc.match_substring_regex(texts, pattern) for pattern, _ in PATTERNS.values()
        ]
        has_kind = np.column_stack(
            [mask.fill_null(False).to_numpy(False) for mask in masks]
        )
        findings = [[]] * len(texts)
        redacted = [None] * len(texts)
        for row in np.flatnonzero(has_kind.any(axis=1)):
            text = texts[row].as_py()
            kinds = list(compress(PATTERNS, has_kind[row]))
            if matches := sorted(
                self._scan(text, kinds), key=lambda finding: finding[1]
            ):
                findings[row] = [(kind, start, end) for kind, start, end, _ in matches]
                redacted[row] = self._redact(
                    text, [(start, end) for *_, end, start in matches]
                )
        finding_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        return records(
            secrets=pa.array(findings, pa.list_(finding_type)),
            redacted=pa.array(redacted, pa.string()),
        )


def find_secrets(
    docs: DataFrame,
    rank_file: str,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    replacement: str = REDACTION,
) -> DataFrame:
    """Scan ``text`` for credentials and add ``secrets`` and ``redacted`` columns to ``docs``.

    ``secrets`` lists the (kind, start, end) of each finding, sorted by start. Offsets are in code
    points and the end is exclusive. The kinds, whose findings may overlap, are:

    - ``assign``: an assignment, from a name such as password to the end of its value.
    - ``access``: a cloud access key.
    - ``hex``: a long lowercase hex string.
    - ``random``: any string of 16 or more characters that is not covered by the secrets above and has
      at most ``max_chars_per_token`` under the tiktoken vocabulary in ``rank_file``. This includes
      single-case strings with eight or more distinct characters, so a very unusual long word can be a
      false positive.

    ``redacted`` is the text with one ``replacement`` per secret, merging overlaps, or null if there are
    no findings. For an assignment, only the value is redacted and the name is preserved.

    Null or empty text has no findings, and texts are never truncated. Rows are scanned independently,
    so duplicate rows, null ids and empty input are supported. Existing ``secrets`` and ``redacted``
    columns are overwritten; all other columns are preserved.
    """
    make_scanner = partial(
        _SecretScanner, Path(rank_file).read_bytes(), max_chars_per_token, replacement
    )
    return with_kernel_columns(docs, [sanitize_utf8()], make_scanner, _FINDINGS_SCHEMA)


def redact_secrets(
    docs: DataFrame, rank_file: str, replacement: str = REDACTION, **kwargs
) -> DataFrame:
    """Redact the secrets that :func:`find_secrets` detects in ``text``, keeping all rows and columns."""
    scanned_docs = find_secrets(
        wrap_rows(docs, "text"), rank_file, replacement=replacement, **kwargs
    )
    return unwrap_rows(scanned_docs, F.coalesce("redacted", "original.text"))
