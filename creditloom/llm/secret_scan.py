"""Detect and redact credentials in text, including those inside nested encodings."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sql import quote
from creditloom.llm.batches import Columns, annotate, temp_column_name
from creditloom.llm.encoded_layers import ENCODED_PATTERN, decode_layers

OPAQUE = "opaque"
MASK = "[REDACTED]"
# Decoded size limit per text: BUDGET_BYTES plus BUDGET_FACTOR times the input size in bytes.
BUDGET_BYTES, BUDGET_FACTOR = 32 * 2**20, 16


class Rule(NamedTuple):
    """A detection rule: the last capture group of ``pattern`` is a secret if it has at least ``shortest`` characters.

    The pattern must be valid for both Python and RE2, and match ASCII within one line. With ``whole_match`` the span
    also covers the rest of the match, such as the name in front of an assigned value.
    """

    kind: str
    pattern: re.Pattern
    shortest: int
    whole_match: bool = False


RULES = (
    Rule(
        "assign",
        re.compile(
            rb"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
        ),
        12,
    ),
    Rule("access", re.compile(rb"(AKIA[A-Z0-9]+)"), 18),
    Rule("hex", re.compile(rb"([0-9a-f]{16,})"), 16),
)


class Secret(NamedTuple):
    """A secret detected at code points ``start:end`` of a text, with its encoding layers listed outermost first."""

    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]


def find_secrets(
    docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add a ``secrets`` column listing every ``Secret`` in the text, sorted by start offset and then rule order.

    The raw text is scanned first, then rescanned after decoding each URL, Unicode, base64 or compression layer.
    A secret inside compressed data spans all of that data. Content that exceeds the decoding budget, such as a
    decompression bomb, is reported in full as kind ``opaque`` rather than treated as clean.

    Null or empty text has no secrets, and long text is never truncated. Rows are processed independently,
    regardless of id, with no shuffle.
    """

    def scan_chunk(texts: pa.Array) -> Columns:
        secrets_by_row = dict(_scan_candidates(texts, rules))
        return [[secrets_by_row.get(row, []) for row in range(len(texts))]]

    schema = "secrets array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
    return annotate(docs, text_col, scan_chunk, schema, chunk_scale=16)


def redact_secrets(
    docs: DataFrame,
    text_col: str = "text",
    rules: Sequence[Rule] = RULES,
    mask: str = MASK,
) -> DataFrame:
    """Replace each span that ``find_secrets`` reports with ``mask``, merging overlapping spans.

    Texts without secrets (including nulls) and all other columns are unchanged.
    """

    def redact_chunk(texts: pa.Array) -> Columns:
        redacted_by_row = {
            row: _mask_secrets(texts[row].as_py(), secrets, mask)
            for row, secrets in _scan_candidates(texts, rules)
        }
        return [[redacted_by_row.get(row) for row in range(len(texts))]]

    redacted_col = temp_column_name()
    scanned = annotate(
        docs, text_col, redact_chunk, f"{redacted_col} string", chunk_scale=16
    )
    return scanned.withColumn(text_col, F.coalesce(redacted_col, quote(text_col))).drop(
        redacted_col
    )


def scan_text(utf8: bytes, rules: Sequence[Rule] = RULES) -> list[Secret]:
    """Return the secrets in one text. A span found in several layers is reported once, with the fewest encodings."""
    secrets = {}
    for layer, is_complete in decode_layers(
        utf8, BUDGET_BYTES + BUDGET_FACTOR * len(utf8)
    ):
        if not is_complete:
            start, end = layer.origin(0, len(layer.data))
            secrets.setdefault(
                (start, len(rules), end), Secret(OPAQUE, start, end, layer.encodings)
            )
            continue
        for rule_index, rule in enumerate(rules):
            for match in rule.pattern.finditer(layer.data):
                if len(match[rule.pattern.groups]) >= rule.shortest:
                    start, end = layer.origin(
                        *match.span(0 if rule.whole_match else rule.pattern.groups)
                    )
                    secrets.setdefault(
                        (start, rule_index, end),
                        Secret(rule.kind, start, end, layer.encodings),
                    )
    return [secrets[key] for key in sorted(secrets)]


def _scan_candidates(
    texts: pa.Array, rules: Sequence[Rule]
) -> Iterator[tuple[int, list[Secret]]]:
    """Yield ``(row, secrets)`` for each row that contains secrets.

    A linear-time regex prefilter skips texts with no rule match and no encoded content.
    """
    raw = texts.cast(pa.binary())
    prefilter_pattern = b"|".join(
        [ENCODED_PATTERN, *(rule.pattern.pattern for rule in rules)]
    )
    for row in pc.indices_nonzero(
        pc.match_substring_regex(raw, prefilter_pattern.decode())
    ).to_pylist():
        if secrets := scan_text(raw[row].as_py(), rules):
            yield row, secrets


def _mask_secrets(text: str, secrets: Sequence[Secret], mask: str) -> str:
    parts, cursor = [], 0
    for secret in secrets:
        if secret.start >= cursor:
            parts += text[cursor : secret.start], mask
        cursor = max(cursor, secret.end)
    return "".join([*parts, text[cursor:]])
