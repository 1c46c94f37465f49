"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick automaton finds anchors: at-signs, plus signs, digits, URL schemes, and
keywords that precede an identifier. A small parser expands each anchor to the boundaries of a value
and validates it. Text without anchors costs only the scan, and no shuffle is needed.
"""

import functools
import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, explode

from rentledger.llm.tasks import make_batched_udf, whole_text

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``spans`` with the ``kind``, ``start`` and ``end`` of each PII match, in code points.

    End offsets are exclusive. Spans are sorted by kind, in ``PII_KINDS`` order, then by start.
    Spans of the same kind never overlap, but spans of different kinds may. Matching is greedy; if
    a candidate fails validation, no shorter match is tried. A null or empty text has no spans.
    Texts are never truncated, duplicate rows are preserved, empty input gives empty output, and an
    existing ``spans`` column is overwritten.
    """
    find_spans_udf = make_batched_udf(docs.sparkSession, _find_spans_batch, _SPANS_TYPE)
    return docs.withColumn(
        "spans", explode(array(find_spans_udf(whole_text(text_column))))
    )


def redact_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each PII match with a placeholder such as ``[EMAIL]``. Null texts stay null.

    Overlapping matches are merged and labelled with the first one's kind. Other text is unchanged.
    """
    redact_udf = make_batched_udf(docs.sparkSession, _redact_batch, pa.string())
    return docs.withColumn(
        text_column, coalesce(redact_udf(whole_text(text_column)), text_column)
    )


class _PiiRule(NamedTuple):
    """Detection rule for one kind of PII, applied to ASCII-lowercased text.

    ``right`` is matched at the start of the anchor, or just after it if ``cue`` is set (a keyword
    anchor). Its ``value`` group, if any, narrows the span. The span is then extended backwards over
    characters in ``left``; if ``left`` is set and none precede the span, the candidate is skipped.
    """

    kind: str
    anchors: Sequence[str]
    right: re.Pattern
    is_valid: Callable[[str], bool] = bool
    left: str = ""
    cue: bool = False


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_card(value: str, lengths: range = range(16, 20)) -> bool:
    return len(digits := _extract_digits(value)) in lengths and _passes_luhn(digits)


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in value.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_ipv6(value: str) -> bool:
    """Validate an IPv6 address, requiring three or more groups to exclude ``::`` in source code."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3 and bool(_extract_digits(value))


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


def _is_cpf(value: str) -> bool:
    digits = _extract_digits(value)
    weighted_sums = (
        sum(digit * (n + 1 - i) for i, digit in enumerate(digits[:n])) for n in (9, 10)
    )
    return [10 * total % 11 % 10 for total in weighted_sums] == digits[9:] and len(
        set(digits)
    ) > 1


def _make_keyword_rule(
    kind: str,
    keywords: str,
    value: str,
    is_valid: Callable[[str], bool] = bool,
    link: str = "",
) -> _PiiRule:
    """Build a rule for a value that follows one of ``keywords``, as in ``account no.: 12345678``."""
    link = link or r"(?: (?:number|no|nr|id))?[ .:=#\"']{1,4}"
    pattern = re.compile(rf"{link}(?P<value>{value})(?![a-z0-9])")
    return _PiiRule(kind, keywords.split(","), pattern, is_valid, cue=True)


_EMAIL_LOCAL_CHARS = string.ascii_lowercase + string.digits + "._%+-"
_OBFUSCATED_DOT_PATTERN = r"(?:\.| ?[\[(]dot[\])] ?)"
_RULES = (
    _PiiRule(
        "email",
        "@",
        re.compile(r"@[a-z0-9-]+(?:\.[a-z0-9-]+)+"),
        left=_EMAIL_LOCAL_CHARS,
    ),
    _PiiRule(
        "ip", string.digits, re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _is_ipv4
    ),
    _PiiRule("card", string.digits, re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    _PiiRule(
        "phone",
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda v: 8 <= len(_extract_digits(v)) <= 15,
    ),
    _PiiRule(
        "spelt_email",
        ["[at]", "(at)", " [at]", " (at)"],
        re.compile(
            rf"(?<=[a-z0-9]) ?[\[(]at[\])] ?[a-z0-9-]+(?:{_OBFUSCATED_DOT_PATTERN}[a-z0-9-]+)+"
        ),
        left=_EMAIL_LOCAL_CHARS,
    ),
    _PiiRule(
        "ipv6",
        ":",
        re.compile(r"(?::[0-9a-f]{0,4}){2,8}\b"),
        _is_ipv6,
        _EMAIL_LOCAL_CHARS[:36],
    ),
    _PiiRule(
        "url_login",
        [
            f"{s}://"
            for s in "http https ftp ssh mysql postgres postgresql redis mongodb".split()
        ],
        re.compile(r"[a-z]+://(?P<value>[^\s/:@]*:[^\s/@]+)@"),
    ),
    _make_keyword_rule(
        "local_phone",
        "phone,telephone,tel,mobile,fax,telefon,telefone,teléfono,téléphone",
        r"\(?[0-9][ ().0-9-]{5,20}[0-9]",
        lambda value: 7 <= len(_extract_digits(value)) <= 15,
    ),
    _make_keyword_rule(
        "short_card",
        "card,amex,diners",
        r"[0-9](?:[ -]?[0-9]){12,18}",
        functools.partial(_is_card, lengths=range(13, 16)),
    ),
    _make_keyword_rule(
        "iban",
        "iban",
        r"[a-z]{2}[0-9]{2} ?[a-z0-9]{4}"
        r"(?:[a-z0-9]{7,26}|(?: (?=[a-z]{0,3}[0-9])[a-z0-9]{1,4}){2,7})",
        _is_iban,
    ),
    _make_keyword_rule(
        "account", "account,acct,konto,compte,cuenta,conta", r"[0-9](?:-?[0-9]){6,19}"
    ),
    _make_keyword_rule(
        "ssn", "ssn,social security", r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-[0-9]{4}"
    ),
    _make_keyword_rule(
        "cpf", "cpf", r"[0-9]{3}\.?[0-9]{3}\.?[0-9]{3}-?[0-9]{2}", _is_cpf
    ),
    _make_keyword_rule(
        "secret",
        "token,secret,password,passwd,api_key,api-key,apikey,access_key,secret_key,private_key",
        r"[a-z0-9_+/-]{8,}(?:\.[a-z0-9_-]{8,})*={0,2}",
        lambda value: bool(_extract_digits(value)),
        link=r"[\"']? ?[:=] ?[\"']?",
    ),
)
PII_KINDS = tuple(rule.kind for rule in _RULES)


@functools.cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    rules_by_anchor = defaultdict(list)
    for rule_index, rule in enumerate(_RULES):
        for anchor in rule.anchors:
            rules_by_anchor[anchor].append((rule_index, rule))
    automaton = ahocorasick.Automaton()
    for anchor, indexed_rules in rules_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), indexed_rules))
    automaton.make_automaton()
    return automaton


def _find_spans(text: str) -> list[tuple[str, int, int]]:
    text = text.encode().lower().decode()
    spans, cursors = [], [0] * len(_RULES)
    for anchor_last, (anchor_length, rules) in _build_anchor_automaton().iter(text):
        anchor_start = anchor_last + 1 - anchor_length
        for rule_index, rule in rules:
            if (
                anchor_start < cursors[rule_index]
                or rule.cue
                and text[anchor_start - 1 : anchor_start].isalpha()
            ):
                continue
            if match := rule.right.match(
                text, anchor_last + 1 if rule.cue else anchor_start
            ):
                start, end = match.span(match.lastgroup or 0)
                while start > cursors[rule_index] and text[start - 1] in rule.left:
                    start -= 1
                if rule.left and start == anchor_start:
                    continue
                cursors[rule_index] = end
                if rule.is_valid(text[start:end]):
                    spans.append((rule_index, start, end))
    return [
        (PII_KINDS[rule_index], start, end) for rule_index, start, end in sorted(spans)
    ]


def _redact_text(text: str) -> str | None:
    """Return the redacted text, or None if it has no PII, to avoid sending it back to the JVM."""
    parts, cursor = [], 0
    for kind, start, end in sorted(_find_spans(text), key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None


def _find_spans_batch(texts: pa.Array) -> pa.Array:
    return pa.array([_find_spans(text) for text in texts.to_pylist()], _SPANS_TYPE)


def _redact_batch(texts: pa.Array) -> pa.Array:
    return pa.array([_redact_text(text) for text in texts.to_pylist()], pa.string())
