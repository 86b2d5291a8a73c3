"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

Each pattern takes its leftmost non-overlapping matches and drops those that fail validation. Every search runs
in time linear in the text length.
"""

import re
import string
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, exclusive end) for each match, ordered by kind and then by start."""
    return [
        *(("email", *span) for span in _find_email_spans(text)),
        *(
            ("ip", *match.span())
            for match in _IP.finditer(text)
            if _is_valid_ipv4(match[0])
        ),
        *(
            ("card", *match.span())
            for match in _CARD.finditer(text)
            if _is_valid_card_number(_extract_digits(match[0]))
        ),
        *(
            ("phone", *match.span())
            for match in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    ]


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning back from each domain, since searching for the local part first is quadratic."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = domain.start()
        if start < cursor:
            cursor = domain.end()
            yield start, cursor


def _is_valid_ipv4(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _extract_digits(number: str) -> list[int]:
    return [int(character) for character in number if character.isdigit()]


def _is_valid_card_number(digits: list[int]) -> bool:
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
