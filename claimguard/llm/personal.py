"""Personal data in texts, found by anchors and grown by local parsers.

An Aho-Corasick automaton walks each text once and reports anchors: at-signs,
URL schemes, cues of identifiers, plus signs and digits. Around each anchor a
small parser reads as far as its characters go and checks what it has read.
Text without anchors costs no more than the one walk.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, functions as F

from claimguard.llm.text import small_batches

KINDS = ("email", "ip", "card", "phone", "url_login", "account", "secret")
SCHEMES = ("http://", "https://", "ftp://")
ACCOUNT_CUES = ("account no", "account number", "acct", "passport", "ssn", "kontonummer")
SECRET_CUES = ("token", "api_key", "apikey", "secret", "password")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]*@")
_IBAN = re.compile(r"[\s:#.=]{0,4}([A-Za-z]{2}[0-9]{2}(?:[ -]?[A-Za-z0-9]){11,30})")
# Groups of digits, or one run of letters and digits with four digits or more.
_ACCOUNT = re.compile(r"[\s:#.=]{0,4}([0-9](?:[ -]?[0-9]){5,18}(?![A-Za-z0-9])|(?=(?:[A-Za-z]{0,20}[0-9]){4})[A-Za-z0-9]{6,20}(?![A-Za-z0-9]))")
_SECRET = re.compile(r"""\s{0,3}[:=]\s{0,3}["']?((?=[A-Za-z_/+=.-]*[0-9])[A-Za-z0-9_/+=.-]{16,})""")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, cues in (("at", "@"), ("plus", "+"), ("digit", "0123456789"), ("scheme", SCHEMES), ("iban", ("iban",)), ("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            found.add_word(cue, (kind, len(cue)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _iban_end(text: str, start: int, end: int) -> int | None:
    """End of the longest account number with right check digits (its remainder
    by 97 is 1) that begins at ``start``; words after it may have been read along."""
    for stop in range(end, start + 14, -1):
        plain = text[start:stop].replace(" ", "").replace("-", "")
        if text[stop - 1].isalnum() and not text[stop:stop + 1].isalnum() and len(plain) >= 15:
            if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
                return stop
    return None


def _digits(text: str) -> str:
    return text.replace(" ", "").replace("-", "").replace("(", "").replace(")", "").replace(".", "").replace("+", "")


def _ascii_lower(text: str) -> str:
    """Lower-cased, with every character still in its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)


def spans_of(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, end exclusive, by start and then by
    kind. Within one kind spans are leftmost and never overlap; a candidate
    that fails its check is dropped and not tried again in parts."""
    if not text:
        return []
    spans: list[tuple[str, int, int]] = []
    done = {"email": 0, "ip": 0, "card": 0, "phone": 0}
    for end, (anchor, width) in _anchors().iter(_ascii_lower(text)):
        if anchor == "digit":
            if end >= done["ip"]:
                m = _IP.match(text, end)
                if m:
                    done["ip"] = m.end()
                    if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                        spans.append(("ip", end, m.end()))
                else:  # no address can start inside this run of digits
                    stop = end + 1
                    while stop < len(text) and "0" <= text[stop] <= "9":
                        stop += 1
                    done["ip"] = stop
            if end >= done["card"]:
                m = _CARD.match(text, end)
                done["card"] = m.end() if m else end + 1
                if m and 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
                    spans.append(("card", end, m.end()))
        elif anchor == "at":
            start = end
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < end and (m := _DOMAIN.match(text, end + 1)):
                done["email"] = m.end()
                spans.append(("email", start, m.end()))
        elif anchor == "plus":
            if end >= done["phone"] and (m := _PHONE.match(text, end)):
                done["phone"] = m.end()
                if 9 <= len(_digits(m[0])) <= 15:
                    spans.append(("phone", end, m.end()))
        elif anchor == "scheme":
            if m := _LOGIN.match(text, end + 1):
                spans.append(("url_login", end + 1, m.end() - 1))
        elif anchor == "secret":
            if m := _SECRET.match(text, end + 1):
                spans.append(("secret", *m.span(1)))
        elif text[max(0, end - width):end - width + 1].isalnum():
            continue  # the cue is only the end of a word
        elif anchor == "iban":
            if (m := _IBAN.match(text, end + 1)) and (stop := _iban_end(text, *m.span(1))):
                spans.append(("account", m.start(1), stop))
        elif m := _ACCOUNT.match(text, end + 1):
            spans.append(("account", *m.span(1)))
    return sorted(set(spans), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def personal_spans(text: Column) -> Column:
    """An array of (kind, start, end) for each text; a null or empty text has none."""

    small_batches()
    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in spans_of(t)] for t in texts], dtype=object)

    return find(text)


def redacted(text: Column) -> Column:
    """The text with each span of personal data replaced by its kind in
    angle brackets. Overlapping spans become one, named for the first."""

    small_batches()
    @F.pandas_udf("string")
    def hide(texts: pd.Series) -> pd.Series:
        def one(t: str | None) -> str | None:
            if not t:
                return t
            out, at = [], 0
            for kind, start, end in spans_of(t):
                if start >= at:
                    out += [t[at:start], f"<{kind}>"]
                at = max(at, end)
            return "".join([*out, t[at:]])

        return pd.Series([one(t) for t in texts], dtype=object)

    return hide(text)
