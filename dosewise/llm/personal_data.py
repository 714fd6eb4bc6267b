"""Personal data in texts, found by expanding anchors.

An Aho-Corasick automaton finds at-signs, plus signs, digits, URL schemes and identifier
cues in one pass over a text. At each anchor a small parser finds the bounds of the item
and checks it, so text without anchors costs nothing more.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from ipaddress import IPv6Address
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from dosewise.llm.texts import slices

# Kinds in the order in which spans are listed; the first four are always reported, the
# others only where a scheme, a colon or a cue word gives them away.
KINDS = ("email", "ip", "card", "phone", "url", "account", "secret", "ipv6", "address")
BASE_KINDS = KINDS[:4]
CUES = ("account", "acct", "iban", "ssn", "passport")
SECRET_CUES = ("token", "secret", "password", "passwd", "apikey", "api_key", "api-key", "private_key")
STREET_CUES = ("street", "avenue", "road", "lane", "drive", "boulevard")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
URL_REST = re.compile(r"[A-Za-z0-9.-]+\.[A-Za-z]{2,}(?::[0-9]+)?(?:[/?#][^\s\"'<>]*)?")
AFTER_CUE = re.compile(r"(?: ?(?i:no|nr|number|id)\b\.?)?[ :=#]{1,4}")
ACCOUNT = re.compile(r"(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){8,30}|[0-9](?:[ -]?[0-9]){5,19})(?![A-Za-z0-9])")
# A passport number with letters: six to nine signs, or letters set apart from the digits.
PASSPORT = re.compile(
    r"(?:(?=[0-9]*[A-Z])(?=[A-Z]*[0-9])[A-Z0-9]{6,9}|[A-Z]{1,3}[ -][0-9]{5,8})(?![A-Za-z0-9])")

# A key or password that is assigned after its cue; it has a digit, unlike words of a sentence.
SECRET = re.compile(r"[\"']?\s{0,3}[:=]\s{0,3}([\"']?)((?=[^\s\"']*[0-9])[^\s\"'<>,;]{8,})")
IPV6_SIGNS = frozenset("0123456789abcdefABCDEF:")
# What stands before the cue of a street address: a house number and the street's name.
HOUSE = re.compile(r"(?<![0-9A-Za-z.,-])[0-9]{1,5}[A-Za-z]? (?:(?:[A-Z][\w'.-]{0,20}|[0-9]{1,3}(?:st|nd|rd|th)) ){1,4}$")
HOUSE_REACH = 90

# Characters of an IBAN, by its country.
IBAN_LENGTHS = {country: int(length) for length, countries in (
    item.split(":") for item in (
        "15:NO", "16:BE", "18:DK FI FK FO GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK", "21:CH HR LI LV",
        "22:BG BH CR DE GB GE IE ME RS VA", "23:AE GI IL IQ OM SO TL", "24:AD CZ ES MD PK RO SA SE SK TN VG",
        "25:LY PT ST", "26:IS TR", "27:BI DJ FR GR IT MC MR SM", "28:AL AZ BY CY DO GT HN HU LB NI PL SV",
        "29:BR EG PS QA UA", "30:JO KW MU YE", "31:MT SC", "32:LC", "33:RU")) for country in countries.split()}
IBANS = {country: re.compile(country + r"[0-9]{2}(?: ?[A-Z0-9]){%d}(?![A-Za-z0-9])" % (length - 4))
         for country, length in IBAN_LENGTHS.items()}

SCHEMA = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
          "base_sha256 string, spans string")


def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in "@+0123456789":
        found.add_word(sign, (sign if sign in "@+" else "digit", 1))
    for scheme in ("http://", "https://", "ftp://"):
        found.add_word(scheme, ("scheme", len(scheme)))
    found.add_word(":", (":", 1))
    for cue in CUES:
        for form in map("".join, product(*zip(cue, cue.upper()))):
            found.add_word(form, (cue, len(form)))
    for kind, cues in (("secret", SECRET_CUES), ("street", STREET_CUES)):
        for cue in cues:
            for form in (cue, cue.capitalize(), cue.upper()):
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def is_iban(value: str) -> bool:
    turned = value[4:] + value[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def _account(text: str, at: int, cue: str) -> re.Match | None:
    """The number that starts at ``at``. An IBAN ends at its country's length, whatever follows."""
    if cue == "passport" and (m := PASSPORT.match(text, at)):
        return m
    iban = IBANS.get(text[at:at + 2])
    return (iban or ACCOUNT).match(text, at)


def _ipv6(text: str, at: int) -> tuple[int, int] | None:
    """Bounds of the IPv6 address around the colon at ``at``, if it is one."""
    start, end = at, at + 1
    while start and at - start < 40 and text[start - 1] in IPV6_SIGNS:
        start -= 1
    while end < len(text) and end - at < 40 and text[end] in IPV6_SIGNS:
        end += 1
    if text[end - 1] == ":" and text[end - 2:end] != "::":
        end -= 1  # a colon of the sentence
    value = text[start:end]
    if value.count(":") < 2 or len(value) < 6 or (start and text[start - 1].isalnum()) or (end < len(text) and text[end].isalnum()):
        return None
    try:
        IPv6Address(value)
    except ValueError:
        return None
    return start, end


def _is_byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(index in KINDS, start, end) of each item, in code points, sorted.

    Items of one kind do not overlap: each starts at or after the end of the one before,
    whether or not that one passed its check.
    """
    spans = []
    done = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        done[kind] = end
        if valid:
            spans.append((KINDS.index(kind), start, end))

    for last, (anchor, length) in automaton.iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= done["ip"]:
                if m := IP.match(text, at):
                    take("ip", at, m.end(), all(map(_is_byte, m[0].split("."))))
                else:  # no later digit of this run can start an address either
                    done["ip"] = DIGITS.match(text, at).end()
            if at >= done["card"] and (m := CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", at, m.end(), 16 <= len(digits) <= 19 and passes_luhn(digits))
        elif anchor == "@":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                take("email", start, m.end(), True)
        elif anchor == "+":
            if at >= done["phone"] and (m := PHONE.match(text, at)):
                take("phone", at, m.end(), 8 <= sum(map(str.isdigit, m[0])) <= 15)
        elif anchor == "scheme":
            if at >= done["url"] and (m := URL_REST.match(text, last + 1)):
                take("url", at, m.end(), True)
        elif anchor == ":":
            if at >= done["ipv6"] and text[at + 1:at + 2] in IPV6_SIGNS and (found := _ipv6(text, at)):
                take("ipv6", *found, True)
        elif anchor == "secret":
            if at >= done["secret"] and (m := SECRET.match(text, last + 1)):
                take("secret", m.start(2), m.end(2), True)
        elif anchor == "street":
            reach = max(done["address"], at - HOUSE_REACH)
            if not text[last + 1:last + 2].isalnum() and (m := HOUSE.search(text[reach:at])):
                take("address", reach + m.start(), last + 1, True)
        elif at >= done["account"] and not (at and text[at - 1].isalnum()):
            if (gap := AFTER_CUE.match(text, last + 1)) and (m := _account(text, gap.end(), anchor)):
                value = m[0].replace(" ", "").replace("-", "")
                take("account", m.start(), m.end(), m.re is PASSPORT or value.isdigit() or is_iban(value))
    return sorted(spans)


def listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: counts, and all spans as ``kind:start:end``.

    ``base_sha256`` digests the spans of the four base kinds. A null or empty text has no
    spans. Repeated rows give repeated results; other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchors()
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                spans = find_spans(text, automaton) if text else []
                base = [s for s in spans if s[0] < len(BASE_KINDS)]
                counts = [sum(s[0] == k for s in base) for k in range(len(BASE_KINDS))]
                rows.append((*counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)))
            columns = [batch.column("doc_id"), *map(list, zip(*rows))]
            types = [pa.int64()] * 5 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) if isinstance(c, list) else c.cast(t) for c, t in zip(columns, types)],
                ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, SCHEMA)
