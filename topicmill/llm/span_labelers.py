"""PII candidate span detection and labeling functions that vote 1 (PII), -1 (not PII) or 0 (abstain).

Candidates are generated from surface patterns only. Each labeling function uses a single signal (the span's
format, a gazetteer or the surrounding context) and never sees the other votes, so agreement is informative.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from topicmill.llm.gazetteers import Gazetteers, is_listed

# Titles, greetings and sign-offs that directly precede a person's name in English, French, German and Spanish.
_INTRODUCTIONS = (
    r"(?:Mr|Mrs|Ms|Dr|Prof|Mme|Sra)\.?|Miss|Monsieur|Madame|Herr|Frau|Señor|Señora|"
    r"Dear|Chère|Liebe|Estimad[oa]|"
    r"(?:[Mm]y|[Hh]is|[Hh]er) name is|m'appelle|[Mm]ein Name ist|[Ii]ch heiße|[Mm]e llamo|[Ff]ull name:|"
    r"[Ss]igned(?:[,:]| by)|(?:[Ss]incerely|[Rr]egards|Cordialement|Atentamente),"
)
# Context keywords that mark the following number or code as non-personal.
_IMPERSONAL_CUES = "version|isbn|doi|order|invoice|serial|sku|part|tracking|commit|checksum|timestamp|sample|dummy"
# Street suffixes. Those in the second group are ambiguous and also occur outside addresses.
_STREETS = "Street|Avenue|Road|Boulevard|Lane"
_POSSIBLE_STREETS = "St|Ave|Rd|Blvd|Drive|Court|Way|Place"

_CONTEXT_CHARS, _LONGEST_PREFIX = 40, 24
_CAPITALIZED = "[A-ZÀ-Þ][a-zß-ÿ]{1,20}"
_NAME_PART = rf"(?:O'|Ma?c)?{_CAPITALIZED}(?:-{_CAPITALIZED})?"


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def _is_card(value: str) -> bool:
    """Return whether the value has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)
    weighted = (
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and sum(weighted) % 10 == 0


def _is_ipv4(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_reserved
    except ValueError:
        return False


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_ssn(value: str) -> bool:
    return not re.search("^(000|666|9)|-00-|0000$", value)


def _looks_random(value: str) -> bool | None:
    """Return True for a random-looking value, else None (abstain), since a plain word can still be a password."""
    return (
        len(set(value)) >= 8 and not re.fullmatch("[A-Za-z][a-z_.-]*", value)
    ) or None


def _is_street(value: str) -> bool | None:
    return bool(re.search(f" (?:{_STREETS})$", value)) or None


def _prefixes(value: str) -> Iterator[str]:
    return (value[:length] for length in range(1, _LONGEST_PREFIX + 1))


def _has_known_domain(value: str, lists: Gazetteers) -> bool:
    return is_listed(re.split(r"\W", value)[-1:], lists.top_level_domains)


def _has_known_issuer(value: str, lists: Gazetteers) -> bool:
    return is_listed(_prefixes(_extract_digits(value)), lists.card_issuers)


def _has_known_country(value: str, lists: Gazetteers) -> bool:
    return is_listed([value[:2]], lists.iban_countries)


def _has_key_prefix(value: str, lists: Gazetteers) -> bool:
    return is_listed(_prefixes(value), lists.key_prefixes)


def _is_known_name(value: str, lists: Gazetteers) -> bool:
    *given, family = value.split()
    return is_listed([family], lists.family_names) and (
        not given or is_listed(given, lists.given_names)
    )


@dataclass(frozen=True)
class Detector:
    """Regex detector that proposes the first capture group of each ``pattern`` match as a span of type ``kind``.

    ``check`` validates the format, ``listed`` does a gazetteer lookup, and ``cues`` is matched against the
    preceding context. Matches of a ``base`` detector that pass validation are PII regardless of the votes.
    Matches of a ``broad`` detector may overlap and are mostly false positives, so its check only filters
    candidates and casts no vote. ``skip`` consumes a run that failed to match, to avoid retrying at each character.
    """

    kind: str
    pattern: str
    cues: str = "(?!)"
    check: Callable[[str], bool | None] | None = None
    listed: Callable[[str, Gazetteers], bool] = lambda value, lists: False
    base: bool = False
    broad: bool = False
    skip: str = ""

    def proposes(self, value: str) -> bool:
        return not (self.check and (self.base or self.broad)) or bool(self.check(value))

    def compiled(self) -> re.Pattern:
        pattern = rf"(?<![\w-])(?={self.pattern})" if self.broad else self.pattern
        return re.compile("|".join(filter(None, [pattern, self.skip])), re.ASCII)


_MAIL_CUES = "e-?mail|mailto|contact|write|courriel|correo"
_IP_CUES = "ip|ipv6|address|host|client|server|login"
_CARD_CUES = "card|visa|mastercard|amex|account|carte|karte|tarjeta"
_PHONE_CUES = "call|phone|tel|mobile|cell|fax|téléphone|telefon|teléfono"
_SECRET_CUES = "password|passwd|pwd|passwort|secret|token|api[_-]?key|access[_-]?key"
_BIRTH_CUES = "born|birth|birthday|dob|née?|geboren|nacid[oa]"

DETECTORS = (
    Detector(
        "email",
        r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)",
        _MAIL_CUES,
        lambda value: True,
        _has_known_domain,
        base=True,
        skip="[A-Za-z0-9._%+-]+",
    ),
    Detector(
        "ip", r"([0-9]+(?:\.[0-9]+){3})", _IP_CUES, _is_ipv4, base=True, skip="[0-9]+"
    ),
    Detector(
        "card",
        "([0-9](?:[ -]?[0-9])+)",
        _CARD_CUES,
        _is_card,
        _has_known_issuer,
        base=True,
    ),
    Detector("phone", r"(\+[0-9][ ().0-9-]+[0-9])", _PHONE_CUES, _is_phone, base=True),
    Detector(
        "mailbox",
        r"\b([\w.+-]{1,64} ?[(\[]at[)\]] ?[\w-]{1,63}(?:(?: ?[(\[]dot[)\]] ?|\.)[\w-]{1,63}){1,5})",
        _MAIL_CUES,
        listed=_has_known_domain,
    ),
    Detector(
        "host", r"\b([0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7})\b", _IP_CUES, _is_ipv6
    ),
    Detector(
        "account",
        r"\b(\d{4}(?:[ -]\d{4}){3}|\d{15,16})\b",
        _CARD_CUES,
        _is_card,
        _has_known_issuer,
    ),
    Detector(
        "telephone",
        r"((?:\+\d{1,3}[ -]?)?(?:\(\d{3}\) ?|\b\d{3}[.-])\d{3}[.-]\d{4}|\b0\d(?:[ .]\d\d){4}|\b0\d{2,4}[ /]\d{6,8})\b",
        _PHONE_CUES,
        _is_phone,
    ),
    Detector(
        "iban",
        r"\b([A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        "iban|account|bank|compte|konto|cuenta",
        _is_iban,
        _has_known_country,
    ),
    Detector("ssn", r"\b(\d{3}-\d\d-\d{4})\b", "ssn|social security", _is_ssn),
    Detector(
        "birthdate",
        rf"(?i)\b(?:{_BIRTH_CUES})[a-z :]{{1,8}}(\d{{1,4}}[./-]\d\d?[./-]\d{{1,4}})\b",
        _BIRTH_CUES,
    ),
    Detector(
        "secret",
        rf"""(?i)(?:{_SECRET_CUES})["']? ?[:=] ?["']?([^\s"',;]{{6,}})""",
        _SECRET_CUES,
        _looks_random,
    ),
    Detector(
        "secret",
        r"\b([A-Za-z][\w-]{18,})",
        _SECRET_CUES,
        _looks_random,
        _has_key_prefix,
        broad=True,
    ),
    Detector(
        "name",
        rf"(?:{_INTRODUCTIONS})\s{{1,4}}({_NAME_PART}(?: {_NAME_PART}){{0,2}})",
        listed=_is_known_name,
        broad=True,
    ),
    Detector("name", f"({_NAME_PART} {_NAME_PART})", listed=_is_known_name, broad=True),
    Detector(
        "address",
        rf"\b(\d{{1,5}}(?: {_CAPITALIZED}){{1,3}} (?:{_STREETS}|{_POSSIBLE_STREETS}))\b",
        "address|lives?|resides?|ship|deliver",
        _is_street,
    ),
)
KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))


class Candidate(NamedTuple):
    """A candidate span in one ``row`` of a batch, with code point offsets and surrounding context."""

    row: int
    start: int
    end: int
    detector: Detector
    before: str
    value: str
    after: str


def find_candidates(texts: pa.Array) -> Iterator[Candidate]:
    """Yield candidate spans from all detectors, prefiltering the texts for each with Arrow's regex engine."""
    for detector in DETECTORS:
        pattern = detector.compiled()
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.pattern)
        ).to_pylist():
            text = texts[row].as_py()
            for match in pattern.finditer(text):
                if match[1] and detector.proposes(match[1]):
                    start, end = match.span(1)
                    before = text[max(start - _CONTEXT_CHARS, 0) : start]
                    after = text[end : end + _CONTEXT_CHARS]
                    yield Candidate(row, start, end, detector, before, match[1], after)


def _vote(pattern: str, text: str, label: int) -> int:
    return label if re.search(pattern, text) else 0


def well_formed(span: Candidate, lists: Gazetteers) -> int:
    validator = None if span.detector.broad else span.detector.check
    return {True: 1, False: -1, None: 0}[validator and validator(span.value)]


def has_listed_code(span: Candidate, lists: Gazetteers) -> int:
    """Vote 1 if a span with a distinctive format also has a known domain, card issuer or country code."""
    return int(not span.detector.broad and span.detector.listed(span.value, lists))


def in_gazetteer(span: Candidate, lists: Gazetteers) -> int:
    """Vote 1 for a known name or key prefix. Chance matches are much rarer, so accuracy is estimated separately."""
    return int(span.detector.broad and span.detector.listed(span.value, lists))


def announced(span: Candidate, lists: Gazetteers) -> int:
    return _vote(rf"(?<![a-z])(?:{span.detector.cues})\b", span.before.lower(), 1)


def introduced(span: Candidate, lists: Gazetteers) -> int:
    return (
        _vote(rf"\b(?:{_INTRODUCTIONS})\s+$", span.before, 1)
        if span.detector.kind == "name"
        else 0
    )


def placeholder(span: Candidate, lists: Gazetteers) -> int:
    return _vote(
        r"(?i)(\w)(?:\W{0,2}\1){6}|\*{3}|^[<{$%]|changeme|your[_-]|redacted",
        span.value,
        -1,
    )


def ordinary_word(span: Candidate, lists: Gazetteers) -> int:
    is_name_or_secret = span.detector.kind in ("name", "secret")
    return -int(
        is_name_or_secret
        and is_listed(span.value.rstrip(".!?)").split(), lists.ordinary_words)
    )


def runs_on_as_prose(span: Candidate, lists: Gazetteers) -> int:
    """Vote -1 for a lowercase word that comes after a colon and is followed by more words."""
    is_word_after_colon = (
        span.before.endswith(": ") and span.value.isalpha() and span.value.islower()
    )
    return _vote(r"^ [^\W\d]+ [^\W\d]", span.after, -1) if is_word_after_colon else 0


def announced_as_impersonal(span: Candidate, lists: Gazetteers) -> int:
    return _vote(rf"\b(?:{_IMPERSONAL_CUES})\b\W*(?:\w+\W+)?$", span.before.lower(), -1)


def inside_longer_code(span: Candidate, lists: Gazetteers) -> int:
    return _vote(r"\w[/_-]$|\d\.$", span.before[-3:], -1) or _vote(
        r"^(?:[/_-]\w|\.\d|\()", span.after, -1
    )


class AccuracyPrior(NamedTuple):
    """Prior accuracy of a labeling function, with lower and upper bounds on the estimate."""

    prior: float
    lowest: float = 0.5
    highest: float = 0.95


# Negative-only labelers use narrow rules. These bounds let one negative vote outweigh any single positive vote.
NEGATIVE_VOTE_PRIOR = AccuracyPrior(0.96, 0.95, 0.99)
LABELERS = {
    well_formed: AccuracyPrior(0.85),
    has_listed_code: AccuracyPrior(0.75),
    in_gazetteer: AccuracyPrior(0.9),
    announced: AccuracyPrior(0.8),
    introduced: AccuracyPrior(0.9),
    placeholder: NEGATIVE_VOTE_PRIOR,
    ordinary_word: NEGATIVE_VOTE_PRIOR,
    runs_on_as_prose: NEGATIVE_VOTE_PRIOR,
    announced_as_impersonal: NEGATIVE_VOTE_PRIOR,
    inside_longer_code: NEGATIVE_VOTE_PRIOR,
}
