"""Detect PII and secrets in text using regular expressions and a list of given names."""

from collections.abc import Iterator
from typing import NamedTuple

import regex

# Common given names by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily
        Emma Hannah Isabel Jane Jennifer Jessica Julia Katharina Laura Linda Lucía Maria María Marie
        Mary Monika Olivia Patricia Sabine Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Andreas Antoine Antonio Carlos Charles Daniel David Diego François George
        Hans Henry Jacques James Javier John José Joseph Juan Jürgen Klaus Lukas Manuel Michael
        Miguel Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}
NAME_POOLS = {
    name.lower(): pool for pool, names in GIVEN_NAMES.items() for name in names
}
TITLES = "Dr Frau Herr Miss Mlle Mme Mr Mrs Ms Prof Sr Sra Srta".split()
PARTICLES = ("da", "de la", "de", "di", "du", "van den", "van der", "van", "von")

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_KEYWORDS = "api[_-]?key|passwd|password|secret|token"
_KEY_PREFIXES = "AKIA|ASIA|gh[opsu]_|sk-|sk_live_|xox[abp]-"
# Matches the rest of a JSON Web Token after the "eyJ" prefix.
_JWT_PATTERN = r"[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"

# The "value" group captures the sensitive part. On overlap, the kind listed first takes precedence.
_PATTERNS = {
    "email": r"(?<![\w.+-])(?P<value>\w[\w.+-]*+@[\w-]++(?:\.[\w-]+)*\.\p{L}{2,})",
    "secret": rf"""(?i:{_SECRET_KEYWORDS})["']?[ ]*+[=:][ ]*+["']?(?!eyJ{_JWT_PATTERN})
            (?P<value>(?=[\w+/!@\#$%^&*-]*?[\d_])[\w+/!@\#$%^&*-]{{5,}}\w)
        | \b(?:{_KEY_PREFIXES})(?P<value>[A-Za-z0-9][A-Za-z0-9_-]{{15,}})
        | (?<![\w-])eyJ(?P<value>{_JWT_PATTERN})
        | \b[Bb]earer[ ]++(?!eyJ{_JWT_PATTERN})(?P<value>(?=[\w.~+/-]*?\d)[\w.~+/-]{{19,}}\w)
        | BEGIN[A-Z ]{{1,12}}PRIVATE[ ]KEY-----\s++
            (?P<value>[A-Za-z0-9+/]{{16,}}+(?:\r?\n[A-Za-z0-9+/]++)*+)""",
    "iban": r"\b(?P<value>[A-Z]{2}\d\d(?:[ ]?[A-Z\d]{4})(?:[ ]?\d{4}){2,6}(?:[ ]?\d{1,3})?)\b",
    "card": r"""(?<![\w.-])(?P<value>\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})
        (?![\w-]|\.\d)""",
    "ssn": r"(?<![\w-])(?P<value>\d{3}-\d\d-\d{4})(?![\w-])",
    "ipv4": rf"(?<![\w.])(?P<value>{_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.\d)",
    "ipv6": r"""(?<![\w:])(?P<value>(?i:[\da-f]{1,4}(?::[\da-f]{1,4}){7}
        | [\da-f]{4}(?::[\da-f]{1,4}){1,5}:(?::[\da-f]{1,4}){1,5}))(?![\w:])""",
    "phone": r"""(?<![\w+.-])(?:\+\d{1,3}[ .-](?P<value>\(?\d{1,4}\)?(?:[ .-]?\d){6,10})
        | \+\d(?P<value>\d{8,14})
        | (?P<value>(?:\(\d{3}\)[ ]?|\d{3}[.-])\d{3}[.-]\d{4}))(?![\w-])""",
}
_DETECTORS = {
    kind: regex.compile(pattern.replace(r"\d", "[0-9]"), regex.VERBOSE | regex.V1)
    for kind, pattern in _PATTERNS.items()
}

_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_PROPER_WORD = r"\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
# Exclude I, V and X, which are more often regnal numbers at the end of a sentence than initials.
_INITIAL = r"(?![IVX])\p{Lu}\."
_PERSON = regex.compile(
    rf"""\b(?:(?:(?:{"|".join(TITLES)})\.?[ ])++(?:(?P<name>{_PROPER_WORD})[ ])?
            | (?P<name>{_GIVEN_NAME_PATTERN})[ ])
        (?:(?P<name>{_GIVEN_NAME_PATTERN})[ ]|{_INITIAL}[ ])*
        (?:(?:{"|".join(map(regex.escape, PARTICLES))})[ ])?
        (?P<name>{_PROPER_WORD})\b""",
    regex.VERBOSE,
)
_CAPITALISED = regex.compile(r"\b\p{Lu}\p{L}++(?:-\p{Lu}\p{L}++)?")

# Matches every text that contains an entity, and is simple enough for a DFA-based regex engine.
PREFILTER_PATTERN = (
    rf"[0-9@]|(?i:{_SECRET_KEYWORDS}|[a-f]:[a-f:])|{_KEY_PREFIXES}|eyJ|PRIVATE KEY"
    rf"|({_GIVEN_NAME_PATTERN}|{'|'.join(TITLES)})\.? "
)

# Entity kinds whose separators are only formatting and are stripped from the value.
GROUPED_KINDS = {"card", "iban", "phone", "ssn"}


class Mention(NamedTuple):
    start: int
    kind: str
    written: str

    @property
    def value(self) -> str:
        """The normalised value shared by all mentions of an entity, regardless of formatting."""
        if self.kind in GROUPED_KINDS:
            return "".join(filter(str.isalnum, self.written))
        return self.written if self.kind == "secret" else self.written.lower()


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping entity mentions in ``text``, sorted by position."""
    covered, mentions = bytearray(len(text)), []
    for mention in (*_find_pattern_mentions(text), *_find_name_mentions(text)):
        start = mention.start
        end = mention.start + len(mention.written)
        if not any(covered[start:end]):
            covered[start:end] = b"\x01" * (end - start)
            mentions.append(mention)
    return sorted(mentions)


def luhn_sum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of ten for a valid card number."""
    weighted = (int(digit) << i % 2 for i, digit in enumerate(reversed(digits)))
    return sum(number // 10 + number % 10 for number in weighted)


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    for kind, detector in _DETECTORS.items():
        for match in detector.finditer(text):
            mention = Mention(match.start("value"), kind, match["value"])
            if _is_plausible(mention):
                yield mention


def _is_plausible(mention: Mention) -> bool:
    """Reject card numbers that fail the Luhn check and placeholders with no letters or digits."""
    if mention.kind == "card":
        return luhn_sum(mention.value) % 10 == 0
    return any(map(str.isalnum, mention.written))


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Detect people by a leading title or given name, then yield each capitalised name mention."""
    names = {
        name.lower()
        for match in _PERSON.finditer(text)
        for name in match.captures("name")
    }
    for word in _CAPITALISED.finditer(text) if names else ():
        if (name := word[0].lower()) in names:
            yield Mention(
                word.start(), "given_name" if name in NAME_POOLS else "surname", word[0]
            )
