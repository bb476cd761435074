"""Keyed pseudonymization: surrogates that preserve an entity's kind, format, script and gender."""

import hmac
import string
import unicodedata
from collections.abc import Sequence
from functools import cache
from itertools import count

from tickloom.llm.entities import GIVEN_NAMES, GROUPED_KINDS, NAME_POOLS, luhn_sum

# Vowels and consonants of the Latin, Cyrillic and Greek scripts, so that words stay pronounceable.
_LETTER_SETS = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчш",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
# Surname suffixes that indicate gender.
_GENDERED_ENDINGS = "ская ский ова ева ина ов ев ин ska ski ova ου ος ης ας".split()

# A format with few possible values is widened after this many collisions.
_ATTEMPTS_PER_WIDTH = 3


class _KeyedRandom:
    """An HMAC-based pseudorandom generator whose output is reproducible only with the key."""

    def __init__(self, key: bytes, *context: object):
        self._seed = hmac.digest(key, repr(context).encode(), "sha256")
        self._counter = count()

    def choice[Option](self, options: Sequence[Option]) -> Option:
        digest = hmac.digest(self._seed, next(self._counter).to_bytes(8), "sha256")
        return options[int.from_bytes(digest) % len(options)]

    def like(self, text: str, letter_sets: Sequence[str] = _LETTER_SETS) -> str:
        """Replace each digit and letter with a random one from the same character class."""
        return "".join(
            self.choice(_similar_characters(character, letter_sets))
            for character in text
        )


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a surrogate value deterministically from the arguments."""
    rng = _KeyedRandom(key, kind, value, attempt)
    extra_width = attempt // _ATTEMPTS_PER_WIDTH
    match kind:
        case "given_name":
            cycle = _name_cycle(key, NAME_POOLS[value])
            return cycle[cycle.index(value) - 1]
        case "surname":
            suffix = next(
                (ending for ending in _GENDERED_ENDINGS if value[1:].endswith(ending)),
                "",
            )
            stem = value.removesuffix(suffix)
            return rng.like(stem + stem[-2:] * extra_width) + suffix
        case "email":
            local_part, host = value.split("@")
            domain, tld = host.rsplit(".", 1)
            domain = _KeyedRandom(key, "domain", domain).like(domain)
            return f"{rng.like(local_part + '00' * extra_width)}@{domain}.{tld}"
        case "ipv4":
            ranges_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
            octet_ranges = (
                range(1, 255) if extra_width else ranges_by_width[len(octet)]
                for octet in value.split(".")
            )
            return ".".join(str(rng.choice(options)) for options in octet_ranges)
        case "card":
            body = value[0] + rng.like(value[1:-1])
            return body + str(-luhn_sum(body + "0") % 10)
        case "iban":
            country, account = value[:2], rng.like(value[4:])
            digits = "".join(
                str(int(character, 36)) for character in f"{account}{country}00"
            )
            return f"{country}{98 - int(digits) % 97:02}{account}"
        case _:
            value += "00" * extra_width if kind == "secret" else ""
            is_hex = set(value) <= {*string.hexdigits, ":"}
            return rng.like(value, ("abcdef" if is_hex else string.ascii_lowercase,))


def write_like(kind: str, written: str, surrogate: str) -> str:
    """Format a surrogate to match the separators or casing of the original mention, ``written``."""
    if kind in GROUPED_KINDS:
        characters = iter(surrogate)
        return "".join(next(characters) if old.isalnum() else old for old in written)
    if kind == "secret":
        return surrogate
    if written.isupper():
        return surrogate.upper()
    if kind == "given_name":
        return surrogate.capitalize()
    character_pairs = zip(written.ljust(len(surrogate)), surrogate)
    return "".join(
        new.upper() if old.isupper() else new for old, new in character_pairs
    )


@cache
def _name_cycle(key: bytes, pool: tuple[str, str]) -> list[str]:
    """Return a pool's names in keyed order. Mapping each to its predecessor avoids collisions."""
    names = (name.lower() for name in GIVEN_NAMES[pool])
    return sorted(names, key=lambda name: hmac.digest(key, name.encode(), "sha256"))


@cache
def _similar_characters(character: str, letter_sets: Sequence[str]) -> str:
    """Return the character's class, or else nearby code points of the same script and category."""
    for options in (string.digits, *letter_sets, *map(str.upper, letter_sets)):
        if character in options:
            return options
    if not character.isalnum():
        return character
    candidates = map(chr, range(max(ord(character) - 32, 0x80), ord(character) + 33))
    return "".join(
        other
        for other in candidates
        if _category_and_script(other) == _category_and_script(character)
    )


def _category_and_script(character: str) -> tuple[str, str]:
    return (
        unicodedata.category(character),
        unicodedata.name(character, "").partition(" ")[0],
    )
