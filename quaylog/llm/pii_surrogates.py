"""Generate keyed, format-preserving PII surrogates and format them to match each mention."""

import hmac
import ipaddress
import re
import string
import struct
import unicodedata
from random import Random

from quaylog.llm import names
from quaylog.llm.pii_detection import KEY_PREFIX, iban_remainder, luhn_remainder

# Number of attempts that sample the name lists before falling back to synthetic names.
_NAME_LIST_ATTEMPTS = 4
# Collisions allowed per length before adding a character to enlarge the value space.
_ATTEMPTS_PER_PLACE = 12

# Synthetic name components: consonants, vowels, and given-name (by gender) and family-name suffixes.
_SYLLABLE_LETTERS = {
    names.LATIN: ("bdfgklmnprstv", "aeiou"),
    names.CYRILLIC: ("бвгдзклмнпрст", "аеиоу"),
}
_ENDINGS = {
    names.LATIN: {
        names.FEMALE: ("la", "lia", "na", "ssa"),
        names.MALE: ("ldo", "mir", "nder", "rt"),
        names.UNSTATED: ("ley", "ren", "ry"),
        "family": ("ford", "ler", "son", "ton"),
    },
    names.CYRILLIC: {
        names.FEMALE: ("лия", "на", "ра"),
        names.MALE: ("дим", "мир", "слав"),
        names.UNSTATED: ("ня", "ша"),
        "family": ("ков", "лев", "нин"),
    },
    names.HANGUL: {
        names.FEMALE: ("미", "숙", "아", "희"),
        names.MALE: ("석", "철", "호", "훈"),
        names.UNSTATED: ("민", "원", "현"),
        "family": ("",),
    },
}


def generate_surrogate(
    key: bytes, kind: str, value: str, gender: str, attempt: int
) -> str:
    """Generate an entity's surrogate for a given attempt. It cannot be reversed without the key."""
    rng = _make_keyed_rng(key, kind, value, attempt)
    extra_chars = attempt // _ATTEMPTS_PER_PLACE
    match kind:
        case "given_name" | "family_name":
            return _generate_name(
                rng, value, gender if kind == "given_name" else "family", attempt
            )
        case "email":
            local_part, _, domain = value.rpartition("@")
            host, _, tld = domain.rpartition(".")
            host = _randomize_characters(
                _make_keyed_rng(key, "domain", domain, 0), host
            )
            return f"{_randomize_characters(rng, local_part + 'a' * extra_chars)}@{host}.{tld}"
        case "secret":
            prefix = re.match(f"{KEY_PREFIX}|", value)[0]
            body = value.removeprefix(prefix) + "0" * extra_chars
            return prefix + _randomize_characters(
                rng, body, hexadecimal=set(body) <= set(string.hexdigits)
            )
        case "card":
            body = value[0] + _randomize_characters(rng, value[1:-1])
            return body + str((luhn_remainder(value) - luhn_remainder(body + "0")) % 10)
        case "iban":
            country = value[:2]
            body = _randomize_characters(rng, value[4:])
            return f"{country}{98 - iban_remainder(f'{country}00{body}'):02}{body}"
        case "ipv4":
            return ".".join(
                _generate_octet(rng, 0 if extra_chars else len(octet))
                for octet in value.split(".")
            )
        case "ipv6":
            return _generate_ipv6_address(rng, value, is_crowded=extra_chars > 0)
        case "national_id" if len(value) == 13:
            # Korean resident registration number: birth date, century/gender digit, serial number.
            birth_date = (
                f"{rng.randrange(100):02}{rng.randint(1, 12):02}{rng.randint(1, 28):02}"
            )
            return birth_date + value[6] + _randomize_characters(rng, value[7:])
        case _:
            return rng.choice("2345678") + _randomize_characters(
                rng, value[1:] + "0" * extra_chars
            )


def format_surrogate(original: str, kind: str, surrogate: str, value: str = "") -> str:
    """Format a surrogate with the separators, casing and inflection of a mention of `value`."""
    match kind:
        case "given_name" | "family_name":
            form = original.lower()
            if kind == "family_name":
                surrogate += form.removeprefix(names.normalize_family_name(form))
            elif value and form in (forms := names.case_forms(value)):
                surrogate = names.case_forms(surrogate)[forms.index(form)]
            return surrogate.upper() if original.isupper() else surrogate.title()
        case "email":
            cased_chars = (
                new.upper() if old.isupper() else new
                for old, new in zip(original, surrogate)
            )
            return "".join(cased_chars) + surrogate[len(original) :]
        case "ipv6":
            if "::" not in original:
                widths = map(len, original.split(":"))
                surrogate = ":".join(
                    f"{n:0{w}x}" for n, w in zip(_parse_ipv6_groups(surrogate), widths)
                )
            return surrogate.upper() if original.isupper() else surrogate
        case "ipv4" | "secret":
            return surrogate
        case _:
            new_chars = iter(surrogate)
            return "".join(
                [
                    *(next(new_chars) if old.isalnum() else old for old in original),
                    *new_chars,
                ]
            )


def _make_keyed_rng(key: bytes, kind: str, value: str, attempt: int) -> Random:
    return Random(hmac.digest(key, f"{kind}:{attempt}:{value}".encode(), "sha256"))


def _randomize_characters(rng: Random, value: str, hexadecimal: bool = False) -> str:
    """Randomize digits and letters, preserving each character's type, script and case."""
    return "".join(
        rng.choice(_get_replacement_alphabet(char, hexadecimal)) for char in value
    )


def _get_replacement_alphabet(character: str, hexadecimal: bool) -> str:
    if not character.isalnum():
        return character
    if character in string.digits:
        return string.digits
    if character.isascii():
        letters = (
            string.ascii_uppercase if character.isupper() else string.ascii_lowercase
        )
        return letters[:6] if hexadecimal else letters

    def classify(char: str) -> tuple[str, str]:
        return names.detect_script(char), unicodedata.category(char)

    block = map(chr, range(ord(character) & ~127, (ord(character) | 127) + 1))
    return "".join(
        candidate for candidate in block if classify(candidate) == classify(character)
    )


def _generate_ipv6_address(rng: Random, value: str, is_crowded: bool) -> str:
    """Generate an address with the same first digit and, unless `is_crowded`, inner zero groups."""
    first, *middle, _ = _parse_ipv6_groups(value)
    new_groups = (
        rng.randint(0x1000, 0xFFFF) if group or is_crowded else 0
        for group in [*middle, 1]
    )
    packed = struct.pack("!8H", first & 0xF000 | rng.getrandbits(12), *new_groups)
    return str(ipaddress.IPv6Address(packed))


def _parse_ipv6_groups(address: str) -> tuple[int, ...]:
    return struct.unpack("!8H", ipaddress.IPv6Address(address).packed)


def _generate_octet(rng: Random, n_digits: int) -> str:
    """Generate an IPv4 octet valid in any position, with `n_digits` digits (0 for any length)."""
    return str(rng.randint(*((1, 223), (1, 9), (10, 99), (100, 223))[n_digits]))


def _generate_name(rng: Random, value: str, category: str, attempt: int) -> str:
    script = names.detect_script(value)
    extra_chars = attempt // _ATTEMPTS_PER_PLACE
    if script not in _ENDINGS:
        return _randomize_characters(rng, value + value[-1] * extra_chars)
    if attempt < _NAME_LIST_ATTEMPTS:
        candidates = (
            names.FAMILY_NAMES[script]
            if category == "family"
            else names.GIVEN_NAMES[script, category]
        )
        return rng.choice(candidates)
    if script == names.HANGUL:
        stem = (chr(rng.randint(ord("가"), ord("힣"))) for _ in range(1 + extra_chars))
    else:
        stem = map(
            rng.choice, _SYLLABLE_LETTERS[script] * (attempt // _NAME_LIST_ATTEMPTS + 1)
        )
    return "".join(stem) + rng.choice(_ENDINGS[script][category])
