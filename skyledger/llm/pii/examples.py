"""Synthetic sentences with annotated PII and hard negatives, used to train the default model.

The examples come from the templates below and a seeded random generator, so they use no real
personal data. A model fitted on annotated texts from the target corpus will be better calibrated.
"""

import random
import re
import string
from collections.abc import Iterator

# In a template, <d3> is three random digits, <a4-8> is four to eight lowercase letters, and so on.
_ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "x": string.digits + "abcdef",
    "B": string.ascii_uppercase + "234567",
    "w": string.ascii_letters + string.digits,
}
_FIELD = re.compile(r"<(\w)(\d+)(?:-(\d+))?>")

# Each entry is (kind, context prefixes, value templates). An empty prefix means that the format
# alone identifies the value.
_PII_TEMPLATES = [
    (
        "email",
        "|email: |contact |write to |Kontakt: ",
        "<a3-9>.<d2>@<a4-8><d1>.example.com|<a3-9>@<a4-8>.<a2-3>|<a2-4>é<a2-4>@<a5>.fr"
        "|<a3-9> @ <a4-8>.org|<a3-9> [at] <a4-8> [dot] com|<a3-6>.<a3-6>(at)<a4-8>.de"
        "|<a3-9> at <a4-8> dot net|<a3-9> AT <a4-8> DOT edu",
    ),
    (
        "ip",
        "|IP |server |login from ",
        "<n1><d1>.1<d2>.<d1-2>.1<d1-2>|1<d2>[.]<d2>[.]<d1>[.]1<d2>|2001:<x3-4>::<x1-4>"
        "|2<x3>:<x4>:<x1-4>:<x4>:<x1-4>:<x4>:<x4>:<x1-4>|fe80::<x4>:<x4>:<x3-4>",
    ),
    (
        "card",
        "|card |Visa |payment with |tarjeta ",
        "4<d15>|4<d12>|51<d14>|4<d3> <d4> <d4> <d4>|53<d2>-<d4>-<d4>-<d4>|4<d3>.<d4>.<d4>.<d4>"
        "|37<d2> <d6> <d5>",
    ),
    (
        "phone",
        "|phone: |call |Tel. |fax ",
        "+1 (<n1><d2>) 555-<d4>|(<n1><d2>) <n1><d2>-<d4>|<n1><d2>-<n1><d2>-<d4>"
        "|<n1><d2>.<n1><d2>.<d4>|1-800-<d3>-<d4>|+<n2> <d2-3> <d4> <d4>|+<n2><d9-10>",
    ),
    (
        "phone",
        "phone: |call me on |Tel. |mobile |Telefon: |téléphone ",
        "0<n1><d1-3> <d6-7>|0<n1> <d2> <d2> <d2> <d2>|0<d3>/<d6>|<n1><d9>|<n1><d2>-<d4>"
        "|(0<d2>) <d4> <d4>|<n1><d2> <d3> <d3-4>",
    ),
    ("ssn", "|SSN |social security number ", "<n1><d2>-<d2>-<d4>"),
    ("ssn", "SSN: |social security no. ", "<d9>|<d3> <d2> <d4>"),
    (
        "iban",
        "|IBAN |transfer to |Konto: ",
        "DE00<d18>|DE00 <d4> <d4> <d4> <d4> <d2>|GB00 <A4> <d4> <d4> <d4> <d2>|FR00<d23>|ES00<d20>",
    ),
    (
        "secret",
        "||key |token: |export KEY=",
        "AKIA<B16>|AKIA<A16>|ghp_<w36>|sk_live_<w24>|xoxb-<d11>-<w24>|AIza<w35>",
    ),
    (
        "secret",
        'password=|passwd: |token = "|api_key=|"secret": "|Passwort: ',
        "<x16-20>|<x32-64>|<w8-40>|<a5-8><d2-4>|<A1><a5-9><d1-2>!",
    ),
    ("secret", "Bearer |the token is |secret key ", "<w24-48>|<x32-64>"),
]

_NON_PII_TEMPLATES = [
    (
        None,
        "|hosted |see it |this is ",
        "<a3-9> at <a4-8>.com|available at www.<a4-8>.org",
    ),
    (None, "", "<a3-9> at <a2-8>.<A1><a1-8>|<a3-9> at <d1-2>.<d2>"),
    (None, "|at |time ", "1<d1>:<d2>:<d2>|<x1-3>::<x1-3>|<d1>:<d2>:<d2>:<d2>"),
    (None, "|build ", "<d1>.<d1-2>.9<d2>.<d1-3>|<d1>.<d1>.<d1>.<d1>.<d1-2>.<d1>"),
    (None, "|version |release |section ", "<d1>.<d1-2>|<d1>.<d2>.<d2-4>"),
    (
        None,
        "|on |date: ",
        "20<d2>-0<n1>-1<d1>|1<d1>.0<n1>.19<d2>|0<n1>/2<d1>/20<d2>|19<d2>-20<d2>",
    ),
    (
        None,
        "|$|total |price: ",
        "<n1><d2-7>|<n1><d1-4>.<d2>|<n1> <d3> <d3>|<n2>.<d3>.<d3> EUR",
    ),
    (
        None,
        "",
        "<d2> <d2> <d2> <d2>|19<d2> 19<d2> 20<d2> 20<d2>|<d1>.<d8-16>|1<d9>|1<d12>|<d9>",
    ),
    (None, "|number ", "<n1><d12-18>|<d4> <d4> <d4> <d4>|<A2><d14-20>|<n1><d9>"),
    (
        None,
        "order |invoice no. |tracking: |serial |part #|ticket |id=",
        "<d9-16>|<d3>-<d3>-<d4>|<d3>-<d2>-<d4>|<d3>-<d7>-<d7>|<A2><d12>|0<d8>",
    ),
    (None, "|ISBN ", "978-<d1>-<d3>-<d5>-<d1>|978<d10>"),
    (
        None,
        "|commit |sha256: |checksum=|md5 |uuid: ",
        "<x32>|<x40>|<x64>|<x8>-<x4>-<x4>-<x4>-<x12>",
    ),
    (
        None,
        "",
        "<A20>|<A20-30>|<A4-9>_<A6-9>_<A8>|<a5><A1><a7><A1><a6-12>|/<a5>/20<d2>/<d2>/<a8>-<a6>",
    ),
    (
        None,
        'color=|name: |mode = "|Note: |width=|"title": "|https:|the key point: ',
        "<x6>|<a6-14>|<A1><a5-11>|<d6-8>|//<a5-9>.com/<a4-8>|<a4-8>_<a3-6><d1>",
    ),
]


def generate_annotated_examples(count: int, seed: int = 0) -> Iterator[dict]:
    """Yield records of ``doc_id``, ``text`` and ``spans`` (``kind``, ``start``, ``end``)."""
    rng = random.Random(seed)
    for doc_id in range(count):
        text, spans = "", []
        for _ in range(rng.choice([1, 1, 2])):
            kind, prefixes, templates = rng.choice(_PII_TEMPLATES + _NON_PII_TEMPLATES)
            prefix = rng.choice(prefixes.split("|"))
            if prefixes.startswith("|") and rng.random() < 0.4:
                prefix = ""
            text += _fill_template("<a2-8> " * rng.randrange(4), rng) + prefix
            value = _with_check_digits(
                kind, _fill_template(rng.choice(templates.split("|")), rng)
            )
            if kind:
                spans.append(
                    {"kind": kind, "start": len(text), "end": len(text) + len(value)}
                )
            text += (
                value + '"' * prefix.endswith('"') + rng.choice([" ", " ", ", ", "\n"])
            )
        yield {
            "doc_id": doc_id,
            "text": text + _fill_template("<a0-8>", rng),
            "spans": spans,
        }


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match[str]) -> str:
        alphabet, min_length, max_length = match.groups()
        length = rng.randint(int(min_length), int(max_length or min_length))
        return "".join(rng.choices(_ALPHABETS[alphabet], k=length))

    return _FIELD.sub(fill_placeholder, template)


def _with_check_digits(kind: str | None, value: str) -> str:
    if kind == "card":
        digits = [int(digit) for digit in reversed(value[:-1]) if digit.isdigit()]
        doubled = (sum(divmod(2 * digit, 10)) for digit in digits[::2])
        return value[:-1] + str(-(sum(doubled) + sum(digits[1::2])) % 10)
    if kind == "iban":
        rotated = (value[4:] + value[:4]).replace(" ", "")
        number = int("".join(str(int(character, 36)) for character in rotated))
        return f"{value[:2]}{98 - number % 97:02}{value[4:]}"
    return value
