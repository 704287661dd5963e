"""Feature extraction for PII candidates: kind, format and surrounding context."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, length, when

from skyledger.llm.expressions import count_matches
from skyledger.llm.pii.patterns import (
    KINDS,
    has_valid_octets,
    passes_luhn,
    passes_mod97,
)

# Each feature counts the matches of a pattern within the candidate.
_FORMAT = {
    "digits": r"\d",
    "capitals": "[A-Z]",
    "small letters": "[a-z]",
    "letters beyond f": "[g-zG-Z]",
    "numbers": r"\d+",
    "spaces": " ",
    "dots": r"\.",
    "hyphens": "-",
    "colons": ":",
    "slashes": "/",
    "underscores": "_",
    "brackets": r"[\[({]",
    "at sign": "@",
    "spelt dot": r"(?i)\bdot\b",
    "ends like a domain": r"(?i)\W(?:com|org|net|edu|gov|info|io|de|es|fr|uk)$",
    "double colon": "::",
    "leading plus": r"^\+",
    "leading zero": r"^\(?0",
    "card issuer": "^(?:4|5[1-5]|3[47]|6011)",
    "grouped 3, 3, 4": r"(?<!\d)\d{3}\D{1,2}\d{3}\D\d{4}$",
    "date": r"^(?:\d{4}[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-]\d{4})(?!\d)",
    "key prefix": "^(?:AKIA|ASIA|AIza|gh[opsu]_|sk[_-]|xox[abp]-|eyJ)",
}

# Context keywords for each PII kind, in English, French, German and Spanish.
_CUES = {
    "email": "e?-?mail|contact|write to|reach|courriel|kontakt|correo",
    "ip": "ip|ipv[46]|address|host|server|client|login from",
    "card": "card|visa|mastercard|amex|payment|carte|kreditkarte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|téléphone|telefon|teléfono",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|transfer|compte|konto|cuenta",
    "secret": "pass(?:word|wd|wort|phrase)?|pwd|secret|token|(?:api)?key|bearer|contraseña",
}
_NON_PII_CUES = (
    "order|invoice|isbn|sku|part|serial|tracking|ticket|version|release|section|page|total|price|"
    "date|time|timestamp|commit|checksum|sha|md5|hash|uuid|id|colou?r|available|visit"
)
# A cue matches only if at most two words separate it from the candidate.
_CUE = r"(?iu)(?<!\p{{L}})(?:{})(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+$"

_BEFORE = {
    "harmless cue": _CUE.format(_NON_PII_CUES),
    "secret assigned": rf"""(?iu)(?<!\p{{L}})(?:{_CUES["secret"]})["']? ?[=:] ?["']?$""",
    "assigned": r"""[=:] ?["']?$""",
    "continues a number": r"\d[.,/-]$",
    "follows a number": r"\d $",
    "currency": "[$€£#] ?$",
}
_AFTER = {
    "number goes on": r"^[.,:/-]\d",
    "number follows": r"^ \d",
    "unit": r"(?i)^ ?(?:[%€]|(?:usd|eur|km|kg|ms|bytes)\b)",
}


def extract_features(match: Column) -> Column:
    """Return a candidate's features as an array of small non-negative integers."""
    kind, value = match["kind"], match["value"]
    has_kind_cue = coalesce(
        *(
            when(kind == name, match["before"].rlike(_CUE.format(_CUES[name])))
            for name in KINDS
        )
    )
    is_valid = (
        when(kind == "ip", has_valid_octets(value))
        .when(kind == "card", passes_luhn(value))
        .when(kind == "iban", passes_mod97(value))
        .otherwise(False)
    )
    flags = [*(kind == name for name in KINDS), has_kind_cue, is_valid]
    counts = (
        count_matches(match[field], pattern)
        for field, patterns in (
            ("value", _FORMAT),
            ("before", _BEFORE),
            ("after", _AFTER),
        )
        for pattern in patterns.values()
    )
    return array(*(flag.cast("int") for flag in flags), length(value), *counts)
