"""PII entity kinds and the noisy labeling functions that vote on candidates: 1 positive, -1 negative, 0 abstain."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.llm.expressions import find_all, let

# Gazetteers: common English, French, German and Spanish names, and words that indicate non-person entities.
GIVEN_NAMES = """
    alice ana andreas anna antonio barbara carlos carmen catherine charles claire daniel david elizabeth emily emma
    francisco françois hans isabel james jane javier jean jennifer john josé joseph juan julia jürgen karen klaus laura
    linda lucía manuel maria maría marie mary michael michel monika nathalie patricia paul peter philippe pierre richard
    robert sabine sarah sophie stefan susan thomas ursula william wolfgang
"""
FAMILY_NAMES = """
    anderson becker bernard brown davis dubois dupont durand fernández fischer garcia garcía gonzález hoffmann jackson
    johnson jones laurent lee lefebvre lópez martin martínez meyer miller moore moreau müller pérez petit rodríguez
    sánchez schmidt schneider schulz smith taylor thompson wagner weber williams wilson
"""
NON_PERSON_WORDS = """
    airport bank college commons company corporation foundation general hospital hotel inc institute licence license
    ltd museum noreply public school software states the united university version
"""
TOP_LEVEL_DOMAINS = "at be ca ch com de edu es eu fr gov info io mx net org uk us"
STREET_WORDS = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way"
)
STREET_SUFFIXES = "allee gasse platz strasse straße weg"

# Context cues: words that precede a name, and words that precede a non-PII number.
NAME_CUES = "Contact Dear Doctor Dr Frau Hello Herr Hi Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
NON_PII_CUES = (
    "build invoice isbn order part release serial sku ticket tracking version"
)


def _build_keyword_pattern(words: str) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike(r"^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"),
    )


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    reversed_digits = F.reverse(find_all(value, "[0-9]")).cast("array<int>")
    return (
        F.aggregate(
            F.transform(reversed_digits, weight_digit),
            F.lit(0),
            lambda total, digit: total + digit,
        )
        % 10
        == 0
    )


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(value, "^(.{4})(.*)$", "$2$1")
    return F.aggregate(find_all(rotated, "[A-Z0-9]"), F.lit(0), update_remainder) == 1


@dataclass(frozen=True)
class EntityKind:
    """Detection and labeling rules for one kind of PII. All patterns run in linear time and constant stack depth.

    pattern: regex that extracts potential candidates.
    base_rate: prior probability that a candidate is PII.
    cue: regex for the context that typically precedes the value.
    plausible: regex that must be found in a ``pattern`` match for it to count as a candidate.
    check: checksum or range validator.
    decisive: whether passing ``check`` is sufficient to confirm a candidate.
    shape: regex for the value's conventional format.
    listed: regex for lowercase gazetteer entries.
    """

    name: str
    pattern: str
    base_rate: float
    cue: str
    plausible: str = ""
    check: Callable[[Column], Column] | None = None
    decisive: bool = False
    shape: str | None = None
    listed: str | None = None


_EMAIL_CUE = _build_keyword_pattern("contact correo courriel email mail mailto write")
_PHONE_CUE = _build_keyword_pattern(
    "call cell fax mobile phone tel telefon teléfono téléphone"
)
_OBFUSCATED_AT = r"(?: ?[\[(]at[\])] ?)"
_OBFUSCATED_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"
_NUMBER_AND_STREET = rf"[0-9](?<![\w.-].)[0-9]{{0,4}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} {_build_keyword_pattern(STREET_WORDS)}"
_STREET_AND_NUMBER = rf"\p{{Lu}}\p{{Ll}}++(?= [0-9])(?<={'|'.join(STREET_SUFFIXES.split())}) [0-9]{{1,3}}[a-z]?(?!\w)"

ENTITY_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        base_rate=0.3,
        cue=_EMAIL_CUE,
        decisive=True,
        shape=r"^[A-Za-z0-9].*\.[A-Za-z]{2,}$",
        listed=rf"{_build_keyword_pattern(TOP_LEVEL_DOMAINS)}$",
    ),
    EntityKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        base_rate=0.1,
        cue=_build_keyword_pattern("address client host ip login"),
        check=_has_valid_octets,
        decisive=True,
    ),
    EntityKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        base_rate=0.1,
        cue=_build_keyword_pattern(
            "amex card carte karte kreditkarte mastercard tarjeta visa"
        ),
        plausible=r"^(?:[\x20-]?[0-9]){13,19}$",
        check=_passes_luhn,
        decisive=True,
        shape=r"^[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
        listed="^(?:34|37|4|5[1-5]|6011|65)",
    ),
    EntityKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        base_rate=0.1,
        cue=_PHONE_CUE,
        check=lambda value: F.length(_extract_digits(value)).between(9, 15),
        decisive=True,
        shape=r"^\+[0-9]{1,3}(?:[\x20.-]\(?[0-9]{1,4}\)?){2,5}$",
        listed=r"^\+(?:1|33|34|41|43|44|49|52)",
    ),
    EntityKind(
        "local_phone",
        r"(?=[(0-9])(?<![\w.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        base_rate=0.3,
        cue=_PHONE_CUE,
        shape=r"^(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}-)[0-9]{3}-[0-9]{4}$",
    ),
    EntityKind(
        "spelled_email",
        rf"(?<![\w.-])[\w.-]++{_OBFUSCATED_AT}[\w-]++(?:{_OBFUSCATED_DOT}[\w-]++)++",
        base_rate=0.3,
        cue=_EMAIL_CUE,
        listed=rf"{_build_keyword_pattern(TOP_LEVEL_DOMAINS)}$",
    ),
    EntityKind(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        base_rate=0.3,
        cue=_build_keyword_pattern("ssn social taxpayer"),
        check=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    EntityKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
        base_rate=0.3,
        cue=_build_keyword_pattern("account compte cuenta iban konto"),
        check=_passes_mod_97,
    ),
    EntityKind(
        "birth_date",
        r"[0-9](?<![\w./-].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})(?!\w)",
        base_rate=0.25,
        cue=_build_keyword_pattern(
            "birth birthday born dob geboren nacida nacido né née"
        ),
    ),
    EntityKind(
        "address",
        f"{_NUMBER_AND_STREET}|{_STREET_AND_NUMBER}",
        base_rate=0.25,
        cue=_build_keyword_pattern(
            "address home live lives living resides wohnhaft wohnt"
        ),
        listed=rf"{_build_keyword_pattern('avenue boulevard lane road street')}$|(?:gasse|strasse|straße) [0-9]",
    ),
    EntityKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_build_keyword_pattern(NAME_CUES)})\p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++){{1,2}}",
        base_rate=0.1,
        cue=rf"(?:{_build_keyword_pattern(NAME_CUES.lower())}\.?|name is|name:|signed,?) $",
        listed=_build_keyword_pattern(GIVEN_NAMES),
    ),
)


def _matches_pattern(text: Column, pattern: str | None) -> Column:
    return F.lit(False) if pattern is None else text.rlike(pattern)


def _vote(is_negative: Column, is_positive: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _label_by_shape(kind: EntityKind, match: Column) -> Column:
    is_repetitive = match["value"].rlike(
        r"(?<!\p{L})(\p{L}++) \1(?!\p{L})|^([0-9])(?:[ .-]?\2)++$"
    )
    return _vote(is_repetitive, _matches_pattern(match["value"], kind.shape))


def _label_by_validator(kind: EntityKind, match: Column) -> Column:
    return (
        F.lit(0)
        if kind.check is None
        else F.when(kind.check(match["value"]), 1).otherwise(-1)
    )


def _label_by_gazetteer(kind: EntityKind, match: Column) -> Column:
    non_person_pattern = _build_keyword_pattern(NON_PERSON_WORDS)
    return let(
        F.lower(match["value"]),
        lambda value: _vote(
            value.rlike(non_person_pattern), _matches_pattern(value, kind.listed)
        ),
    )


def _label_by_family_name(_: EntityKind, match: Column) -> Column:
    return (
        F.lower(match["value"]).rlike(_build_keyword_pattern(FAMILY_NAMES)).cast("int")
    )


def _label_by_context(kind: EntityKind, match: Column) -> Column:
    non_pii_pattern = rf"{_build_keyword_pattern(NON_PII_CUES)}(?: no| number)?\W*$"
    return let(
        F.lower(match["before"]),
        lambda context: _vote(context.rlike(non_pii_pattern), context.rlike(kind.cue)),
    )


LABELERS: dict[str, Callable[[EntityKind, Column], Column]] = {
    "shape": _label_by_shape,
    "check": _label_by_validator,
    "gazetteer": _label_by_gazetteer,
    "family_name": _label_by_family_name,
    "context": _label_by_context,
}

# Features passed to the span classifier in addition to the labeler votes.
FEATURE_EXTRACTORS: dict[str, Callable[[Column], Column]] = {
    "follows_colon": lambda match: match["before"].rlike(r"[:=] *\z"),
    "opens_sentence": lambda match: match["before"].rlike(r"(?:[.!?] |\n|\A)\z"),
    "is_long": lambda match: F.length(match["value"]) > 20,
}
