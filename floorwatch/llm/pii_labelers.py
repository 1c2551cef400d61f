"""PII candidate detectors and the weak labelers that vote on each candidate.

A vote is 1 for PII, -1 for non-PII and 0 to abstain. The patterns use possessive quantifiers and
lookbehinds so that a character run of any length is scanned once, without recursion.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorwatch.llm.spans import evaluate_once

LABELERS = ("format", "boundary", "gazetteer", "context")
CONTEXT_CHARS = 32

# Gazetteers: common given names and surnames, street suffixes, email top-level domains, card
# issuer prefixes and country calling codes.
GIVEN_NAMES = """
    Alice Ana Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David
    Elizabeth Emily Emma Hans Isabel Jacques James Jane Javier Jean Jennifer John José Juan Julia
    Jürgen Klaus Laura Linda Lucía Luis Manuel Maria Marie Mary María Michael Michel Monika Nathalie
    Patricia Paul Peter Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas William
""".split()
SURNAMES = """
    Becker Bernard Brown Davis Doe Dubois Durand Fernández Fischer García González Johnson Jones
    Laurent López Martin Martínez Meyer Miller Moreau Müller Petit Pérez Rodríguez Schmidt Schneider
    Smith Sánchez Taylor Wagner Weber Williams Wilson
""".split()
STREET_WORDS = (
    "Avenue Boulevard Court Drive Lane Place Road Square Street Terrace Way".split()
)
MAIL_DOMAINS = "at ca ch com de edu es eu fr gov info io it mx net nl org uk us".split()
CARD_ISSUERS = "2[2-7] 3[04-8] 4 5[1-5] 6011 62 64[4-9] 65".split()
CALLING_CODES = "1 7 20 27 3[0-469] 4[013-9] 5[1-8] 6[0-6] 8[1246] 9[0-5]".split()
# Non-identifying IP addresses: unspecified, private, loopback, link-local and netmasks.
RESERVED_NETWORKS = (
    r"0 10 127 169\.254 172\.(?:1[6-9]|2[0-9]|3[01]) 192\.168 255".split()
)
# Context keywords indicating that the following number or name is not PII.
NON_PII_CUES = (
    "build chapter invoice isbn order part release section serial sku version"
)


@dataclass(frozen=True)
class Detector:
    """A candidate pattern for one kind of PII, with the checks and cues its labelers use.

    Well-formed matches from a `base` detector count as PII regardless of the other votes.
    """

    kind: str
    pattern: str
    well_formed: Callable[[Column], Column]
    listed: Callable[[Column], Column]
    cues: str
    base: bool = False

    def votes(self, match: Column) -> Column:
        """Return the labeler votes for a match, in `LABELERS` order."""
        value = match["value"]
        before = match["before"]
        after = match["after"]
        is_embedded = before.rlike(r"[\p{L}\p{N}_]\z") | after.rlike(r"^[\p{L}\p{N}_]")
        has_pii_cue = F.when(before.rlike(_cue_pattern(self.cues)), True)
        labels = (
            self.well_formed(value),
            F.when(is_embedded, False),
            self.listed(value),
            has_pii_cue.when(before.rlike(_cue_pattern(NON_PII_CUES)), False),
        )
        return F.array(
            *(F.coalesce(2 * label.cast("int") - 1, F.lit(0)) for label in labels)
        )


def _any_of(patterns: list[str]) -> str:
    return f"(?:{'|'.join(patterns)})"


def _cue_pattern(words: str) -> str:
    """Build a regex matching any cue word followed by at most two other words."""
    return rf"(?iu)(?<!\p{{L}}){_any_of(words.split())}(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+\z"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}\z")


def _is_card_number(value: Column) -> Column:
    """Return whether the value has 14 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    def is_valid(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
        return F.when(F.length(digits).between(14, 19), passes_luhn).otherwise(False)

    return evaluate_once(_extract_digits(value), is_valid)


def _has_known_card_issuer(value: Column) -> Column:
    return _extract_digits(value).rlike(
        rf"^(?=[0-9]{{14,19}}\z){_any_of(CARD_ISSUERS)}"
    )


def _is_known_name(value: Column) -> Column:
    has_given_name = F.substring_index(value, " ", 1).isin(GIVEN_NAMES)
    return has_given_name | F.substring_index(value, " ", -1).isin(SURNAMES)


def _abstain(_: Column) -> Column:
    return F.lit(None).cast("boolean")


PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
NAME_CUES = f"{TITLES} Author Contact Dear Name Nom Nombre Patient Signed"
CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}{1,24}+"

DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
        lambda value: F.when(value.rlike(rf"(?i)\.{_any_of(MAIL_DOMAINS)}\z"), True),
        "contact correo courriel email kontakt mail mailto write",
        base=True,
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ipv4_address,
        lambda value: F.when(value.rlike(rf"^{_any_of(RESERVED_NETWORKS)}\."), False),
        "address client host ip login server",
        base=True,
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        _is_card_number,
        _has_known_card_issuer,
        "amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
        base=True,
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
        lambda value: _extract_digits(value).rlike(
            rf"^{_any_of(CALLING_CODES)}[0-9]{{7,13}}\z"
        ),
        PHONE_CUES,
        base=True,
    ),
    Detector(
        "local_phone",
        r"[(0-9](?<![0-9]{2})[0-9]{2,4}+\)?[\x20./-][0-9]{3,4}+[\x20.-][0-9]{4}(?![0-9])",
        lambda value: F.when(
            value.rlike(r"^(?:\([2-9][0-9]{2}\) |[2-9][0-9]{2}-)"), True
        ),
        _abstain,
        PHONE_CUES,
    ),
    Detector(
        "national_id",
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda value: value.rlike(r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)"),
        _abstain,
        "security social ssn taxpayer",
    ),
    Detector(
        "street",
        rf"[0-9](?<![0-9.-][0-9])[0-9]{{0,4}}+(?: {CAPITALISED_WORD_PATTERN}){{2,4}}+",
        _abstain,
        lambda value: value.rlike(rf" {_any_of(STREET_WORDS)}(?: |\z)"),
        "address deliver lives resides ship",
    ),
    Detector(
        "name",
        rf"(?=\p{{Lu}})(?!{_any_of(NAME_CUES.split())} ){CAPITALISED_WORD_PATTERN} {CAPITALISED_WORD_PATTERN}",
        _abstain,
        _is_known_name,
        NAME_CUES,
    ),
)
KINDS = tuple(detector.kind for detector in DETECTORS)
BASE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.base)
