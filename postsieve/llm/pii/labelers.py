"""High-recall PII candidate patterns and labeling functions for weak supervision.

A labeler votes 1 for PII, -1 for non-PII, or 0 to abstain. No labeler is treated as ground truth.
"""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, when

from postsieve.llm.pii.rules import MAILBOX, OCTET, has_digit_count_between, passes_luhn
from postsieve.llm.pii.spans import find_all

# Gazetteers: common mail providers and top-level domains, role-based mailboxes, country calling
# codes, common English, German, French and Spanish given names, and place/organization suffixes.
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud orange outlook proton protonmail yahoo"
TOP_LEVEL_DOMAINS = "at ca ch com de edu es eu fr gov info io it mx net nl org uk us"
ROLE_MAILBOXES = "abuse admin info no-reply noreply postmaster sales support webmaster"
CALLING_CODES = "1 31 32 33 34 39 41 43 44 49 52 54 55 61 81 86 91"
GIVEN_NAMES = """
    Alice Anna Antonio Barbara Camille Carlos Carmen Claire Daniel David Elizabeth Emma Hans Isabel
    James Javier Jean Jennifer John José Juan Julia Jürgen Klaus Laura Linda Lucía Luis Maria María
    Marie Mary Michael Nathalie Patricia Paul Peter Pierre Robert Sabine Sarah Sophie Susan Thomas
    Ursula William Wolfgang
"""
PLACE_AND_ORG_WORDS = "Avenue Company Hotel Inc Ltd Road School Street University"
# Context cues: words that precede a person's name, and words that precede non-PII numbers.
NAME_CUES = (
    "Dear Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Name Prof Señor Señora Sr Sra"
)
NON_PII_CUES = (
    "build commit doi invoice isbn order release revision serial sku ticket version"
)

NEVER_MATCH_PATTERN = "(?!)"


def build_alternation_pattern(words: str) -> str:
    return f"(?:{'|'.join(map(re.escape, words.split()))})"


def build_left_context_pattern(words: str, max_gap_words: int = 0) -> str:
    """Build a regex for text ending in one of ``words`` plus up to ``max_gap_words`` more words."""
    gap_pattern = rf"(?:\P{{L}}+\p{{L}}+){{0,{max_gap_words}}}"
    return rf"(?iu)(?<!\p{{L}}){build_alternation_pattern(words)}{gap_pattern}[^\p{{L}}0-9]{{0,4}}$"


class PiiType(NamedTuple):
    """Labeler configuration for one PII type. All string fields are regular expressions."""

    only_if: str
    candidate: str
    is_possible: Callable[[Column], Column]
    usual_form: str
    known: str
    harmless: str
    cue: str


_AT = r"(?:@| ?[\[(](?:at|AT)[\])] ?)"
_DOT = r"(?:\.| ?[\[(](?:dot|DOT|\.)[\])] ?)"
_CAPITALIZED = rf"(?!{build_alternation_pattern(NAME_CUES)}\P{{L}})\p{{Lu}}\p{{Ll}}++"
PII_TYPES = {
    "email": PiiType(
        only_if=r"[@\[(]",
        candidate=rf"{MAILBOX}{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        is_possible=lambda value: value.rlike("[A-Za-z]{2}$"),
        usual_form="^.{6,254}$",
        known=rf"(?i)\W{build_alternation_pattern(MAIL_PROVIDERS)}\W|\W{build_alternation_pattern(TOP_LEVEL_DOMAINS)}$",
        harmless=rf"(?i)^{build_alternation_pattern(ROLE_MAILBOXES)}{_AT}",
        cue=build_left_context_pattern(
            "contact correo courriel e-mail email mail write", 2
        ),
    ),
    "ip": PiiType(
        only_if="[0-9]",
        candidate=(
            rf"(?<![0-9])[0-9]++(?:{_DOT}[0-9]++){{3,}}+"
            r"|(?<![\p{XDigit}:])\p{XDigit}{1,4}+(?::\p{XDigit}{0,4}+){3,7}+"
        ),
        is_possible=lambda value: value.rlike(
            rf"^{OCTET}(?:{_DOT}{OCTET}){{3}}$|::|(?::\w+){{7}}"
        ),
        usual_form=r"^[0-9]{1,3}(?:[^0-9:]+[0-9]{1,3}){3}$|^\p{XDigit}{4}:",
        # Prefixes of public IPv6 addresses; unspecified, loopback and broadcast addresses.
        known="(?i)^(?:2001|2003|240.|260.|2a0.):",
        harmless=r"^(?:0|127|255)\D",
        cue=build_left_context_pattern(
            "addr address client host ip ipv4 ipv6 login", 2
        ),
    ),
    "card": PiiType(
        only_if="[0-9]",
        candidate=r"[0-9](?:[ .-]?[0-9]){12,}+",
        is_possible=lambda value: has_digit_count_between(value, 13, 19)
        & passes_luhn(value),
        usual_form=r"^[0-9]{4}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$",
        # Issuer prefixes of the major card networks; leading digits that they do not use.
        known="^(?:2[2-7]|3[04-8]|4|5[1-5]|6011|62|64|65)",
        harmless="^[01789]",
        cue=build_left_context_pattern(
            "amex card carte karte kreditkarte mastercard tarjeta visa", 2
        ),
    ),
    "phone": PiiType(
        only_if="[0-9]",
        candidate=r"\+?\(?[0-9](?:[ ()./-]{0,2}+[0-9]){6,}+",
        is_possible=lambda value: has_digit_count_between(value, 7, 15),
        usual_form=(
            r"^\+|^(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$"
            r"|^0[1-9](?:[ .][0-9]{2}){4}$|^\(?0[0-9]{2,4}\)?[ /][0-9]{3,4} ?[0-9]{3,4}$"
        ),
        known=rf"^(?:\+|00){build_alternation_pattern(CALLING_CODES)}[ (.-]",
        # Toll-free prefixes, and dates.
        harmless=r"^\(?(?:0800|800|877|888)\D|^(?:19|20)[0-9]{2}[./-][01][0-9][./-][0-3][0-9]",
        cue=build_left_context_pattern(
            "call cell fax mobile phone tel telefon teléfono téléphone", 2
        ),
    ),
    "name": PiiType(
        only_if=r" \p{Lu}(?<=\p{Ll} .)",
        candidate=rf"(?=\p{{Lu}})(?<!\p{{L}}){_CAPITALIZED}(?: {_CAPITALIZED})++",
        is_possible=lambda value: value.rlike(r"^(\S++)(?: (?!\1(?!\S))\S++){1,3}$"),
        usual_form=NEVER_MATCH_PATTERN,
        known=rf"(?:^| ){build_alternation_pattern(GIVEN_NAMES)} ",
        harmless=rf" {build_alternation_pattern(PLACE_AND_ORG_WORDS)}$",
        cue=build_left_context_pattern(NAME_CUES),
    ),
}


def _vote(is_negative: Column, is_positive: Column) -> Column:
    return when(is_negative, -1).when(is_positive, 1).otherwise(0)


def by_pattern(kind: PiiType, candidate: Column) -> Column:
    """Vote on whether the value is valid for this PII type and matches its typical format."""
    return _vote(
        ~kind.is_possible(candidate.value), candidate.value.rlike(kind.usual_form)
    )


def by_gazetteer(kind: PiiType, candidate: Column) -> Column:
    """Vote on whether part of the value matches a known non-PII or PII gazetteer entry."""
    return _vote(
        candidate.value.rlike(kind.harmless), candidate.value.rlike(kind.known)
    )


def by_cue(kind: PiiType, candidate: Column) -> Column:
    """Vote based on cue words preceding the value."""
    left_context = candidate.before
    return _vote(
        left_context.rlike(build_left_context_pattern(NON_PII_CUES, 1)),
        left_context.rlike(kind.cue),
    )


def by_boundary(kind: PiiType, candidate: Column) -> Column:
    """Vote non-PII if the value is embedded in a longer word, path or identifier."""
    is_embedded = candidate.before.rlike(r"[\p{L}0-9_/#]\z") | candidate.after.rlike(
        r"^[\p{L}0-9_]"
    )
    return _vote(is_embedded, lit(False))


# Maps each labeler to its prior accuracy.
LABELERS = {by_pattern: 0.9, by_gazetteer: 0.75, by_cue: 0.85, by_boundary: 0.9}


def find_candidates(text: Column, kind: str) -> Column:
    """Return the candidates of this PII type in ``text``, in the format of :func:`find_all`."""
    return find_all(text, PII_TYPES[kind].candidate, PII_TYPES[kind].only_if)


def votes(candidate: Column, kind: str) -> Column:
    """Return an array with one vote per labeler in ``LABELERS``."""
    return array(*(labeler(PII_TYPES[kind], candidate) for labeler in LABELERS))
