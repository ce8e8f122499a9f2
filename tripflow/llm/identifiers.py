"""Regex-based PII detection, implemented as column expressions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.llm.spans import matches


@dataclass(frozen=True)
class Detector:
    """A regex detector for one ``kind`` of PII entity.

    ``cue`` is a cheap prefilter pattern used to skip texts that cannot match. ``normalised`` maps
    variants of an entity to a canonical form; matches whose canonical form fails ``valid`` are dropped.
    """

    kind: str
    pattern: str
    cue: str = ""
    normalised: Callable[[Column], Column] = F.lower
    valid: Callable[[Column], Column] = F.isnotnull

    def spans(self, text: Column) -> Column:
        def to_span(match: Column) -> Column:
            return F.struct(
                F.lit(self.kind).alias("kind"),
                match.start.alias("start"),
                match.end.alias("end"),
                self.normalised(match.value).alias("entity"),
            )

        candidate_spans = F.transform(matches(text, self.pattern), to_span)
        return F.filter(candidate_spans, lambda span: self.valid(span.entity))


def find_identifier_spans(text: Column, detectors: tuple[Detector, ...]) -> Column:
    """Return the detected spans (``kind``, ``start``, ``end``, ``entity``) in detector order."""
    prefilter = "|".join(dict.fromkeys(detector.cue for detector in detectors))
    spans = F.concat(*(detector.spans(text) for detector in detectors))
    return F.when(text.rlike(prefilter), spans).otherwise(F.array())


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    return address.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def _is_card_number(digits: Column) -> Column:
    def add_digit(acc: Column, pos_from_end: Column) -> Column:
        weighted = F.substring(digits, -pos_from_end, 1).cast("int") * (
            2 - pos_from_end % 2
        )
        return acc + F.when(weighted > 9, weighted - 9).otherwise(weighted)

    luhn_sum = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit)
    return F.when(F.length(digits).between(13, 19), luhn_sum % 10 == 0).otherwise(False)


def _is_phone_number(digits: Column) -> Column:
    return F.length(digits).between(9, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching time
# linear and avoid stack overflows on very long runs of letters or digits.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_PREFILTER = "[0-9@]"

STANDARD_DETECTORS = (
    Detector("email", _EMAIL, _PREFILTER),
    Detector("ip", _IP, _PREFILTER, valid=_has_valid_octets),
    Detector("card", _CARD, _PREFILTER, _extract_digits, _is_card_number),
    Detector("phone", _PHONE, _PREFILTER, _extract_digits, _is_phone_number),
)
