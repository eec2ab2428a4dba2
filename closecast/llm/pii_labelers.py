"""Candidate PII spans and the weak labeling functions that vote on them: 1 positive, -1 negative, 0 abstain.

| Labeler | Family | Checks |
| --- | --- | --- |
| `format` | Regex | Checksums, ranges and digit count; for names, words that rule out a name |
| `boundary` | Regex | Whether the span is only part of a longer token |
| `head` | Gazetteer | Span prefix: given name, mailbox, card issuer, calling code, network or country |
| `tail` | Gazetteer | Span suffix: surname or top-level domain |
| `context` | Context | Positive or negative cue words just before the span |

Gazetteers are incomplete, so they abstain on unlisted values. In addition to its votes, each span has `traits`:
features of its context and its own text that are used only by the classifier.

All repetition in the patterns is possessive or anchored to the start of a run, so matching takes linear time and
cannot overflow the stack on long runs.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    conv,
    lit,
    lower,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from closecast.llm import gazetteers
from closecast.llm.columns import bind_once
from closecast.llm.spans import find_spans

LABELERS = ("format", "boundary", "head", "tail", "context")
SPAN_FEATURES = (
    "starts_sentence",
    "follows_colon",
    "ends_clause",
    "repeats_word",
    "has_name_parts",
)


@dataclass(frozen=True)
class GazetteerLookup:
    """Positive and negative patterns for a lowercased value. Abstains if neither matches; `against` takes priority."""

    favour: str | None = None
    against: str | None = None

    def vote(self, value: Column) -> Column:
        vote = lit(0) if self.favour is None else value.rlike(self.favour).cast("int")
        return (
            vote
            if self.against is None
            else when(value.rlike(self.against), -1).otherwise(vote)
        )


@dataclass(frozen=True)
class PiiKind:
    """A PII type. Its pattern runs only on texts that pass the `hint` prefilter: a digit, an at sign or anything.

    A span that fails a `strict` check is never reported; a span of a `conclusive` kind that passes its check always
    is. A check that returns null abstains. At most `cue_gap` words may separate one of the `cues` from the span.
    """

    name: str
    pattern: str
    hint: str
    cues: str
    check: Callable[[Column], Column] | None = None
    head: GazetteerLookup = GazetteerLookup()
    tail: GazetteerLookup = GazetteerLookup()
    strict: bool = False
    conclusive: bool = False
    cue_gap: int = 2


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, words))})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return value.rlike(r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def passes_luhn_check(digits: Column) -> Column:
        total = aggregate(
            transform(split(reverse(digits), ""), luhn_term),
            lit(0),
            lambda acc, x: acc + x,
        )
        return when(digits.rlike(r"\A.{14,19}\z"), total % 10 == 0).otherwise(False)

    return bind_once(_extract_digits(value), passes_luhn_check)


def _is_phone(value: Column) -> Column:
    return _extract_digits(value).rlike(r"\A.{10,15}\z")


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), r"\A(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_mod97) == 1


def _is_plausible_name(value: Column) -> Column:
    non_name_pattern = rf"\b{_regex_alternation(gazetteers.NAME_STOP_WORDS)}\b|\w{{4}}{_regex_alternation(gazetteers.NOUN_SUFFIXES)}\b"
    return when(value.rlike(f"(?iU){non_name_pattern}"), False)


_NAME_PREFIX_PATTERN = _regex_alternation(
    word.title() for word in gazetteers.NAME_PREFIXES
)
_NAME_WORD_PATTERN = r"(?:O['’]|Ma?c(?=\p{Lu}))?+\p{Lu}\p{Ll}++(?:-\p{L}\p{Ll}++)?+"
_NAME_PARTICLE_PATTERN = r"(?:\p{Lu}\.|van(?:\x20der)?|von|de|da|di|bin|al)\x20"
_NAME_PARTS_PATTERN = rf"\x20{_NAME_PARTICLE_PATTERN}|[\p{{Ll}}'’-]\p{{Lu}}|{_regex_alternation(gazetteers.SURNAME_SUFFIXES)}\z"
_DOMAIN_LOOKUP = GazetteerLookup(
    rf"\W{_regex_alternation(gazetteers.TOP_LEVEL_DOMAINS)}\z"
)
_CARD_ISSUER_LOOKUP = GazetteerLookup(
    rf"\A{_regex_alternation(gazetteers.CARD_PREFIXES)}"
)
_CALLING_CODE_LOOKUP = GazetteerLookup(
    rf"\A\+{_regex_alternation(gazetteers.CALLING_CODES)}"
)
_CARD_CUES = "card|visa|mastercard|amex|payment|karte|carte|tarjeta"
_EMAIL_CUES = "e-?mail|contact|write|from|courriel|correo"
_PHONE_CUES = "phone|call|mobile|cell|fax|tel|telefon|téléphone|teléfono"

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="at_sign",
        cues=_EMAIL_CUES,
        check=lambda value: lit(True),
        head=GazetteerLookup(
            "", rf"\A{_regex_alternation(gazetteers.ROLE_MAILBOXES)}@"
        ),
        tail=_DOMAIN_LOOKUP,
        strict=True,
        conclusive=True,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        hint="digit",
        cues="ip|address|host|client|login",
        check=_is_ip,
        head=GazetteerLookup(
            "", rf"\A{_regex_alternation(gazetteers.RESERVED_NETWORKS)}"
        ),
        strict=True,
        conclusive=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){13,}+",
        hint="digit",
        cues=_CARD_CUES,
        check=_is_card,
        head=_CARD_ISSUER_LOOKUP,
        strict=True,
        conclusive=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint="digit",
        cues=_PHONE_CUES,
        check=_is_phone,
        head=_CALLING_CODE_LOOKUP,
        strict=True,
        conclusive=True,
    ),
    # The next two match standard digit groupings, for cases where the greedy patterns above consume an adjacent number.
    PiiKind(
        "grouped_card",
        r"[0-9](?<![0-9]{2})[0-9]{3}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        hint="digit",
        cues=_CARD_CUES,
        check=_is_card,
        head=_CARD_ISSUER_LOOKUP,
        strict=True,
    ),
    PiiKind(
        "grouped_phone",
        r"\+[0-9]{1,3}\x20?(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        hint="digit",
        cues=_PHONE_CUES,
        check=_is_phone,
        head=_CALLING_CODE_LOOKUP,
    ),
    PiiKind(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+])(?<![0-9][\x20.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        hint="digit",
        cues=_PHONE_CUES,
        check=lambda value: _extract_digits(value).rlike(r"\A[2-9]..[2-9]"),
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        hint="digit",
        cues="ssn|social security|taxpayer",
        check=lambda value: ~value.rlike(r"\A(?:000|666|9)|-00-|-0000"),
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}+(?:\x20?[0-9]{1,3})?+",
        hint="digit",
        cues="iban|account|transfer|konto|compte|cuenta",
        check=_is_iban,
        head=GazetteerLookup(rf"\A{_regex_alternation(gazetteers.IBAN_COUNTRIES)}"),
        strict=True,
    ),
    PiiKind(
        "address",
        rf"[0-9](?<!\w.)[0-9]{{0,4}}(?:\x20\p{{Lu}}\p{{Ll}}++){{1,3}}\x20{_regex_alternation(gazetteers.STREET_TYPES)}\b",
        hint="digit",
        cues="address|lives?|resides?|ship|deliver",
        check=lambda value: ~value.startswith("0"),
    ),
    PiiKind(
        "person",
        rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?!{_NAME_PREFIX_PATTERN}\b)"
        rf"{_NAME_WORD_PATTERN}(?:\x20(?:{_NAME_PARTICLE_PATTERN})?{_NAME_WORD_PATTERN}){{1,2}}+",
        hint="anything",
        cues=f"{_regex_alternation(gazetteers.NAME_PREFIXES)}|name|named|name is|signed by|written by",
        cue_gap=0,
        check=_is_plausible_name,
        head=GazetteerLookup(
            rf"(?:\A|\x20){_regex_alternation(gazetteers.GIVEN_NAMES)}\x20"
        ),
        tail=GazetteerLookup(
            rf"\x20{_regex_alternation(gazetteers.SURNAMES)}(?:\x20|\z)",
            rf"\b{_regex_alternation(gazetteers.NON_PERSON_ENTITY_WORDS)}\b",
        ),
    ),
)

BASE_KINDS = tuple(kind.name for kind in PII_KINDS if kind.conclusive)

# Cue words indicating that the following number or name is not personal data.
_NEGATIVE_CUES = "version|release|build|order|invoice|isbn|serial|sku|model|section|licensed|copyright"


def label_candidate_spans(text: Column) -> Column:
    """Return a non-null text's candidate spans: `start`, `kind` (index in `PII_KINDS`), `end`, `votes` and `traits`."""

    def label_all_kinds(texts: Column) -> Column:
        return concat(
            *(
                _labelled(texts[kind.hint], kind_index, kind)
                for kind_index, kind in enumerate(PII_KINDS)
            )
        )

    texts_by_hint = struct(
        when(text.rlike("[0-9]"), text).otherwise("").alias("digit"),
        when(text.contains("@"), text).otherwise("").alias("at_sign"),
        text.alias("anything"),
    )
    return bind_once(texts_by_hint, label_all_kinds)


def _labelled(text: Column, kind_index: int, kind: PiiKind) -> Column:
    def label_span(span: Column) -> Column:
        value = span["value"]
        before = span["before"]
        after = span["after"]
        is_partial_token = before.rlike(r"[\p{L}\p{N}]\z") | after.rlike(
            r"\A[\p{L}\p{N}]"
        )
        has_cue = before.rlike(_build_cue_pattern(kind.cues, kind.cue_gap))
        votes = array(
            (
                lit(0)
                if kind.check is None
                else zeroifnull(2 * kind.check(value).cast("int") - 1)
            ),
            when(is_partial_token, -1).otherwise(0),
            kind.head.vote(lower(value)),
            kind.tail.vote(lower(value)),
            when(has_cue, 1)
            .when(before.rlike(_build_cue_pattern(_NEGATIVE_CUES, gap=2)), -1)
            .otherwise(0),
        )
        features = array(
            before.rlike(r"(?:\A|[.!?]\x20|\n)\z"),
            before.rlike(r":\s*\z"),
            after.rlike(r"\A(?:[,.;\n]|\z)"),
            value.rlike(r"\A(\S++)\x20\1\b"),
            value.rlike(_NAME_PARTS_PATTERN),
        )
        return struct(
            span["start"].alias("start"),
            lit(kind_index).alias("kind"),
            span["end"].alias("end"),
            votes.alias("votes"),
            features.alias("traits"),
        )

    return transform(find_spans(text, kind.pattern), label_span)


def _build_cue_pattern(cues: str, gap: int) -> str:
    """Build a regex that matches a cue word with at most `gap` words between it and the span."""
    return rf"(?iU)\b(?:{cues})\b(?:\W++\w++){{0,{gap}}}\W*+\z"
