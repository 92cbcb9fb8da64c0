"""Regex patterns for candidate PII spans, and the labelers that vote on each candidate.

Labelers are column expressions over a candidate's ``kind`` and ``value``, and the context ``before`` and ``after`` it.
A vote is 1 for PII, -1 for non-PII, and 0 to abstain.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "secret", "name")

# Labelers with a known prior accuracy: a check digit rejects 90% of numbers that are not card numbers.
PRIOR_ACCURACIES = {"checksum": 0.9}


class CandidateFinder(NamedTuple):
    """A candidate pattern for one PII kind. ``clue`` is a cheaper prefilter matching every text that ``pattern`` does."""

    kind: str
    pattern: str
    clue: str
    is_base: bool = False


# The first and last words in a sequence of capitalised words, and a prefilter for texts containing such a sequence.
_FIRST_NAME_PATTERN = r"\p{Lu}(?<!\p{L}.)\p{Ll}++"
_LAST_NAME_PATTERN = (
    r"(?:O'|Ma?c)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?+(?!\p{L}| \p{Lu}\p{Ll})"
)
_NAME_PREFILTER_PATTERN = r"\p{Lu}\p{Ll}++\.? (?:[bdv]..? )?\p{Lu}"

# Possessive quantifiers and lookbehinds keep matching time linear and stack depth constant on runs of any length.
FINDERS = (
    CandidateFinder(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        True,
    ),
    CandidateFinder(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9]", True
    ),
    CandidateFinder("card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", True),
    CandidateFinder("phone", r"\+[0-9][ ().0-9-]+[0-9]", "[0-9]", True),
    CandidateFinder(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        r"[\[(]",
    ),
    CandidateFinder(
        "card",
        r"(?<![0-9-])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        "[0-9]",
    ),
    CandidateFinder(
        "phone",
        r"(?<![0-9+])(?:\+1 ?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        "[0-9]",
    ),
    CandidateFinder(
        "phone",
        r"(?<![\w+.-]|[0-9)] )\(?[0-9]{2,5}\)?(?:[ ./-]?[0-9]){5,10}+(?![ -]?[0-9]|\w)",
        "[0-9]",
    ),
    CandidateFinder(
        "national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]"
    ),
    CandidateFinder(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        "[0-9]",
    ),
    CandidateFinder("secret", r"""(?<=[=:] ?["']?)[^\s"'=:]{5,}[^\s"'=:.,;]""", "[=:]"),
    CandidateFinder(
        "name", rf"{_FIRST_NAME_PATTERN} {_LAST_NAME_PATTERN}", _NAME_PREFILTER_PATTERN
    ),
    CandidateFinder(
        "name",
        rf"{_FIRST_NAME_PATTERN} (?:\p{{Lu}}(?:\p{{Ll}}++|\.)|van|von|de|da|bin) {_LAST_NAME_PATTERN}",
        _NAME_PREFILTER_PATTERN,
    ),
    CandidateFinder(
        "name",
        rf"(?=\p{{Lu}})(?<=\b(?:Mr|Mrs|Ms|Miss|Dr|Prof)\.? ){_LAST_NAME_PATTERN}",
        _NAME_PREFILTER_PATTERN,
    ),
)

# Common given names in English, Spanish, French, German and Arabic.
GIVEN_NAMES = """
    James John Robert Michael William David Richard Joseph Thomas Charles Daniel Matthew Paul Peter George Alice
    Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Emily Emma Olivia Jane Laura Anna
    José Juan Carlos Luis Miguel Javier María Maria Carmen Lucía Jean Pierre Michel Philippe Marie Sophie Camille
    Hans Klaus Jürgen Stefan Andreas Ursula Sabine Mohamed Ahmed Mahmoud Omar Youssef Fatma Aisha Mariam
""".split()

# Nouns that end the names of places, organisations and documents.
NON_PERSON_HEAD_NOUNS = """
    Street Avenue Road Square Park River Lake Bay Island Valley Town City County Bridge Tower Station Hall Church
    University College School Institute Hospital Airport Museum Library Hotel
    Company Corporation Inc Ltd Group Bank Foundation License Commons Prize Act
""".split()

# Gazetteer patterns for values that indicate PII, by kind: given names, common top-level domains, major card network
# prefixes, and API key prefixes.
_GAZETTEER_PATTERNS = {
    "name": f"^(?:{'|'.join(GIVEN_NAMES)}) ",
    "email": r"\b(?:com|org|net|edu|gov|uk|de|fr|es|eg)$",
    "card": r"^(?=4|5[1-5]|3[47]|6011)(?:[0-9][ -]?){15,16}$",
    "secret": r"^(?:AKIA|AIza|ghp_|glpat-|sk-|sk_live_|xox[bp]-)",
}

# Titles and other words that precede a person's name.
_TITLES = "mr|mrs|ms|miss|dr|prof|dear|name|signed|regards|sincerely|patient|customer|applicant|author|attn"

# Gazetteer patterns for non-PII values: institutions, titles, system mailboxes, prefixes outside the card networks,
# reserved IP addresses, toll-free numbers, and password placeholders.
_EXEMPT_PATTERNS = {
    "name": f" (?:{'|'.join(NON_PERSON_HEAD_NOUNS)})$|^(?i:the|{_TITLES}) ",
    "email": r"^(?:no-?reply|postmaster|webmaster)\b",
    "card": r"^[01789]",
    "ip": r"^(?:0|127|255)\.",
    "phone": r"^(?:\+1 ?)?\(?8(?:00|88|77)\b",
    "secret": r"(?i)^(?:required|optional|string|hidden|redacted|example|x++|\*++)$",
}

# Standard formats for each kind.
_VALID_FORMAT_PATTERNS = {
    "email": r"[A-Za-z]{2}$",
    "ip": r"^(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$",
    "card": r"^(?:[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{5})$",
    "phone": (
        r"^(?:\+(?:[ ().-]{0,2}[0-9]){10,15}|\([2-9].{11,12}|[2-9]..([.-])...\1...."
        r"|(?=(?:\D*+\d){10,11}$)\(?0[1-9][0-9]{0,3}\)?[ -][0-9 -]++)$"
    ),
    "national_id": r"^(?!000|666|9)...-(?!00)..-(?!0000)",
}

# Formats that indicate a false positive: dates, year ranges and decimals; function calls, variables and paths.
_INVALID_FORMAT_PATTERNS = {
    "email": "^",
    "ip": "^",
    "national_id": "^",
    "phone": r"^(?:(?:19|20)\d\d[./-]\d\d?[./-]?\d\d?\b|\d\d[./-]\d\d[./-](?:19|20)\d\d\b|\d++\.\d++$)",
    "secret": r"^(?:[A-Za-z_][\w.]*+[(\[]|[a-z]++(?:[_.][a-z]++)++\W*+$|[$<{%/\[])",
}

# Context keywords that typically precede each kind.
_CONTEXT_CUES = {
    "email": "e-?mail|mail|contact|write to",
    "ip": "ip|ip address|host|client|logged in from",
    "card": "card|visa|mastercard|amex|credit|debit",
    "phone": "phone|telephone|tel|mobile|cell|fax|call|dial",
    "national_id": "ssn|social security|national id",
    "secret": "token|secret|password|passphrase|passwd|pwd|bearer|(?:api|access|auth|secret|private)[ _-]?key",
    "name": _TITLES,
}

# Keywords that precede non-personal numbers or codes, and words that precede names of places and things.
_NON_PII_CUES = "version|release|isbn|order|invoice|serial|part|tracking|commit|checksum|hash|md5|sha-?1|sha-?256"
_NON_PERSON_CUES = "the|an?|in|at|near|into|across"

# Text that typically follows a person's name or a numeric amount, respectively.
_PERSON_SUFFIX_PATTERN = (
    r"^(?:,? (?:said|says|told|wrote|aged|born|was born|Jr|PhD|MD)\b| <\S+@)"
)
_AMOUNT_SUFFIX_PATTERN = (
    r"^ ?(?:[%$€£](?![%$€£])|(?:dollars|euros|people|bytes|km|kg)\b)"
)


def _matches_kind_pattern(patterns: dict[str, str], column: str) -> Column:
    """Check whether ``column`` matches the pattern for the candidate's kind. False if the kind has no pattern."""
    conditions = (
        F.when(F.col("kind") == kind, F.col(column).rlike(pattern))
        for kind, pattern in patterns.items()
    )
    return F.coalesce(*conditions, F.lit(False))


def _preceding_cue_pattern(keywords: str) -> str:
    return rf"(?i)(?<!\p{{L}})(?:{keywords})(?:\W+(?:number|no|id|is|was|me|us|at|on))*\W+$"


def _extract_digits() -> Column:
    return F.regexp_replace("value", "[^0-9]", "")


def _is_card_number() -> Column:
    """Check whether the value has 14 to 19 digits and passes the Luhn check."""
    reversed_digits = F.split(F.reverse(_extract_digits()), "").cast("ARRAY<INT>")
    terms = F.transform(
        reversed_digits,
        lambda n, i: F.when(i % 2 == 0, n).when(n < 5, 2 * n).otherwise(2 * n - 9),
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(
        F.length(_extract_digits()).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def is_valid() -> Column:
    """Check whether a base pattern match passes validation, in which case it is kept regardless of the votes."""
    kind = F.col("kind")
    return (
        F.when(
            kind == "ip",
            F.col("value").rlike(
                r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$"
            ),
        )
        .when(kind == "card", _is_card_number())
        .when(kind == "phone", F.length(_extract_digits()).between(10, 15))
        .otherwise(True)
    )


def is_plausible() -> Column:
    """Check that card candidates have 13 to 19 digits. Other kinds always pass.

    The base card pattern matches every number, and nearly all are far too short or too long to be card numbers.
    """
    return (F.col("kind") != "card") | F.length(_extract_digits()).between(13, 19)


def labeler_votes() -> dict[str, Column]:
    """Return each labeler's vote expression: two check the value's format, one uses gazetteers, and four use context."""
    kind = F.col("kind")
    before = F.col("before")
    after = F.col("after")
    has_non_person_cue = F.when(
        kind == "name", before.rlike(rf"(?i)\b(?:{_NON_PERSON_CUES}) \z")
    )
    rules = {
        "layout": F.when(
            _matches_kind_pattern(_VALID_FORMAT_PATTERNS, "value"), 1
        ).when(_matches_kind_pattern(_INVALID_FORMAT_PATTERNS, "value"), -1),
        "checksum": F.when(kind != "card", 0)
        .when(_is_card_number(), 1)
        .when(kind == "card", -1),
        "gazetteer": F.when(_matches_kind_pattern(_EXEMPT_PATTERNS, "value"), -1).when(
            _matches_kind_pattern(_GAZETTEER_PATTERNS, "value"), 1
        ),
        "cue": F.when(
            _matches_kind_pattern(
                {
                    kind: _preceding_cue_pattern(keywords)
                    for kind, keywords in _CONTEXT_CUES.items()
                },
                "before",
            ),
            1,
        ),
        "counter_cue": F.when(
            has_non_person_cue.otherwise(
                before.rlike(_preceding_cue_pattern(_NON_PII_CUES))
            ),
            -1,
        ),
        "sequel": F.when(
            (kind == "name") & after.rlike(_PERSON_SUFFIX_PATTERN), 1
        ).when(after.rlike(_AMOUNT_SUFFIX_PATTERN), -1),
        "inside_word": F.when(
            before.rlike(r"[\p{L}\p{N}]\z") | after.rlike(r"^[\p{L}\p{N}]"), -1
        ),
    }
    return {name: rule.otherwise(0) for name, rule in rules.items()}
