"""Normalize job board advert requirements so that variant wordings map to the same keyword."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobpanel.functions.text import WHITESPACE_PATTERN, remove_substring

RewriteRule = tuple[str, str]


def whole_word_pattern(word: str) -> str:
    """Build a regex that matches ``word`` when it is not preceded or followed by a letter.

    Placing the lookbehind after the word is several times faster than evaluating it at every position. In Java,
    a letter can span two chars (a surrogate pair).
    """
    return rf"{word}(?<!\p{{L}}{{1,2}}{word})(?!\p{{L}})"


# (pattern, replacement) rules for degree names, two abbreviations, and phrases treated as a single token.
SYNONYMS: tuple[RewriteRule, ...] = (
    ("bs/ba|university|bachelors|masters", "bachelor"),
    (whole_word_pattern("leaders"), "leadership"),
    (whole_word_pattern("ms"), "microsoft"),
    ("good looking", "good-looking"),
    ("hard working", "hard-working"),
    ("attention to detail", "attention-to-detail"),
)

# Rules used to build the legacy feature tables. The two abbreviation patterns consume adjacent characters, so
# "systems and" becomes "systmicrosoftand". Use only for comparison with those tables.
LEGACY_SYNONYMS: tuple[RewriteRule, ...] = (
    SYNONYMS[0],
    ("leaders[ |$]", "leadership"),
    (r"[^|\s]ms ", "microsoft"),
    *SYNONYMS[3:],
)

# Remove bytes repr artifacts (b' and \xe2), Unicode digits, the resulting extra spaces, and punctuation.
_CLEANUP_RULES: tuple[RewriteRule, ...] = (
    (r"""(?m)^b['"]""", ""),
    (r"\\x\p{XDigit}{2}", ""),
    (r"\p{Nd}", ""),
    ("  +", " "),
    (r"""["'()\[\];.-]""", ""),
)

# Matches any whitespace sequence except a single space.
_IRREGULAR_WHITESPACE_PATTERN = f"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}++|(?<! ))"


def normalized_requirements(
    items: Column | str, synonyms: Sequence[RewriteRule] = SYNONYMS
) -> Column:
    """Join requirements into one string, remove digits, punctuation and bytes repr artifacts, and apply synonyms.

    Case is preserved. Items contain no newlines once whitespace is collapsed, so a newline is a safe delimiter.
    Subsequent replacements then run once per advert instead of once per item, without matching across items.
    """
    cleaned = F.transform(
        items,
        lambda item: F.trim(F.regexp_replace(item, _IRREGULAR_WHITESPACE_PATTERN, " ")),
    )
    lines = F.concat_ws("\n", cleaned)
    for pattern, replacement in (*_CLEANUP_RULES, *synonyms):
        lines = F.regexp_replace(lines, pattern, replacement)
    return F.replace(remove_substring(lines, "\\"), F.lit("\n"), F.lit(" "))
