"""Spark SQL expressions that normalize text into two canonical forms for matching against benchmark items.

The *template* form replaces every number, unit and name with a typed slot. A multi-word number or name is a single
slot, so substituting another value does not shift later tokens. Names are detected by capitalization, which fails on
all-lowercase or all-uppercase text, so each text also gets a *case-folded* form with no slots.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Units of money, length, mass, volume, time and speed, each with the spellings used in word problems.
UNITS = """
    % percent, $ dollar dollars, cent cents, € euro euros, £ pound pounds lb lbs, yen,
    mm, cm centimeter centimeters, meter meters metre metres, km kilometer kilometers kilometre kilometres,
    inch inches, foot feet, yard yards, mile miles,
    mg, gram grams, kg kilogram kilograms, oz ounce ounces, ton tons,
    ml, liter liters litre litres, gallon gallons, cup cups,
    second seconds, minute minutes, hour hours, day days, week weeks, month months, year years, mph, degree degrees
"""
CANONICAL_UNITS = {
    spelling: unit.split()[0] for unit in UNITS.split(",") for spelling in unit.split()
}

# English number words and Chinese numerals.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
NUMBER_CHARACTERS = "零一二两三四五六七八九十百千万亿"

# Gendered pronouns, which can change when a name is substituted.
PRONOUNS = "he him his himself she her hers herself".split()

# Common sentence-initial words, excluded from name detection despite their capitalization.
SENTENCE_OPENERS = """
    The A An This That These Those There I It Its They We You Their Each Every All Some
    What Which Who Whom Whose When Where Why How If Then And But Or So After Before While
    In On At By For From Of To With Is Are Was Were Do Does Did Can Will Find Calculate Suppose
""".split()

# Token codes for the slot types. Ordinary words are represented by their hashes.
NUMBER, UNIT, NAME = 0, 1, 2
# Pronouns also share a code but are not slots, because "her" can validly map to both "him" and "his".
_PRONOUN = 3

# Scripts written without spaces, where each character is treated as a word: Thai, Lao, Tibetan, Burmese, Khmer,
# Japanese kana and Chinese characters.
_UNSPACED_SCRIPT_RANGES = r"\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{323AF}"
_LETTER_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]"
_DIGITS_PATTERN = r"\p{N}++(?:[.,/:]\p{N}++)*+"
# Match ASCII letters first so that most characters skip the slower Unicode check.
_WORD_PATTERN = rf"[A-Za-z]++{_LETTER_PATTERN}*+|{_LETTER_PATTERN}++|{_DIGITS_PATTERN}|[\p{{L}}\p{{M}}%$€£]"


def _with_capitalized_variants(words: list[str]) -> list[str]:
    return [*words, *map(str.capitalize, words)]


def _any_word_pattern(words: list[str]) -> str:
    """Build a regex matching any of these whole words, grouped by first letter so that most non-matches fail fast."""
    initials = sorted({word[0] for word in words})
    groups = (
        f"{initial}(?:{'|'.join(word[1:] for word in words if word[0] == initial)})"
        for initial in initials
    )
    return f"(?=[{''.join(initials)}])(?:{'|'.join(groups)})(?!{_LETTER_PATTERN})"


_NUMBER_WORD_PATTERN = _any_word_pattern(_with_capitalized_variants(NUMBER_WORDS))
_NUMBER_SEQUENCE_PATTERN = rf"(?:{_DIGITS_PATTERN}|{_NUMBER_WORD_PATTERN})(?:[ -]{_NUMBER_WORD_PATTERN})*+|[{NUMBER_CHARACTERS}]++"
_NAME_WORD_PATTERN = rf"(?=\p{{Lu}})(?!{_any_word_pattern([*SENTENCE_OPENERS, *map(str.capitalize, PRONOUNS)])}){_LETTER_PATTERN}++"
_TEMPLATE_WORD_PATTERN = rf"(?!{_any_word_pattern(NUMBER_WORDS)})[a-z]++{_LETTER_PATTERN}*+|{_NUMBER_SEQUENCE_PATTERN}|{_NAME_WORD_PATTERN}(?:[\s-]{_NAME_WORD_PATTERN})*+|{_WORD_PATTERN}"


def _extract_matches(pattern: str, text: Column) -> Column:
    """Extract all matches, consuming an optional trailing space to avoid testing every alternative against it."""
    return F.regexp_extract_all(text, F.lit(f"({pattern}) ?"), 1)


def _to_template_token(word: Column) -> Column:
    """Map a word to its token code or hash. Runs on every word, so expensive regexes are used only where needed."""
    lexicon = {NUMBER: NUMBER_WORDS, UNIT: list(CANONICAL_UNITS), _PRONOUN: PRONOUNS}
    lookup_code = F.coalesce(
        *(
            F.when(word.isin(_with_capitalized_variants(words)), code)
            for code, words in lexicon.items()
        )
    )
    regex_code = F.when(
        word.rlike(f"^(?:{_NUMBER_SEQUENCE_PATTERN})"), NUMBER
    ).otherwise(NAME)
    code = (
        F.when(
            word.isin(
                _with_capitalized_variants(sum(lexicon.values(), [])) + SENTENCE_OPENERS
            ),
            lookup_code,
        )
        .when(word.contains(" ") | word.contains("-"), regex_code)
        .when(word.between("A", "{"), F.when(word < "a", NAME))
        .when(
            F.left(word, F.lit(1)).rlike(rf"[\p{{Lu}}\p{{N}}{NUMBER_CHARACTERS}]"),
            regex_code,
        )
    )
    # Strip any trailing "s", since changing a number can switch the next noun between singular and plural.
    return F.coalesce(
        code,
        F.xxhash64(
            F.when(word.endswith("s"), F.rtrim(word, F.lit("s"))).otherwise(word)
        ),
    )


def is_slot(token: Column) -> Column:
    return token.between(NUMBER, NAME)


def to_canonical_forms(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into two rows of (is_template, words, tokens). The two forms have disjoint token values."""
    is_template = F.col("is_template")
    text = F.col("text")
    # Uppercasing also normalizes ß to SS.
    words = F.when(
        is_template, _extract_matches(_TEMPLATE_WORD_PATTERN, text)
    ).otherwise(_extract_matches(_WORD_PATTERN, F.upper(text)))
    tokens = F.when(is_template, F.transform("words", _to_template_token)).otherwise(
        F.transform("words", lambda word: F.bitwise_not(F.xxhash64(word)))
    )
    exploded = texts.withColumn("is_template", F.explode(F.lit([True, False])))
    return exploded.withColumn("words", words).withColumn("tokens", tokens).drop("text")


def slot_value(token: Column, word: Column) -> Column:
    """Return the value that must be substituted consistently: the verbatim name or canonical unit, otherwise null."""
    unit_map = F.create_map(
        *(F.lit(text) for pair in CANONICAL_UNITS.items() for text in pair)
    )
    return F.when(token == NAME, word).when(token == UNIT, unit_map[F.lower(word)])
