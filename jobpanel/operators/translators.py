"""Translators: functions that map a DataFrame of distinct ``text`` values to (``text``, ``text_en``) rows.

``make_service_translator`` builds one that calls an external service from the executors. ``make_glossary_translator``
works offline: it learns a glossary from existing translations, which is enough to find skills in advert descriptions.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpanel.execution import materialize
from jobpanel.functions.text import digest
from jobpanel.operators.ranking import first_per_key
from jobpanel.operators.skew import salted_lookup_join
from jobpanel.schemas import TRANSLATIONS

Translator = Callable[[DataFrame], DataFrame]

TRANSLATED = "translated"

_LETTERS = r"\p{L}\p{M}"

# Vote weight per occurrence: exact when source and target have the same word count, phrase for a two-word
# candidate when the target is one word longer, and rough otherwise.
_EXACT_VOTE, _PHRASE_VOTE, _ROUGH_VOTE = 8, 2, 1


def make_service_translator(
    translate: Callable[[list[str]], Sequence[str | None]], batch_size: int = 50
) -> Translator:
    """Build a translator that sends batches of texts to ``translate``, which returns None for each failed text.

    Retried tasks resend their texts, so ``translate`` must be free of side effects.
    """

    def translate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            requests = batched(batch["text"].to_pylist(), batch_size)
            results = [
                result for request in requests for result in translate(list(request))
            ]
            yield batch.append_column("text_en", pa.array(results, pa.string()))

    return lambda texts: texts.select("text").mapInArrow(
        translate_batches, TRANSLATIONS.schema
    )


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(text_col, F.lit(f"[{_LETTERS}]++"), 0)


def with_completeness(translations: DataFrame) -> DataFrame:
    """Add ``translated_share``, the fraction of words in ``text_en`` that are in Latin script, and ``status``.

    The status is ``translated`` if all words are Latin, ``incomplete`` if not, and ``failed`` if ``text_en`` is null.
    """
    words = _words("text_en")
    n_non_latin = F.size(
        F.filter(words, lambda word: word.rlike(r"[\p{L}&&[^\p{IsLatin}]]"))
    )
    is_failed = F.col("text_en").isNull()
    share = (
        F.when(is_failed, 0.0)
        .when(n_non_latin == 0, 1.0)
        .otherwise(1 - n_non_latin / F.size(words))
    )
    status = (
        F.when(is_failed, "failed")
        .when(F.col("translated_share") < 1, "incomplete")
        .otherwise(TRANSLATED)
    )
    return translations.withColumn("translated_share", share).withColumn(
        "status", status
    )


def _weighted_vote(word: Column, word_en: Column, weight: Column) -> Column:
    return F.struct(
        word.alias("word"), word_en.alias("word_en"), weight.alias("weight")
    )


def learn_glossary(translations: DataFrame) -> DataFrame:
    """Learn the most likely ``word_en`` for each source ``word`` by positional alignment and weighted voting.

    Each occurrence votes for the target word at the same relative position. If the translation is one word
    longer, it also votes for the two-word phrase at its position. Correct alignments accumulate votes while
    incorrect ones are spread across many candidates. The cost is linear in the number of words.
    """
    source, target = F.col("source"), F.col("target")
    length_diff = F.size(target) - F.size(source)

    def build_votes(word: Column, pos: Column) -> Column:
        aligned_word = F.get(
            target, ((pos + 0.5) * F.size(target) / F.size(source)).cast("int")
        )
        phrase = F.when(
            length_diff == 1, F.array_join(F.slice(target, pos + 1, 2), " ")
        )
        weight = F.when(length_diff == 0, _EXACT_VOTE).otherwise(_ROUGH_VOTE)
        return F.array(
            _weighted_vote(word, aligned_word, weight),
            _weighted_vote(word, phrase, F.lit(_PHRASE_VOTE)),
        )

    pairs = (
        translations.dropna()
        .distinct()
        .withColumns({"source": _words("text"), "target": _words("text_en")})
    )
    candidates = pairs.select(
        F.inline(F.flatten(F.transform(source, build_votes)))
    ).filter("word_en IS NOT NULL")
    votes = candidates.groupBy("word", "word_en").agg(F.sum("weight").alias("votes"))
    eligible = votes.filter(
        ~F.col("word_en").contains(" ") | (F.col("votes") > _PHRASE_VOTE)
    )
    return first_per_key(eligible, ["word"], [F.desc("votes"), "word_en"])


def translate_by_glossary(texts: DataFrame, glossary: DataFrame) -> DataFrame:
    """Translate each distinct ``text`` word for word, leaving unknown words, digits and punctuation unchanged."""
    tokens = F.regexp_extract_all(
        "text", F.lit(f"[{_LETTERS}]++[^{_LETTERS}]*+|[^{_LETTERS}]++"), 0
    )
    words = (
        texts.withColumn("text_key", digest("text"))
        .select("text_key", F.posexplode(tokens).alias("pos", "piece"))
        .withColumn("word", F.regexp_extract("piece", rf"\A[{_LETTERS}]*+", 0))
    )
    joined = salted_lookup_join(
        words, glossary.select("word", "word_en"), ["word"], spread_by=["text_key"]
    )
    translated_token = F.expr(
        "concat(coalesce(word_en, word), substring(piece, length(word) + 1)) AS english"
    )
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("pos", "piece", translated_token))
    )
    return (
        joined.groupBy("text_key")
        .agg(sorted_tokens.alias("pieces"))
        .select(
            F.concat_ws("", "pieces.piece").alias("text"),
            F.concat_ws("", "pieces.english").alias("text_en"),
        )
    )


def make_glossary_translator(translations: DataFrame) -> Translator:
    """Build a word-for-word translator whose glossary is learned once from ``translations``."""
    glossary = materialize(learn_glossary(translations))
    return lambda texts: translate_by_glossary(texts, glossary)
