"""Stop word removal and lemmatisation for text columns."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import tokenize_ascii, tokenize_unicode
from marquee.operators.dictionary import MAX_INLINE_ENTRIES, Dictionary
from marquee.operators.staging import keep

# Short stop list used for light cleaning: articles, conjunctions, prepositions and auxiliary verbs.
LIGHT_STOP_WORDS = """
    the a an and or but in on at to for of with by
    is are was were be been being have has had do does did will would could should
""".split()
# Maps regular English plural suffixes to their singular forms.
PLURAL_ENDINGS = {
    "s": "",
    "ses": "s",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "men": "man",
    "ies": "y",
}

_DROP_MARKER = ""


class Lexicon:
    """A lookup table of ``word``, ``lemma`` and the flags ``clean_stop``, ``vector_stop`` and ``light_stop``.

    Each method tokenises ``text_col`` into the array column ``output_col``. ``key_col`` identifies a row.
    """

    def __init__(self, words: DataFrame, max_inline: int = MAX_INLINE_ENTRIES):
        self.words = words
        replacements = words.select(
            "word",
            F.when(F.col("clean_stop"), _DROP_MARKER)
            .when(F.col("lemma") != "", F.col("lemma"))
            .alias("clean"),
            F.when(F.col("vector_stop"), _DROP_MARKER).alias("vector"),
            F.when(F.col("light_stop"), _DROP_MARKER).alias("light"),
        )
        self._dictionary = Dictionary(replacements, max_inline)

    def clean(
        self, df: DataFrame, key_col: str, text_col: str, output_col: str
    ) -> DataFrame:
        """Apply full cleaning: tokenise as ASCII, split contractions, remove stop words and lemmatise in one pass."""
        return self._rewrite(
            df,
            key_col,
            tokenize_ascii(F.col(text_col), split_contractions=True),
            "clean",
            output_col,
        )

    def clean_lightly(
        self, df: DataFrame, key_col: str, text_col: str, output_col: str
    ) -> DataFrame:
        """Apply light cleaning: tokenise as ASCII and remove words on the short stop list."""
        return self._rewrite(
            df, key_col, tokenize_ascii(F.col(text_col)), "light", output_col
        )

    def tokenise_for_weighting(
        self, df: DataFrame, key_col: str, text_col: str, output_col: str
    ) -> DataFrame:
        """Tokenise for the TF-IDF model: split into Unicode words and remove those flagged ``vector_stop``."""
        return self._rewrite(
            df, key_col, tokenize_unicode(F.col(text_col)), "vector", output_col
        )

    def _rewrite(
        self,
        df: DataFrame,
        key_col: str,
        tokens: Column,
        replacement_col: str,
        output_col: str,
    ) -> DataFrame:
        replaced = self._dictionary.translate(
            df, key_col, tokens, replacement_col, output_col, keep_unknown=True
        )
        return replaced.withColumn(output_col, F.array_remove(output_col, _DROP_MARKER))


def derived_words(movies: DataFrame) -> DataFrame:
    """Derive a lexicon table for a catalogue that does not provide one.

    Uses Spark's default English stop words. A word's lemma is its shortest singular form under the plural suffix
    rules. In place of a dictionary check, that form must also appear in the overviews.
    """
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    word = F.col("word")
    is_stop = word.isin(stop_words)
    tokens = F.array_distinct(
        tokenize_ascii(F.col("overview"), split_contractions=True)
    )
    corpus_words = keep(
        movies.select(F.explode(tokens).alias("word")).distinct().where(~is_stop)
    )
    singulars = F.array(
        *(
            F.regexp_replace(word, f"{plural}$", singular)
            for plural, singular in PLURAL_ENDINGS.items()
        )
    )
    candidates = corpus_words.withColumn(
        "lemma", F.explode(F.array_remove(singulars, word))
    ).where(~word.endswith("ss"))
    lemmas = (
        candidates.join(corpus_words.toDF("lemma"), "lemma", "left_semi")
        .groupBy("word")
        .agg(F.min_by("lemma", F.struct(F.length("lemma"), "lemma")).alias("lemma"))
    )
    stop_word_table = pa.table({"word": sorted({*stop_words, *LIGHT_STOP_WORDS})})
    entries = lemmas.join(
        movies.sparkSession.createDataFrame(stop_word_table), "word", "full"
    )
    return entries.withColumns(
        {
            "clean_stop": is_stop,
            "vector_stop": is_stop,
            "light_stop": word.isin(LIGHT_STOP_WORDS),
        }
    )
