"""Words that are one edit apart, found by what an edit leaves unchanged.

Two words one edit apart become equal when one character is dropped from one of them or from
both.  So each word is filed under itself and under all it becomes without one character, and only
words filed together are compared.  For long words that would take too much room: they are filed
under their halves, one of which an edit leaves alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of this length are filed both ways, as they may be compared with shorter and longer ones.
_LONG = 40


def _without_one(word: Column, size: Column) -> Column:
    shorter = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.left(word, i - 1), F.substr(word, i + 1)))
    return F.when(size == 0, F.array(word)).when(size <= _LONG, F.array_distinct(F.concat(F.array(word), shorter)))


def _halves(word: Column, size: Column, lengths: Column) -> Column:
    """What stands before and after the middle of a word with one of ``lengths``."""
    cut = F.flatten(
        F.transform(
            lengths,
            lambda n: F.array(
                F.concat(F.lit("<"), F.left(word, F.floor(n / 2).cast("int"))),
                F.concat(F.lit(">"), F.right(word, (n - F.floor(n / 2)).cast("int"))),
            ),
        )
    )
    return F.when(size >= _LONG, F.array_distinct(cut))


def one_edit_apart(words: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs ``word, other`` where one inserted, deleted or replaced character makes them equal.

    ``words`` has ``word``, ``others`` has ``other``, each value once.  Characters are code points.
    """

    def filed(df: DataFrame, name: str, lengths) -> DataFrame:
        word, size = F.col(name), F.char_length(name)
        keys = F.concat(*(F.coalesce(k, F.array().cast("array<string>")) for k in (_without_one(word, size), _halves(word, size, lengths(size)))))
        return df.select(name, F.explode(keys).alias("key"))

    left = filed(words.select("word"), "word", lambda n: F.array(n))
    right = filed(others.select("other"), "other", lambda n: F.array(n - 1, n, n + 1))
    # The limit keeps long words that differ in more from being compared to the end.
    close = F.abs(F.char_length("word") - F.char_length("other")) <= 1
    return left.join(right, "key").where(close & (F.levenshtein("word", "other", 1) == 1)).select("word", "other").distinct()
