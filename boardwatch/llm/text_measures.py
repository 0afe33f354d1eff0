"""Text metrics as native column expressions. Words are split on ASCII whitespace."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PHRASE_WORDS = 3


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of per element inside a lambda."""
    return F.transform(F.array(value), lambda computed: func(computed))[0]


def words(text: Column) -> Column:
    """Split a text into an array of words."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\t-\r]", " "), " "), "")


def word_chars(text_words: Column) -> Column:
    """Count the code points across all words."""
    return F.length(F.concat_ws("", text_words))


def symbols(text: Column) -> Column:
    """Count the symbols that are typical of markup and decoration."""
    return F.regexp_count(text, F.lit("[#*$%&|<>]"))


def lines(text: Column) -> Column:
    """Split a text into an array of non-blank lines."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))


def count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return evaluate_once(items, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def count_repeated_phrase_words(text_words: Column) -> Column:
    """Count the words covered by a trigram that occurs at least twice in the text.

    Trigrams are sorted by hash first, which is cheap. Only those that share a hash are then sorted
    by their words. The count is exact and takes O(n log n) time however repetitive the text is.
    """

    def count_covered_words(word_array: Column) -> Column:
        def get_ngram_words(start: Column) -> list[Column]:
            return [word_array[start + offset] for offset in range(_PHRASE_WORDS)]

        def pack_hash_and_start(start: Column) -> Column:
            return F.shiftleft(
                F.hash(*get_ngram_words(start)).cast("long"), 32
            ).bitwiseOR(start)

        def key_to_ngram(key: Column) -> Column:
            start = key.bitwiseAND(0xFFFFFFFF).cast("int").alias("start")
            return F.struct(
                F.concat_ws(" ", *get_ngram_words(start)).alias("words"), start
            )

        keys = F.transform(
            F.sequence(F.lit(0), F.size(word_array) - _PHRASE_WORDS),
            pack_hash_and_start,
        )
        candidates = _duplicates_by_key(keys, lambda key: F.shiftright(key, 32))
        repeated = _duplicates_by_key(
            F.transform(F.array_distinct(candidates), key_to_ngram), lambda x: x.words
        )
        positions = F.transform(
            repeated, lambda x: F.sequence(x.start, x.start + _PHRASE_WORDS - 1)
        )
        covered_count = F.size(F.array_distinct(F.flatten(positions)))
        return F.when(F.size(word_array) > _PHRASE_WORDS, covered_count).otherwise(0)

    return evaluate_once(text_words, count_covered_words)


def _duplicates_by_key(items: Column, key_func: Callable[[Column], Column]) -> Column:
    """Return the elements that share a key with another element, once or twice each.

    ``key_func`` must return a prefix of the element's sort key, so that equal keys sort together.
    """

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        def get_index_if_duplicate(item: Column, index: Column) -> Column:
            return F.when(
                key_func(item) == key_func(F.get(sorted_items, index - 1)), index
            )

        indices = F.array_compact(F.transform(sorted_items, get_index_if_duplicate))
        return F.flatten(
            F.transform(
                indices, lambda i: F.array(sorted_items[i - 1], sorted_items[i])
            )
        )

    return evaluate_once(F.sort_array(items), find_adjacent_duplicates)
