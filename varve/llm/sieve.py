"""Joining a corpus to a few of its keys without shuffling the rest of it."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.columns import unique_column_name

# The bound on what is broadcast: so many rows of two longs.
MAX_WORDS = 1 << 21
KEYS_PER_WORD = 4
BITS_PER_KEY = 4


class BloomFilter:
    """A Bloom filter of bounded size, made of built-in functions.

    It only decides which rows must go through a join, and so never changes a result. With far more
    keys than it has bits, it lets every row through.
    """

    def __init__(self, keys: DataFrame, key: Column) -> None:
        """`keys` is read twice, so it should be a stored table."""
        self._n_words = min(keys.count() // KEYS_PER_WORD + 1, MAX_WORDS)
        word, bits = self._place(F.xxhash64(key))
        self._words = keys.groupBy(word).agg(F.bit_or(bits))

    def split(self, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """The rows whose key may be one of the keys, and those whose key is certainly not."""
        hashed, word, bits = (
            unique_column_name(rows, stem) for stem in ("hash", "word", "bits")
        )
        own_word, own_bits = self._place(F.col(hashed))
        probed = rows.withColumn(hashed, F.xxhash64(key)).join(
            F.broadcast(self._words.toDF(word, bits)), F.col(word) == own_word, "left"
        )
        passes = F.col(bits).bitwiseAND(own_bits).eqNullSafe(own_bits)
        maybe = probed.filter(passes)
        certainly_not = probed.filter(~passes)
        return maybe.drop(hashed, word, bits), certainly_not.drop(hashed, word, bits)

    def keep(self, rows: DataFrame, key: Column) -> DataFrame:
        """The rows whose key may be one of the keys."""
        return self.split(rows, key)[0]

    def _place(self, hashed: Column) -> tuple[Column, Column]:
        """The number of a key's 64-bit word, and its bits in that word."""
        one = F.lit(1).cast("long")
        places = (
            F.shiftright(hashed, 58 - 6 * i).bitwiseAND(63) for i in range(BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", one, place.cast("int")) for place in places
        )
        return F.pmod(hashed, self._n_words), reduce(lambda a, b: a.bitwiseOR(b), bits)


def lookup_join(rows: DataFrame, key: Column, table: DataFrame, name: str) -> DataFrame:
    """Add, as `name`, the `value` that the stored `table` has for each row's `key`, or null."""
    maybe, others = BloomFilter(table, F.col("key")).split(rows, key)
    table_key = unique_column_name(rows, "table_key")
    entries = table.select(F.col("key").alias(table_key), F.col("value").alias(name))
    found = maybe.join(entries, key == F.col(table_key), "left").drop(table_key)
    return found.union(others.withColumn(name, F.lit(None)))
