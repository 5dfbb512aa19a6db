"""Document fingerprints that follow edit distance: Order MinHash over words.

Every run of ``_RUN`` words is a k-mer, numbered by its occurrence in the text. The numbered k-mers
are hashed into bins; each bin selects its two smallest, puts them in the order in which they
stand in the text and hashes the pair. Two texts agree in a bin only if they share both k-mers in
the same order, so moving text around lowers the likeness as well as changing it.

All of it is Spark SQL on arrays. A k-mer is held as one number: leading hash bits, then its
position in the text, so sorting brings equal k-mers together in text order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RUN = 3
_POSITION = (1 << 30) - 1
#: Bins, as a power of two; the leading bits of a hash.
_BIN_BITS = 6


def _hash_bits(x: Column) -> Column:
    return F.shiftright(x, 30)


def _bin(x: Column) -> Column:
    return F.shiftright(x, 64 - _BIN_BITS)


def _numbered(kmer: Column, occurrence: Column) -> Column:
    """Rank of an occurrence-numbered k-mer, with its position kept in the trailing bits."""
    rank = F.xxhash64(_hash_bits(kmer), occurrence).bitwiseAND(F.lit(~_POSITION))
    return rank.bitwiseOR(kmer.bitwiseAND(F.lit(_POSITION)))


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the signature of column ``text``: an array of bin and pair hash as one long.

    Equal texts have equal signatures. A text of fewer words than a k-mer is one k-mer, and so is
    one without words.
    """
    words = F.split(F.btrim(F.col(text), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")
    df = docs.withColumn("__words", F.transform(words, lambda w: F.xxhash64(w)))

    def kmer(word: Column, i: Column) -> Column:
        following = [F.get("__words", i + n) for n in range(1, _RUN)]
        return F.xxhash64(word, *following).bitwiseAND(F.lit(~_POSITION)).bitwiseOR(i.cast("long"))

    df = df.withColumn("__kmers", F.sort_array(F.transform("__words", kmer))).drop("__words")

    def repeats(x: Column, i: Column, step: int) -> Column:
        return F.coalesce(_hash_bits(F.get("__kmers", i + step)) == _hash_bits(x), F.lit(False))

    # most k-mers stand once; only the others are cut into runs to number their occurrences
    single = F.filter("__kmers", lambda x, i: ~(repeats(x, i, 1) | repeats(x, i, -1)))
    df = df.withColumn("__single", F.transform(single, lambda x: _numbered(x, F.lit(0))))
    df = df.withColumn("__kmers", F.filter("__kmers", lambda x, i: repeats(x, i, 1) | repeats(x, i, -1)))
    first = F.transform("__kmers", lambda x, i: F.when(~repeats(x, i, -1), i + 1))
    df = df.withColumn("__first", F.array_append(F.array_compact(first), F.size("__kmers") + 1))

    def run(low: Column, i: Column) -> Column:
        members = F.slice("__kmers", low, F.coalesce(F.get("__first", i + 1), low) - low)
        return F.transform(members, lambda x, n: _numbered(x, n))

    several = F.flatten(F.transform("__first", run))
    df = df.withColumn("__ranked", F.sort_array(F.concat("__single", several))).drop("__kmers", "__first", "__single")

    def other_bin(x: Column, i: Column) -> Column:
        return F.coalesce(_bin(F.get("__ranked", i)) != _bin(x), F.lit(True))

    df = df.withColumn("__ranked", F.filter("__ranked", lambda x, i: other_bin(x, i - 2)))

    def pair(x: Column, i: Column) -> Column:
        """The bin's hash at its first member; null at its second."""
        y = F.when(~other_bin(x, i + 1), F.get("__ranked", i + 1))
        ahead = x.bitwiseAND(F.lit(_POSITION)) < y.bitwiseAND(F.lit(_POSITION))
        ordered = F.when(y.isNull(), F.xxhash64(_hash_bits(x))).when(ahead, F.xxhash64(_hash_bits(x), _hash_bits(y))).otherwise(F.xxhash64(_hash_bits(y), _hash_bits(x)))
        slot = F.shiftleft(_bin(x).bitwiseAND(F.lit((1 << _BIN_BITS) - 1)), 24)
        return F.when(other_bin(x, i - 1), slot.bitwiseOR(ordered.bitwiseAND(F.lit((1 << 24) - 1))))

    return df.withColumn(name, F.array_compact(F.transform("__ranked", pair))).drop("__ranked")


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins that two signatures fill in which they agree, from 0 to 1."""
    bins = [F.transform(s, lambda x: F.shiftright(x, 24)) for s in (a, b)]
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(*bins))


def fingerprint_text(signature: Column) -> Column:
    """A signature as text: eight hexadecimal digits for each filled bin."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")
