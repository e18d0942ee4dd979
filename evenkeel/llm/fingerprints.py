"""Order MinHash fingerprints, sensitive to edits and reordering, built from native column expressions.

Based on Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance"
(2019). A text is treated as a sequence of word k-mers, each tagged with its occurrence number so
that repeats are distinct. Each fingerprint slot selects the few smallest k-mers under its own hash
function, restores their text order, and hashes the resulting tuple.

The per-slot hash functions are rotations of a single hash ring. Each text is therefore hashed and
sorted once, and each slot finds its smallest k-mers by binary search, avoiding O(words * slots)
cost. To sort plain integers, each k-mer is packed with its hash in the upper 32 bits and its
position in the lower 32.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.arrays import count_below, let
from evenkeel.llm.documents import WORD_PATTERN, null_to_empty

SLOT_DIGITS = 4
_POSITION_MASK = 2**32 - 1
_HASH_MASK = ~_POSITION_MASK


def order_minhash(
    text: Column | str, kmer_words: int = 5, tuple_size: int = 2, slots: int = 64
) -> Column:
    """Compute the fingerprint of a text, with ``SLOT_DIGITS`` lowercase hex digits per slot.

    One k-mer ends at each word, so the first few are shorter and short texts need no special
    handling. Words are split on ASCII whitespace. Null, empty and blank texts have the same fingerprint.
    """
    slot_offsets = F.lit([slot * 2**64 // slots - 2**63 for slot in range(slots)])
    word_hashes = F.transform(
        F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0),
        lambda word: F.xxhash64(word),
    )
    kmers = let(word_hashes, lambda hashes: _sorted_kmers(hashes, kmer_words))
    return let(
        let(kmers, _rehash_repeated_kmers),
        lambda hash_ring: F.array_join(
            F.transform(
                slot_offsets,
                lambda offset: _compute_slot(hash_ring, offset, tuple_size),
            ),
            "",
        ),
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots in two fingerprints (0 to 1), or null if either is null."""

    def match_ratio(pair: Column) -> Column:
        slot_starts = F.sequence(
            F.lit(1), F.least(F.length(pair[0]), F.length(pair[1])), F.lit(SLOT_DIGITS)
        )
        matches = F.filter(
            slot_starts,
            lambda pos: F.substring(pair[0], pos, SLOT_DIGITS)
            == F.substring(pair[1], pos, SLOT_DIGITS),
        )
        return F.when(
            pair[0].isNotNull() & pair[1].isNotNull(),
            F.size(matches) / F.size(slot_starts),
        )

    return let(F.array(left, right).cast("array<binary>"), match_ratio)


def fingerprint_documents(docs: DataFrame, **minhash_kwargs: int) -> DataFrame:
    """Add a ``fingerprint`` column to ``docs``, replacing any existing column of that name.

    Rows are processed independently, so there is no shuffle, and null IDs, duplicate rows and empty
    input pass through. ``minhash_kwargs`` are forwarded to ``order_minhash``.
    """
    return docs.withColumn("fingerprint", order_minhash("text", **minhash_kwargs))


def _sorted_kmers(word_hashes: Column, kmer_words: int) -> Column:
    def encode_kmer(end: Column) -> Column:
        return (
            F.xxhash64(
                *(F.get(word_hashes, end - lag) for lag in range(kmer_words))
            ).bitwiseAND(_HASH_MASK)
            + end
        )

    return F.sort_array(
        F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(word_hashes) - 1, F.lit(0))),
            encode_kmer,
        )
    )


def _rehash_repeated_kmers(kmers: Column) -> Column:
    """Rehash each repeated k-mer with its count of earlier occurrences, which sort immediately before it."""

    def rehash_if_repeated(kmer: Column, index: Column) -> Column:
        kmer_hash = kmer.bitwiseAND(_HASH_MASK)
        rehashed = F.xxhash64(
            kmer_hash, index - count_below(kmers, kmer_hash)
        ).bitwiseAND(_HASH_MASK) + kmer.bitwiseAND(_POSITION_MASK)
        return F.when(F.get(kmers, index - 1) >= kmer_hash, rehashed).otherwise(kmer)

    return F.sort_array(F.transform(kmers, rehash_if_repeated))


def _compute_slot(hash_ring: Column, offset: Column, tuple_size: int) -> Column:
    def take_smallest(start: Column) -> Column:
        return F.array(
            *(
                hash_ring[(start + step) % F.size(hash_ring)]
                for step in range(tuple_size)
            )
        )

    def swap_hash_and_position(kmer: Column) -> Column:
        return F.shiftleft(kmer, 32).bitwiseOR(F.shiftrightunsigned(kmer, 32))

    in_text_order = F.sort_array(
        F.transform(
            let(count_below(hash_ring, offset), take_smallest), swap_hash_and_position
        )
    )
    digest = F.xxhash64(
        F.transform(in_text_order, lambda kmer: kmer.bitwiseAND(_POSITION_MASK))
    )
    return F.lower(
        F.lpad(F.hex(digest.bitwiseAND(16**SLOT_DIGITS - 1)), SLOT_DIGITS, "0")
    )
