"""Trigram similarity self-join that avoids comparing all pairs of texts.

MinHash LSH banding (Broder 1997; Indyk and Motwani 1998) generates candidates, which are then verified exactly.
Texts with common boilerplate cause oversized buckets. These are split by prefix filtering (Bayardo, Ma and
Srikant 2007): two texts that meet the threshold must share one of their rarest trigrams. Within a bucket, a
bitmap filter (Sandes, Teodoro and Melo 2020) prunes most dissimilar pairs before the join emits them. Neither
filter introduces false negatives.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from chronomart.functions.arrays import jaccard
from chronomart.functions.comparison import all_of
from chronomart.functions.text import trigrams
from chronomart.operators.joins import lookup_join
from chronomart.settings import TEXTS_PER_BUCKET
from chronomart.sources.scratch import materialize, materialize_with_metrics

# Target per-band collision probability for a pair at the threshold. Determines the band length.
BAND_HIT_RATE = 0.15

# Column names of the independent 64-bit parity bitmaps computed from each text's trigrams.
BITMAPS = ("first_bitmap", "second_bitmap")

# Buckets that remain oversized are compared in blocks, with this multiple of the bucket size limit on each side.
BLOCK_FACTOR = 10


def find_similar_pairs(
    df: DataFrame, column: str, threshold: float, miss_rate: float = 0.01
) -> DataFrame:
    """Return the pairs `text_a` < `text_b` of values in `column` whose trigram `similarity` is at least `threshold`.

    Reported Jaccard similarities are exact. `miss_rate` is the false negative probability for a pair exactly at
    the threshold; more similar pairs are missed far less often.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    # Texts are small but expensive to hash and compare, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = (
        df.select(col(column).alias("text")).filter(length("text") >= 3).distinct()
    )
    texts = materialize(
        distinct.withColumns({"id": xxhash64("text"), "grams": trigrams("text")})
    )

    size_limit = TEXTS_PER_BUCKET.get(df.sparkSession)
    members, max_size = _filter_candidate_buckets(
        _band_buckets(texts.repartition(num_partitions, "id"), threshold, miss_rate)
    )
    if max_size > size_limit:
        is_oversized = col("size") > size_limit
        rebucketed, _ = _filter_candidate_buckets(
            _split_by_rare_trigrams(members.filter(is_oversized), texts, threshold)
        )
        members = members.filter(~is_oversized).unionByName(rebucketed)

    bitmaps = (_parity_bitmap(name).alias(name) for name in BITMAPS)
    with_bitmaps = members.join(
        texts.select("id", size("grams").alias("length"), *bitmaps), "id"
    )
    candidates = _generate_candidate_pairs(
        with_bitmaps, threshold, size_limit * BLOCK_FACTOR, num_partitions
    )
    for side in ("a", "b"):
        text_lookup = texts.select(
            *(col(name).alias(f"{name}_{side}") for name in texts.columns)
        )
        candidates = lookup_join(candidates, text_lookup, [f"id_{side}"], "inner")
    return candidates.select(
        least("text_a", "text_b").alias("text_a"),
        greatest("text_a", "text_b").alias("text_b"),
        jaccard(col("grams_a"), col("grams_b")).alias("similarity"),
    ).filter(col("similarity") >= threshold)


def _band_buckets(texts: DataFrame, threshold: float, miss_rate: float) -> DataFrame:
    """Assign one `bucket` per text and band. Texts share a bucket if all of the band's MinHash values match."""
    band_length = max(1, min(32, round(math.log(BAND_HIT_RATE, threshold))))
    num_bands = math.ceil(math.log(miss_rate, 1 - threshold**band_length))
    minhashes = [
        F.min(xxhash64("gram", col("band") * band_length + offset))
        for offset in range(band_length)
    ]
    return (
        texts.select("id", explode("grams").alias("gram"))
        .select("id", xxhash64("gram").alias("gram"))
        .withColumn("band", explode(sequence(lit(0), lit(num_bands - 1))))
        .groupBy("id", "band")
        .agg(xxhash64(*minhashes).alias("bucket"))
        .select("id", "bucket", lit(True).alias("leads"))
    )


def _filter_candidate_buckets(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of buckets that can produce a pair, and the maximum size of those buckets.

    Each row includes its bucket's `size` and `leaders` counts. Only members with `leads` set are considered
    as the shorter text of a pair.
    """
    members = materialize(members)
    counts = members.groupBy("bucket").agg(
        count("*").alias("size"), count_if("leads").alias("leaders")
    )
    eligible = counts.filter((col("size") > 1) & (col("leaders") > 0))
    filtered, metrics = materialize_with_metrics(
        lookup_join(members, eligible, ["bucket"], "inner"), largest=F.max("size")
    )
    return filtered, metrics["largest"] or 0


def _split_by_rare_trigrams(
    members: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Assign each member to one sub-bucket per trigram in its prefix, with trigrams ordered rarest first.

    Matching a longer text requires more overlap than matching a shorter one, so `leads` uses a shorter prefix.
    """
    member_texts = texts.join(members.select("id").distinct(), "id", "left_semi")
    grams = member_texts.select("id", explode("grams").alias("gram"))
    with_counts = lookup_join(grams, grams.groupBy("gram").count(), ["gram"], "inner")
    by_rarity = with_counts.groupBy("id").agg(
        sort_array(collect_list(struct("count", "gram"))).alias("grams")
    )

    def get_prefix_length(min_overlap_ratio: float) -> Column:
        return (
            size("grams")
            - ceil(size("grams") * min_overlap_ratio - 1e-9).cast("int")
            + 1
        )

    prefix_grams = by_rarity.select(
        "id",
        get_prefix_length(2 * threshold / (1 + threshold)).alias("leading"),
        posexplode(F.slice("grams.gram", 1, get_prefix_length(threshold))).alias(
            "rank", "gram"
        ),
    )
    in_short_prefix = (col("rank") < col("leading")).alias("leads")
    return members.join(prefix_grams, "id").select(
        "id", xxhash64("bucket", "gram").alias("bucket"), in_short_prefix
    )


def _parity_bitmap(seed: str) -> Column:
    """Build a 64-bit bitmap by flipping one bit per trigram.

    The Hamming distance between two bitmaps is a lower bound on the number of trigrams in which the texts differ.
    """

    def flip_bit(bitmap: Column, gram: Column) -> Column:
        bit_index = pmod(F.hash(lit(seed), gram), 64)
        return bitmap.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )

    return aggregate("grams", lit(0).cast("bigint"), flip_bit)


def _generate_candidate_pairs(
    members: DataFrame, threshold: float, block_size: int, num_partitions: int
) -> DataFrame:
    """Return distinct candidate pairs (`id_a`, `id_b`). Large buckets are joined in blocks to avoid partition skew."""

    def build_join_side(
        df: DataFrame, suffix: str, block_a: Column, block_b: Column
    ) -> DataFrame:
        suffixed_columns = (
            col(name).alias(f"{name}_{suffix}") for name in ("id", "length", *BITMAPS)
        )
        return df.select(
            "bucket",
            block_a.alias("block_a"),
            block_b.alias("block_b"),
            *suffixed_columns,
        )

    blocks_a, blocks_b = (
        ceil(col(count_column) / block_size) for count_column in ("leaders", "size")
    )
    shorter = build_join_side(
        members.filter("leads"),
        "a",
        pmod("id", blocks_a),
        explode(sequence(lit(0), blocks_b - 1)),
    )
    longer = build_join_side(
        members, "b", explode(sequence(lit(0), blocks_a - 1)), pmod("id", blocks_b)
    )

    length_a = col("length_a")
    length_b = col("length_b")
    is_ordered = (length_a < length_b) | (
        (length_a == length_b) & (col("id_a") < col("id_b"))
    )
    max_distance = (length_a + length_b) * ((1 - threshold) / (1 + threshold)) + 1e-9
    within_distance = all_of(
        bit_count(col(f"{name}_a").bitwiseXOR(col(f"{name}_b"))) <= max_distance
        for name in BITMAPS
    )
    join_keys = ["bucket", "block_a", "block_b"]
    pairs = (
        shorter.repartition(num_partitions, *join_keys)
        .join(longer.repartition(num_partitions, *join_keys), join_keys)
        .filter(is_ordered & within_distance)
    )
    return (
        pairs.select("id_a", "id_b")
        .repartition(num_partitions, "id_a", "id_b")
        .distinct()
    )
